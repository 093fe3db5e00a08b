"""Document fingerprints: a digest of byte-triplet quartiles that stays alike when a text is edited.

Triplets of bytes (each byte, the one 4 further and the one 9 further) are counted in ``BUCKETS`` hashed buckets.  The
digest holds the text's length on a logarithmic scale and, for each bucket, which quartile of the text's own counts it
falls in.  Two digests are compared by the sum of quartile steps between them, scaled to 0..1.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thesisflow.llm import tables
from thesisflow.llm.tables import small_side, stored
from thesisflow.llm.textops import mix, text_groups

BUCKETS = 256
STEPS = (4, 9)
# Documents, about, that are ordered together when each is paired with the next one, and the most runs of a table.
# Longer runs of a larger table are still sorted and read as streams.
RUN_ROWS = 2048
MOST_RUNS = 1 << 14
# Quartile steps between unrelated digests, on average; as many or more count as no likeness.
UNRELATED = 1.25 * BUCKETS


def quartiles(column: pa.Array) -> np.ndarray:
    """Length code and quartile (0 to 3) of each bucket: (texts, 1 + BUCKETS)."""
    out = [np.zeros((0, 1 + BUCKETS), dtype=np.uint8)]
    for _, data, offsets in text_groups(column):
        n, (near, far) = len(offsets) - 1, STEPS
        counts = np.zeros((n, BUCKETS), dtype=np.int64)
        if len(data) > far:
            text = np.repeat(np.arange(n), np.diff(offsets))
            inside = text[:-far] == text[far:]
            wide = data.astype(np.uint64)
            triplet = (wide[:-far] << np.uint64(16) | wide[near:near - far] << np.uint64(8) | wide[far:])[inside]
            bucket = (mix(triplet + np.uint64(1)) >> np.uint64(56)).astype(np.int64)
            counts = np.bincount(text[:-far][inside] * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS)
        ordered = np.sort(counts, axis=1)
        code = sum((counts > ordered[:, [BUCKETS * k // 4 - 1]]).astype(np.uint8) for k in (1, 2, 3))
        length = np.minimum(255, np.round(8 * np.log2(1 + np.diff(offsets)))).astype(np.uint8)
        out.append(np.column_stack([length, code]))
    return np.concatenate(out)


def to_hex(codes: np.ndarray) -> list[str]:
    """The digests as text: two digits of length, then two bits for each bucket."""
    four = codes[:, 1:].reshape(len(codes), BUCKETS // 4, 4)
    packed = four[:, :, 0] << 6 | four[:, :, 1] << 4 | four[:, :, 2] << 2 | four[:, :, 3]
    return [row.tobytes().hex() for row in np.column_stack([codes[:, 0], packed]).astype(np.uint8)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, down to 0 for digests as different as those of unrelated texts, or more."""
    a, b = a.astype(np.int32), b.astype(np.int32)
    steps = np.abs(a[:, 1:] - b[:, 1:]).sum(axis=1) + np.maximum(0, np.abs(a[:, 0] - b[:, 0]) - 1)
    return np.maximum(0.0, 1 - steps / UNRELATED)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every whole text: doc_id, fingerprint.  Null texts count as empty; repeated rows stay."""

    def digest(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(to_hex(quartiles(batch.column("text"))),
                                                                               pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, fingerprint string")


def _run_bounds(known: DataFrame) -> list[int]:
    """Ascending ids that cut the rows into runs: at most ``MOST_RUNS`` of them."""
    runs = min(MOST_RUNS, known.agg(F.count("doc_id")).first()[0] // RUN_ROWS)
    if runs < 2:
        return []
    shares = [k / runs for k in range(1, runs)]
    return sorted(set(known.agg(F.percentile_approx("doc_id", shares, 20 * runs)).first()[0]))


def _bounds_reached(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by halving steps."""
    if not bounds:
        return F.when(value.isNotNull(), F.lit(0))
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(listed, at + step - 1) <= value), at + step).otherwise(at))
    return F.when(value.isNotNull(), found)


def _with_next(docs: DataFrame) -> DataFrame:
    """The documents in runs by descending doc_id; each run ends with a copy of the first row of the next run.

    Adds ``run`` and ``copy``.  Runs are cut at quantiles of doc_id, so they hold about equally many rows however the ids
    are spread.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text")
    run = F.coalesce(-_bounds_reached(F.col("doc_id"), _run_bounds(known)), F.lit(1)).cast("long")
    tops = known.select("doc_id", run.alias("run")).groupBy("run").agg(F.max("doc_id").alias("top"))
    by_run = Window.orderBy("run")
    tops = stored(tops.select("top", F.coalesce(F.lag("run").over(by_run), F.max("run").over(Window.partitionBy()))
                              .alias("ends"), F.col("run").alias("of")), "fingerprint_runs")
    rows = known.withColumn("run", run).alias("d").join(
        small_side(tops).alias("t"), F.expr("d.run = t.of and d.doc_id <=> t.top"), "left")
    own = F.struct(F.col("run"), F.lit(False).alias("copy"))
    first = F.struct(F.col("ends").alias("run"), F.lit(True).alias("copy"))
    return (rows.select("doc_id", "text", F.explode(F.when(F.col("ends").isNull(), F.array(own))
                                                    .otherwise(F.array(own, first))).alias("at"))
            .select("doc_id", "text", "at.run", "at.copy"))


def edit_survival(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another text.

    The last third of each text (code points, rounded down) is replaced by the first as many (or all) of the next
    document, in descending order of doc_id and from the last to the first.  Null texts count as empty.  Rows without
    doc_id come last; equal ids are ordered by text.  A lone document follows itself; an empty table gives an empty
    result.  Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    rows = (_with_next(docs).repartitionByRange("run")
            .sortWithinPartitions("run", "copy", F.col("doc_id").desc_nulls_last(), "text"))

    def compare(batches):
        held = None
        for batch in batches:
            ids, runs, copies = ([*([held[k]] if held else []), *batch.column(c).to_pylist()]
                                 for k, c in enumerate(("doc_id", "run", "copy")))
            texts = [*([held[3]] if held else []), *(t or "" for t in batch.column("text").to_pylist())]
            if not ids:
                continue
            held = (ids[-1], runs[-1], copies[-1], texts[-1])
            own = [i for i in range(len(ids) - 1) if not copies[i]]
            edited = []
            for i in own:
                cut = len(texts[i]) // 3
                edited.append(texts[i][:len(texts[i]) - cut] + texts[i + 1][:cut])
            code, changed = quartiles(pa.array(texts, pa.large_string())), quartiles(pa.array(edited, pa.large_string()))
            at = np.array(own, dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[i] for i in own], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array(to_hex(code[at]), pa.string()),
                "edited_fingerprint": pa.array(to_hex(changed), pa.string()),
                "near_edited": likeness(code[at], changed), "near_next": likeness(code[at], code[at + 1])})

    return rows.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, with their likeness."""
    return edit_survival(tables.documents(spark, tables_dir))
