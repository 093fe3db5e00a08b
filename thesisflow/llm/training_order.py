"""Write token sequences in a shuffled training order, as binary shards that a trainer reads front to back.

Every sequence has a number, and a keyed Feistel permutation maps the numbers onto themselves: it permutes the next
power of four, and numbers that land outside are sent through again until they fall inside (cycle walking).  So each
sequence finds its slot alone, without a sort by random keys, and the same key gives the same order.

Slots are dealt in ranges to the shards.  A record has a fixed stride, so slot ``n`` lies in shard ``n // shard_rows``
at byte ``(n % shard_rows) * stride``, and a stopped run resumes at any slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.llm import tables
from thesisflow.llm.textops import mix, text_groups
from thesisflow.session import run_folder

SEQUENCE_BYTES = 1024
SHARD_ROWS = 16384
ROUNDS = 4
# Ends each record; it is part of the stride.
RECORD_END = "\x00"
# Ends each document inside the sequences (the control character "end of text").
SEPARATOR = b"\x03"


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slots of ``numbers``: a keyed permutation of 0 to ``count`` - 1."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    slots = numbers.astype(np.uint64)
    todo = np.arange(len(slots))
    while len(todo):
        left, right = slots[todo] >> half, slots[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        slots[todo] = left << half | right
        todo = todo[slots[todo] >= np.uint64(count)]
    return slots.astype(np.int64)


def training_order(docs: DataFrame, path: str, key: int = 1, sequence_bytes: int = SEQUENCE_BYTES,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write every sequence of ``docs`` to its slot below ``path`` and return where each document lies.

    ``docs`` has ``doc_id`` and ``tokens``: a string or binary column of token ids of fixed width.  A text is its own
    token column for a byte-level model.  The documents of a partition follow each other, each ended by ``SEPARATOR``,
    and are cut into sequences of ``sequence_bytes``; only a partition's last sequence is filled with zeros.  Null and
    empty documents are left out, repeated rows have their own place, and other columns are ignored.  ``docs`` must be
    read from files: it is read more than once, and a partition that changes in between is an error.

    Returns one row per sequence that a document reaches into: doc_id, start (of that piece in the document), n_bytes,
    slot, shard, offset (of the piece in the shard).
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("tokens").cast("string"),
                       F.coalesce(F.octet_length("tokens"), F.lit(0)).cast("long").alias("size"))
    used = F.when(F.col("size") > 0, F.col("size") + len(SEPARATOR))
    per_part = {r.part: r.n or 0 for r in docs.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(used).alias("n"))
                .collect()}
    first, total = {}, 0
    for part, size in sorted(per_part.items()):
        first[part], total = total, total + -(-size // sequence_bytes)
    starts = docs.sparkSession.sparkContext.broadcast((first, per_part))

    def check(size):
        if size != starts.value[1].get(TaskContext.get().partitionId(), 0):
            raise ValueError("The documents were dealt to other partitions when they were read again")

    def pack(batches):
        number, seen, rest = starts.value[0].get(TaskContext.get().partitionId(), 0), 0, b""
        for batch in batches:
            for _, data, offsets in text_groups(batch.column("tokens")):
                raw, ends = data.tobytes(), offsets.tolist()
                parts = [raw[a:b] + SEPARATOR for a, b in zip(ends, ends[1:]) if b > a]
                seen += sum(map(len, parts))
                packed = b"".join([rest, *parts])
                whole = len(packed) // sequence_bytes
                rest = packed[whole * sequence_bytes:]
                yield blocks(number, [packed[i * sequence_bytes:(i + 1) * sequence_bytes] for i in range(whole)])
                number += whole
        if rest:
            yield blocks(number, [rest.ljust(sequence_bytes, b"\0")])
        check(seen)

    def blocks(number, found):
        slots = permute(number + np.arange(len(found)), total, key)
        return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found, pa.binary())], ["slot", "block"])

    def locate(batches):
        number, seen = starts.value[0].get(TaskContext.get().partitionId(), 0), 0
        for batch in batches:
            size = batch.column("size").to_numpy()
            ids = batch.column("doc_id").filter(pa.array(size > 0))
            size = size[size > 0]
            ends = seen + np.cumsum(size + len(SEPARATOR))
            begin = ends - size - len(SEPARATOR)
            seen = int(ends[-1]) if len(ends) else seen
            low = begin // sequence_bytes
            pieces = (begin + size - 1) // sequence_bytes - low + 1
            doc = np.repeat(np.arange(len(size)), pieces)
            sequence = low[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(begin[doc], sequence * sequence_bytes)
            end = np.minimum((begin + size)[doc], (sequence + 1) * sequence_bytes)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc)), pa.array(start - begin[doc]), pa.array(end - start),
                 pa.array(permute(number + sequence, total, key)), pa.array(start % sequence_bytes)],
                ["doc_id", "start", "n_bytes", "slot", "at"])
        check(seen)

    shard = F.floor(F.col("slot") / shard_rows)
    (docs.select("tokens").mapInArrow(pack, "slot long, block binary")
     .select(shard.alias("shard"), "slot", F.col("block").cast("string").alias("value"))
     .repartitionByRange(max(1, -(-total // shard_rows)), "shard").sortWithinPartitions("shard", "slot")
     .select("shard", "value").write.partitionBy("shard").option("lineSep", RECORD_END).text(path))
    stride = sequence_bytes + len(RECORD_END)
    return (docs.select("doc_id", "size").mapInArrow(locate, "doc_id long, start long, n_bytes long, slot long, at long")
            .select("doc_id", "start", "n_bytes", "slot", shard.alias("shard"),
                    (F.col("slot") % shard_rows * stride + F.col("at")).alias("offset")))


def read_slots(spark: SparkSession, path: str, first: int = 0, sequence_bytes: int = SEQUENCE_BYTES,
               shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The sequences from slot ``first`` on: slot, tokens (binary).  Earlier shards are not opened."""
    files = (spark.read.format("binaryFile").load(path).filter(F.col("shard") >= first // shard_rows)
             .select("shard", "content"))
    stride = sequence_bytes + len(RECORD_END)
    row = F.explode(F.sequence(F.lit(0), (F.octet_length("content") / stride).cast("int") - 1))
    return (files.select("shard", "content", row.alias("row"))
            .select((F.col("shard") * shard_rows + F.col("row")).alias("slot"),
                    F.substring("content", F.col("row") * stride + 1, F.lit(sequence_bytes)).alias("tokens"))
            .filter(F.col("slot") >= first))


def byte_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise all documents as byte tokens in training order, and list where each sequence lies."""
    docs = tables.documents(spark, tables_dir)
    return training_order(docs.select("doc_id", F.col("text").alias("tokens")), run_folder(spark, "training_order"))
