"""Near duplicates by SuperMinHash signatures, banding, verification and union of what is linked.

Every shingle of a text draws one random value for each place of the signature, in a random order of the places, and
the n-th place drawn gets a value between n and n + 1.  A place keeps its least value.  So a text with many shingles
fills all places with first draws, and no later draw can change them: most texts are finished after two or three draws
per shingle, however long the signature.  Places of one text depend on each other, which makes the estimate of the
similarity more exact than independent hashes do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.llm import tables
from thesisflow.llm.jaccard_join import candidate_pairs, name_components, set_class, shingle_sets
from thesisflow.llm.tables import stored
from thesisflow.llm.textops import mix

# Texts are candidates when all places of a band agree.  At a similarity of 0.8, all bands differ in 3 of a million pairs.
BANDS, PLACES = 32, 5
# A class joins the group of the class it shares this part of its bands with.
GROUP_SHARE = 0.1
DRAW = np.uint64(0x9E3779B97F4A7C15)


def signatures(sets: np.ndarray, bounds: np.ndarray, places: int = BANDS * PLACES) -> np.ndarray:
    """Signature of each set ``sets[bounds[i]:bounds[i + 1]]`` of hashes, one row each; empty sets keep the top value."""
    texts = len(bounds) - 1
    out = np.full(texts * places, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    swaps: list[np.ndarray] = []
    steps = np.arange(1, places + 1, dtype=np.uint64) * DRAW
    for draw in range(places):
        random = mix(sets + steps[draw])
        swap = draw + ((random & np.uint64(0xFFFFFF)) * np.uint64(places - draw) >> np.uint64(24)).astype(np.int64)
        # Drawing swaps two entries of a list of all places; what an entry holds follows from the swaps before.
        place = swap
        for earlier in range(draw - 1, -1, -1):
            place = np.where(place == swaps[earlier], earlier, place)
        np.minimum.at(out, owner * places + place, (random >> np.uint64(8)) | np.uint64(draw << 56))
        open_texts = out.reshape(texts, places).max(axis=1) >= np.uint64(draw + 1 << 56)
        more = open_texts[owner]
        if not more.any():
            break
        swaps.append(swap)
        if not more.all():
            sets, owner, swaps = sets[more], owner[more], [s[more] for s in swaps]
    return out.reshape(texts, places)


def _bands(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = mix(signature + np.arange(1, signature.shape[1] + 1, dtype=np.uint64) * DRAW)
    return mix(parts.reshape(len(signature), BANDS, PLACES).sum(axis=2))


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size of its shingle set, the set's fingerprint and the keys of its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, keys = [], [], []
            for _, found, bounds in shingle_sets(batch.column("text"), width):
                own = [np.unique(found[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
                size = np.array([len(s) for s in own])
                sizes.append(size)
                classes += [set_class(s) if len(s) else None for s in own]
                bands = _bands(signatures(np.concatenate(own), np.concatenate([[0], np.cumsum(size)])))
                keys.append(bands.view(np.int64))
            sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            keys = np.concatenate(keys).ravel() if keys else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), pa.array(keys))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
                                              pa.array(classes, pa.int64()), lists],
                                             ["doc_id", "text_key", "n_shingles", "class", "prefix"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, class long, prefix array<long>"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents with ``100 * |A & B| >= percent * |A | B|`` for their sets of word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of anything but ASCII white
    space, with A-Z in lower case.  A text of fewer than ``width`` words has its whole word sequence as its one
    shingle.  Null, empty and blank texts have no shingle and link with nothing.  Repeated rows stay separate rows of
    one component.  An empty table gives an empty result.

    The signatures only name candidates; every link is confirmed on the whole sets.  Returns one row per input row:
    doc_id, n_shingles, component_id (the least doc_id reachable by links), kept (whether that is the row's own id) and
    n_links (other rows that it is directly linked with).
    """
    rows = stored(_sketch(docs, width), "min_hash_rows")
    classes, pairs = candidate_pairs(docs, rows, width, percent, shared_tokens=1, group_share=GROUP_SHARE)
    return name_components(rows, classes, pairs, percent).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "n_links")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents, by shingles of two words and a similarity of 0.8."""
    return near_duplicates(tables.documents(spark, tables_dir), width=2, percent=80)
