"""Labelled texts to learn from, and the remainder of documents that is held out for measuring."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of the sample a classifier is fitted on: documents of each class, and characters of one text.  Longer
# texts are not learnt from; they are scored whole like all others.
SAMPLE_PER_CLASS = 3000
SAMPLE_CHARS = 50_000


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS,
                    chars: int = SAMPLE_CHARS) -> DataFrame:
    """A bounded sample ``(doc_id, text, label, weight)`` of each class, by hashed doc_id, without held-out documents.

    ``weight`` is the number of labelled documents that a sampled one stands for, so that a bounded sample keeps the mix
    of the classes.  Rows without id or label are left out.  A document labelled twice counts once, with its larger label.
    """
    known = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
             .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    order = F.xxhash64("doc_id")
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.filter(F.col("label") == k).orderBy(order, "doc_id").limit(per_class)
              .withColumn("weight", F.lit(max(1.0, sizes.get(k, 0) / per_class))) for k in (0, 1)]
    found = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    # Repeated rows of one document count once.
    return (found.filter(F.length("text").between(1, chars)).groupBy("doc_id", "label", "weight")
            .agg(F.min("text").alias("text")).select("doc_id", "text", "label", "weight"))


def fitted(fit: Callable[[pa.Table], Any], docs: DataFrame, labels: DataFrame, label: str, *bounds: int) -> Any:
    """What ``fit`` makes of the labelled sample ``(text, label, weight)``, in order of ids.

    It runs in one task, as the sample is bounded: the driver only ever holds the finished model.
    """
    schema = pa.schema([("text", pa.string()), ("label", pa.int32()), ("weight", pa.float64())])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.select(schema.names).cast(schema) for b in batches]
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(pa.Table.from_batches(parts, schema)))],
                                                            pa.binary())})

    sample = labelled_sample(docs, labels, label, *bounds)
    found = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(train, "model binary").first()
    return pickle.loads(found.model) if found else fit(schema.empty_table())
