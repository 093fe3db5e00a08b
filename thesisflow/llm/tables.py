"""Small helpers the operators share for stored intermediates and bounded broadcasts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.session import run_folder

# A table joined by broadcast has at most this many short rows.
BROADCAST_ROWS = 200_000
# Texts pass to Python in Arrow batches of about this size.  Both sides hold a batch more than once.
BATCH_BYTES = 8 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, job: str, *partition_by: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks after this point.
    """
    path = run_folder(df.sparkSession, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Bound the memory that texts take on their way to Python, by a setting of the session."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of short rows for broadcast if its counted rows allow it.

    A larger one is left to a shuffled join, whose hot keys adaptive execution splits.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def tokenizer_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
