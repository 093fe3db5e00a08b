"""Streaming intake: each newly landed archive is handled once and folded into
the metadata ledger.

The archive listing is read as a file stream; every micro-batch is parsed,
cleaned and merged into the ledger inside ``foreachBatch``.  Each batch writes
a complete ledger snapshot under its own batch id plus a commit marker, so a
replayed batch only writes an identical snapshot, and a restart resumes from
the checkpoint.  Deposit requests and quarantined documents count once their
batch is committed (see ``written_rows``).  The merge keeps the ordering columns (landed_at, filename,
member) and takes the latest per local id, so the result does not depend on
how the rows are split into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.operators.ledger import latest_per_key
from thesisflow.operators.metadata import METADATA_COLUMNS, clean_metadata, deposit_manifest, flatten_metadata
from thesisflow.plans.common import write_table
from thesisflow.plans.intake import LEDGER_ORDER, parsed_submissions
from thesisflow.sources.submissions import quarantine, valid_submissions

ARCHIVE_SCHEMA = ("filename string, member string, content string, archive_bytes bigint, "
                  "landed_at timestamp_ntz")


def _snapshots(spark: SparkSession, ledger_dir: str) -> list[tuple[int, str]]:
    """Committed snapshots as (batch id, path), from the commit markers."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(f"{ledger_dir}/commits")
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        batch, _, attempt = name.partition("-")
        if batch.isdigit():
            out.append((int(batch), f"{ledger_dir}/snapshots/{name}"))
    return sorted(out)


def _commit(spark: SparkSession, ledger_dir: str, name: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{ledger_dir}/commits/{name}")
    path.getFileSystem(conf).create(path, False).close()


def latest_snapshot(spark: SparkSession, ledger_dir: str, before: int | None = None) -> str | None:
    snaps = [p for b, p in _snapshots(spark, ledger_dir) if before is None or b < before]
    return snaps[-1] if snaps else None


def fold_batch(spark: SparkSession, batch: DataFrame, batch_id: int, ledger_dir: str,
               campuses: DataFrame) -> None:
    """Merge one micro-batch of archive rows into the ledger (one new snapshot)."""
    attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    # Stored once: the quarantine, the deposits and the ledger all read the parsed documents.
    parsed = write_table(parsed_submissions(batch), f"{ledger_dir}/parsed/{attempt}")
    valid = valid_submissions(parsed)
    quarantine(parsed).write.parquet(f"{ledger_dir}/quarantine/{attempt}")
    cleaned = clean_metadata(flatten_metadata(valid)).select(*LEDGER_ORDER, *METADATA_COLUMNS)
    previous = latest_snapshot(spark, ledger_dir, before=batch_id)
    rows = cleaned if previous is None else spark.read.parquet(previous).unionByName(cleaned)
    if previous is not None:
        known = spark.read.parquet(previous).select("local_id")
        new_deposits = deposit_manifest(valid, campuses).join(known, "local_id", "left_anti")
    else:
        new_deposits = deposit_manifest(valid, campuses)
    new_deposits.write.parquet(f"{ledger_dir}/deposits/{attempt}")
    latest_per_key(rows, "local_id", LEDGER_ORDER).write.parquet(f"{ledger_dir}/snapshots/{attempt}")
    _commit(spark, ledger_dir, attempt)


def written_rows(spark: SparkSession, ledger_dir: str, name: str) -> DataFrame:
    """The ``deposits`` or ``quarantine`` of every batch, once each.

    A batch that was stopped before its commit, or replayed after it, has left
    further folders; only one committed attempt per batch counts.
    """
    attempts = dict(_snapshots(spark, ledger_dir))
    if not attempts:
        raise RuntimeError(f"no committed batches under {ledger_dir}")
    return spark.read.parquet(*[f"{ledger_dir}/{name}/{p.rsplit('/', 1)[-1]}" for p in attempts.values()])


def start_incremental_intake(spark: SparkSession, landing: str, ledger_dir: str, checkpoint: str,
                             campuses: DataFrame, files_per_batch: int = 1000,
                             available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.format("parquet").schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: fold_batch(spark, df, bid, ledger_dir, campuses)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The current ledger: the latest committed snapshot without ordering columns."""
    path = latest_snapshot(spark, ledger_dir)
    if path is None:
        raise RuntimeError(f"no committed ledger snapshot under {ledger_dir}")
    return spark.read.parquet(path).select(*METADATA_COLUMNS)
