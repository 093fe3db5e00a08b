"""Daily intake: landed archives become the cleaned thesis metadata ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.operators.ledger import latest_per_key, upsert_latest, versions_per_key
from thesisflow.operators.metadata import (
    METADATA_COLUMNS, clean_metadata, deposit_manifest, embargo_end_fixed, flatten_metadata)
from thesisflow.plans.common import job_folder, write_table
from thesisflow.sources.archives import scan_submission_archives, submission_documents
from thesisflow.sources.submissions import parse_submissions, quarantine, valid_submissions
from thesisflow.sources.tables import Tables

LEDGER_ORDER = ["landed_at", "filename", "member"]


def parsed_submissions(archives: DataFrame) -> DataFrame:
    """Parsed submission documents, with ``error`` for bad ones.

    Listings repeat; equal rows are dropped before parsing, and that shuffle also spreads the parsing.  It keeps an
    archive's documents together, so that later steps by archive or document move no document again.
    """
    docs = submission_documents(archives).repartition("filename").dropDuplicates(["filename", "member", "landed_at", "xml"])
    return parse_submissions(docs)


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid parsed submissions, one row per distinct (filename, member, landed_at)."""
    return distinct_submissions(Tables(spark, tables_dir).etd_archives)


def distinct_submissions(archives: DataFrame) -> DataFrame:
    """Valid parsed submissions of ``archives``, one row per distinct (filename, member, landed_at)."""
    return valid_submissions(parsed_submissions(archives)).dropDuplicates(["filename", "member", "landed_at"])


def metadata_ledger(cleaned: DataFrame) -> DataFrame:
    """One current row per local id: the document that landed last wins."""
    return latest_per_key(cleaned.select(*LEDGER_ORDER, *METADATA_COLUMNS),
                          "local_id", LEDGER_ORDER).select(*METADATA_COLUMNS)


def metadata_versions(archives: DataFrame) -> DataFrame:
    """The metadata ledger on every day: one row per local id and landing day, with ``since`` and ``until``."""
    cleaned = clean_metadata(flatten_metadata(valid_submissions(parsed_submissions(archives))))
    return versions_per_key(cleaned.select(*LEDGER_ORDER, *METADATA_COLUMNS), "local_id", LEDGER_ORDER,
                            F.to_date("landed_at"))


def metadata_ledger_from_archives(archives: DataFrame) -> DataFrame:
    return metadata_ledger(clean_metadata(flatten_metadata(
        valid_submissions(parsed_submissions(archives)))))


def scan_submission_archives_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_submission_archives(Tables(spark, tables_dir).etd_archives)


def flatten_metadata_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_metadata(submissions(spark, tables_dir))


def clean_metadata_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_metadata(flatten_metadata(submissions(spark, tables_dir)))


def deposit_manifest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return deposit_manifest(submissions(spark, tables_dir), t.campuses)


def embargo_end_fixed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embargo_end_fixed(submissions(spark, tables_dir))


def metadata_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metadata ledger computed from every landed archive (not stored)."""
    return metadata_ledger_from_archives(Tables(spark, tables_dir).etd_archives)


def intake_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               previous_ledger: str | None = None) -> DataFrame:
    """Run the intake and return the stored metadata ledger.

    Writes, below the run folder: ``quarantine`` (malformed documents with
    filename, member and reason), ``deposits`` (one request per submission not
    yet in the previous ledger) and ``metadata`` (the new ledger snapshot).
    With ``previous_ledger`` the day's documents are upserted into it, so
    running again after no new landings gives the same ledger.
    """
    folder = job_folder(spark, "intake_run", out_dir)
    t = Tables(spark, tables_dir)
    parsed = parsed_submissions(t.etd_archives)
    write_table(quarantine(parsed), f"{folder}/quarantine")
    valid = valid_submissions(parsed)
    cleaned = clean_metadata(flatten_metadata(valid))
    batch = latest_per_key(cleaned.select(*LEDGER_ORDER, *METADATA_COLUMNS), "local_id",
                           LEDGER_ORDER)
    deposits = deposit_manifest(valid.dropDuplicates(["filename", "member", "landed_at"]),
                                t.campuses)
    if previous_ledger:
        current = spark.read.parquet(previous_ledger)
        ledger = upsert_latest(current, batch, "local_id", LEDGER_ORDER)
        deposits = deposits.join(current.select("local_id"), "local_id", "left_anti")
    else:
        ledger = batch.select(*METADATA_COLUMNS)
    write_table(deposits, f"{folder}/deposits")
    return write_table(ledger, f"{folder}/metadata")


def upsert_latest_table(spark: SparkSession, tables_dir: str,
                        cutoff: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Fold the documents landed on or after ``cutoff`` into the ledger of those before."""
    archives = Tables(spark, tables_dir).etd_archives
    start = F.lit(cutoff).cast("timestamp_ntz")
    current = metadata_ledger_from_archives(archives.filter(F.col("landed_at") < start))
    batch = clean_metadata(flatten_metadata(valid_submissions(parsed_submissions(
        archives.filter(F.col("landed_at") >= start)))))
    return upsert_latest(current, batch.select(*LEDGER_ORDER, *METADATA_COLUMNS),
                         "local_id", LEDGER_ORDER)
