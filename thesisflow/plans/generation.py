"""Record generation job: route archives, generate per-campus records, log and export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.operators.fields import (
    assemble_abstracts, call_numbers, contributor_headings, subject_terms, title_statements)
from thesisflow.operators.generate import generate_records
from thesisflow.operators.outbox import record_deliveries
from thesisflow.plans.common import job_folder, write_table
from thesisflow.session import run_folder
from thesisflow.plans.intake import submissions
from thesisflow.plans.ledgers import Ledgers, RunLedgers
from thesisflow.schemas import RECORD_COLUMNS
from thesisflow.sinks.catalog import export_catalog_binary, export_catalog_xml
from thesisflow.sources.tables import Tables
from thesisflow.sources.vendor import scan_vendor_catalog


def ready_submissions(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                      ledgers: Ledgers | None = None) -> DataFrame:
    """Parsed submissions whose archive is ready for cataloging, with campus, link and place in the archive."""
    led = ledgers or Ledgers(spark, tables_dir, as_of)
    return led.routed.filter(F.col("status") == "ready").select(
        "filename", "member", "landed_at", "submission", "campus", "eschol_link", "place")


def generated_records(spark: SparkSession, tables_dir: str, campus: str,
                      as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return generate_records(ready_submissions(spark, tables_dir, as_of).drop("place"), campus, as_of, t.subjects)


def generate_catalog_uci(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    return generated_records(spark, tables_dir, "uci", as_of)


def generate_catalog_ucla(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    return generated_records(spark, tables_dir, "ucla", as_of)


def generate_catalog_ucsd(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    return generated_records(spark, tables_dir, "ucsd", as_of)


def all_generated(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                  ledgers: Ledgers | None = None) -> DataFrame:
    """Records of every generating campus.  The submissions are stored once,
    so the documents are parsed once rather than once per campus."""
    t = Tables(spark, tables_dir)
    ready = ready_submissions(spark, tables_dir, as_of, ledgers or RunLedgers(
        spark, tables_dir, as_of, run_folder(spark, "ready_submissions")))
    out = None
    for campus in settings.GENERATING_CAMPUSES:
        part = generate_records(ready, campus, as_of, t.subjects)
        out = part if out is None else out.unionByName(part)
    return out


def catalog_generation_run(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                           run_ts: dt.datetime = settings.DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Generate records for ready archives, export them and log them as delivered.

    Writes ``records`` (the generated rows), MARCXML and ISO 2709 files per
    campus, day and origin, and the updated ``deliveries`` ledger.  Returns the
    stored records.  Records with a failed lookup are kept in ``records`` with
    their error; like the others they are exported and logged.
    """
    folder = job_folder(spark, "catalog_generation_run", out_dir)
    records = write_table(all_generated(spark, tables_dir, as_of), f"{folder}/records")
    export_catalog_xml(records, f"{folder}/xml")
    export_catalog_binary(records, f"{folder}/marc")
    write_table(record_deliveries(Tables(spark, tables_dir).deliveries, records, None, None, run_ts),
                f"{folder}/deliveries")
    return records.select(*RECORD_COLUMNS, "error")


def contributor_headings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contributor_headings(submissions(spark, tables_dir))


def title_statements_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_statements(submissions(spark, tables_dir), Tables(spark, tables_dir).campuses)


def subject_terms_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_terms(submissions(spark, tables_dir), Tables(spark, tables_dir).campuses)


def call_numbers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return call_numbers(submissions(spark, tables_dir), t.campuses, t.subjects)


def assemble_abstracts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assemble_abstracts(submissions(spark, tables_dir), scan_vendor_catalog(t.vendor_files, t.campuses))
