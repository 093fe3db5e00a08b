"""Reissue job: find delivered catalog records that are out of date, and issue them anew."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.operators.generate import generate_records
from thesisflow.operators.linkage import pending_vendor_matches
from thesisflow.operators.outbox import stamp_and_upsert
from thesisflow.operators.reissue import outdated_deliveries, with_vendor_copy
from thesisflow.operators.routing import catalog_readiness
from thesisflow.plans.common import job_folder, write_table
from thesisflow.plans.ledgers import Ledgers, RunLedgers
from thesisflow.sinks.catalog import export_catalog_binary, export_catalog_xml


def due_for_reissue(led: Ledgers, deliveries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The deliveries that are out of date at ``run_ts``, by the ledgers of that day."""
    landed = led.submissions.filter(F.col("landed_at") <= F.lit(run_ts).cast("timestamp_ntz"))
    ready = catalog_readiness(landed, led.ingests, led.links, led.tables.campuses).filter("status = 'ready'")
    matches = pending_vendor_matches(led.gateway, led.ingests, led.metadata, led.links, deliveries)
    return outdated_deliveries(deliveries, ready, matches)


def catalog_reissue_run(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = settings.DEFAULT_RUN_TS,
                        out_dir: str | None = None) -> DataFrame:
    """Issue outdated catalog records anew and log them; returns one row per reissued record.

    A record is out of date when a corrected submission landed after its delivery, or when the vendor's copy of the thesis
    has become known.  Writes ``records``, their MARCXML and ISO 2709 files per campus, and the updated ``deliveries``.
    Only documents of outdated records are turned into records.
    """
    folder = job_folder(spark, "catalog_reissue_run", out_dir)
    led = RunLedgers(spark, tables_dir, run_ts.date(), f"{folder}/ledgers")
    due = write_table(due_for_reissue(led, led.deliveries, run_ts), f"{folder}/due")
    documents = write_table(led.submissions.join(due.select("filename", "member", "landed_at", "campus", "eschol_link"),
                                                 ["filename", "member", "landed_at"]), f"{folder}/documents")
    generated = reduce(DataFrame.unionByName, [generate_records(documents, campus, run_ts.date(), led.tables.subjects)
                                               for campus in settings.GENERATING_CAMPUSES])
    records = write_table(
        generated.join(due.select("eschol_link", "corrected", "isbn", "pq_link"), "eschol_link")
        .withColumn("fields", with_vendor_copy(F.col("fields"), F.col("isbn"), F.col("pq_link")))
        .withColumn("day", F.lit(run_ts.date())).withColumn("origin", F.lit("reissued")), f"{folder}/records")
    export_catalog_xml(records, f"{folder}/xml")
    export_catalog_binary(records, f"{folder}/marc")
    write_table(stamp_and_upsert(led.deliveries, records, run_ts), f"{folder}/deliveries")
    return records.select("eschol_link", "campus", F.col("source_file").alias("filename"), "corrected", "isbn", "pq_link",
                          "leader", "fields")
