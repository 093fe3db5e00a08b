"""The afternoon jobs: delivery, catalog field views and the whole daily cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.operators.delivery import catalog_record_counts, delivery_outbox, delivery_plan
from thesisflow.operators.inventory import daily_campus_counts
from thesisflow.operators.outbox import (
    identifier_registrations, identifier_requests, identifier_retargets, record_deliveries)
from thesisflow.operators.routing import purge_eligibility
from thesisflow.operators.vendor import accepted_records
from thesisflow.plans.common import job_folder, write_table
from thesisflow.plans.generation import all_generated
from thesisflow.plans.inventory import inventory_sync_run, link_feed_sync_run
from thesisflow.plans.ledgers import RunLedgers
from thesisflow.plans.reports import campus_report_rows
from thesisflow.plans.vendor import VendorBatch, outgoing_records, rewritten
from thesisflow.sinks.catalog import export_catalog_binary, export_catalog_xml
from thesisflow.sinks.ledger_store import LedgerStore
from thesisflow.sinks.reports import export_report_csv
from thesisflow.operators.reports import CAMPUS_REPORT_SPECS


def _catalog_views(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    gen = all_generated(spark, tables_dir, as_of).select("source_file", "record_pos", "record_id", "campus",
                                                         "leader", "fields", "origin")
    ven = rewritten(spark, tables_dir, as_of).select("source_file", "record_pos", "record_id", "campus",
                                                     "leader", "fields", "origin")
    return gen.unionByName(ven)


def control_fields(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Leader, 006, 007, 008 and the coded language of generated and rewritten records."""
    recs = _catalog_views(spark, tables_dir, as_of)

    def ctl(tag):
        return F.try_element_at(F.filter("fields", lambda f: f["tag"] == tag), F.lit(1))["value"]
    return recs.select("origin", "source_file", "record_pos", "record_id", "campus", "leader",
                       ctl("006").alias("f006"), ctl("007").alias("f007"), ctl("008").alias("f008"),
                       ctl("008").substr(36, 3).alias("lang"))


def access_links(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """One row per 856 of generated and rewritten records: its note, URL and lookup error."""
    recs = _catalog_views(spark, tables_dir, as_of)
    links = recs.select("origin", "source_file", "record_pos", "record_id", "campus",
                        F.posexplode(F.filter("fields", lambda f: f["tag"] == "856")).alias("_p", "f"))

    def first(code):
        return F.try_element_at(F.filter("f.subfields", lambda s: s["code"] == code), F.lit(1))["value"]
    url = first("u")
    return links.select("origin", "source_file", "record_pos", "record_id", "campus",
                        (F.col("_p") + 1).alias("position"), F.coalesce(first("z"), first("a")).alias("note"),
                        url.alias("url"), F.when(url.isNull() | (url == ""), F.lit("no_link")).alias("error"))


def delivery_run(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                 run_ts: dt.datetime = settings.DEFAULT_RUN_TS, out_dir: str | None = None,
                 store: LedgerStore | None = None, ledgers: RunLedgers | None = None) -> DataFrame:
    """Hand catalog files and CSV reports to the outbox, log deliveries; returns the plan.

    Every record that is sent is logged, and nothing else.  The ledgers come from ``ledgers`` or ``store`` if given;
    otherwise each is derived once.
    Two snapshots of the delivery log are stored: ``deliveries_before`` (read
    by vendor matching) and ``deliveries`` (after this run's records are
    logged, read by the reports).
    """
    folder = job_folder(spark, "delivery_run", out_dir)
    led = ledgers or RunLedgers(spark, tables_dir, as_of, f"{folder}/ledgers", store)
    before = write_table(led.deliveries, f"{folder}/deliveries_before")
    vb = VendorBatch(spark, tables_dir, as_of, deliveries=before, ledgers=led)
    gate = write_table(vb.gate, f"{folder}/gate")
    accepted = accepted_records(vb.records, gate).withColumn("day", F.to_date("received_at")) \
        .withColumn("origin", F.lit("vendor"))
    generated = write_table(all_generated(spark, tables_dir, as_of, led), f"{folder}/generated")
    after = write_table(record_deliveries(before, generated, accepted, vb.matches, run_ts), f"{folder}/deliveries")
    outgoing = write_table(outgoing_records(generated, accepted, vb.matches, vb.tables.subjects), f"{folder}/outgoing")
    export_catalog_binary(outgoing, f"{folder}/outbox/marc")
    files = (outgoing.select("campus", "day", "origin").distinct()
             .select("campus", F.concat_ws("/", F.lit(f"{folder}/outbox/marc"), F.concat(F.lit("campus="), "campus"),
                                           F.concat(F.lit("day="), F.col("day").cast("string")),
                                           F.concat(F.lit("origin="), "origin")).alias("path")))
    counts = catalog_record_counts(gate.filter("accepted"), generated, led.tables.campuses)
    plan = write_table(delivery_plan(counts, daily_campus_counts(led.ingests, led.tables.campuses, as_of),
                                     led.tables.campuses), f"{folder}/plan")
    report_rows = campus_report_rows(spark, tables_dir, as_of, deliveries=after, ledgers=led)
    written = export_report_csv(report_rows, f"{folder}/outbox/csv", as_of, CAMPUS_REPORT_SPECS)
    reports = written.select("campus", F.concat(F.lit(f"{folder}/outbox/csv/campus="), "campus",
                                                F.lit(f"/day={as_of.isoformat()}")).alias("path"))
    write_table(delivery_outbox(plan, files, reports), f"{folder}/outbox/items")
    return plan


def daily_catalog_cycle(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                        run_ts: dt.datetime = settings.DEFAULT_RUN_TS,
                        shoulder: str = settings.DEFAULT_SHOULDER, out_dir: str | None = None) -> DataFrame:
    """The afternoon job in order; returns one row per step with the rows it wrote.

    Syncs the deposit and link ledgers, delivers generated and rewritten
    records and reports, writes the identifier outbox and lists purgeable
    archives.  Every step's table is stored below the run folder.
    """
    folder = job_folder(spark, "daily_catalog_cycle", out_dir)
    led = RunLedgers(spark, tables_dir, as_of, f"{folder}/delivery/ledgers")
    led.ingests = ingests = inventory_sync_run(spark, tables_dir, as_of, f"{folder}/inventory")
    led.links = links = link_feed_sync_run(spark, tables_dir, as_of, f"{folder}/links")
    plan = delivery_run(spark, tables_dir, as_of, run_ts, f"{folder}/delivery", ledgers=led)
    t = led.tables
    ids = write_table(identifier_requests(identifier_retargets(links, as_of),
                                          identifier_registrations(ingests, t.external_items, links, shoulder, as_of)),
                      f"{folder}/identifiers")
    delivered = spark.read.parquet(f"{folder}/delivery/deliveries")
    purge = write_table(purge_eligibility(t.etd_archives, t.inv_ingests, ingests, links, delivered, t.campuses),
                        f"{folder}/purge")
    steps = [("inventory_sync", ingests), ("link_sync", links), ("delivery_plan", plan),
             ("deliveries", delivered), ("identifier_requests", ids), ("purge_eligibility", purge)]
    out = None
    for name, df in steps:
        part = df.groupBy().count().select(F.lit(name).alias("step"), F.col("count").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out
