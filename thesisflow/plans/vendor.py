"""Vendor-record job: load binary files, validate, gate whole files, export."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.operators.inventory import ingest_versions
from thesisflow.operators.linkage import matches_by_day, pending_vendor_matches
from thesisflow.operators.links import link_versions
from thesisflow.operators.vendor import (
    accepted_records, gate_vendor_files, standardize_author_names, validate_vendor_records)
from thesisflow.operators.rewrite import rewrite_records
from thesisflow.plans.common import job_folder, write_table
from thesisflow.session import run_folder
from thesisflow.plans.generation import all_generated
from thesisflow.plans.intake import metadata_versions
from thesisflow.plans.ledgers import Ledgers, RunLedgers, gateway_entries
from thesisflow.schemas import RECORD_COLUMNS
from thesisflow.sinks.catalog import export_catalog_binary, export_catalog_xml
from thesisflow.sources.feed import scan_link_feed
from thesisflow.sources.gateway import parse_gateway_responses
from thesisflow.sources.tables import Tables
from thesisflow.sources.vendor import first_subfield, scan_vendor_catalog


class VendorBatch:
    """The vendor files of a deployment with their checks, computed lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                 deliveries: DataFrame | None = None, ledgers: Ledgers | None = None):
        self.ledgers = ledgers or Ledgers(spark, tables_dir, as_of)
        self.tables = self.ledgers.tables
        self._deliveries = deliveries
        self._folder = run_folder(spark, "vendor_batch")

    @cached_property
    def records(self) -> DataFrame:
        """Decoded records, stored once: validation, gating and rewriting all
        read them, and each would otherwise decode the files again."""
        return write_table(scan_vendor_catalog(self.tables.vendor_files, self.tables.campuses),
                           f"{self._folder}/records")

    @cached_property
    def matches(self) -> DataFrame:
        """Pending matches, stored once (they join four ledgers, one of them
        parsed from every submission document)."""
        led = self.ledgers
        d = led.deliveries if self._deliveries is None else self._deliveries
        return write_table(pending_vendor_matches(led.gateway, led.ingests, led.metadata, led.links, d),
                           f"{self._folder}/matches")

    @property
    def errors(self) -> DataFrame:
        return validate_vendor_records(self.records, self.matches)

    @property
    def gate(self) -> DataFrame:
        return gate_vendor_files(self.records, self.errors)

    @property
    def accepted(self) -> DataFrame:
        """Records of accepted files, with ``day`` and ``origin`` for export."""
        return (accepted_records(self.records, self.gate)
                .withColumn("day", F.to_date("received_at")).withColumn("origin", F.lit("vendor")))


def scan_vendor_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scan_vendor_catalog(t.vendor_files, t.campuses).drop("received_at")


def validate_vendor_records_table(spark: SparkSession, tables_dir: str,
                                  as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    return VendorBatch(spark, tables_dir, as_of).errors


def gate_vendor_files_table(spark: SparkSession, tables_dir: str,
                            as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    return VendorBatch(spark, tables_dir, as_of).gate


def standardize_author_names_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return standardize_author_names(scan_vendor_catalog(t.vendor_files, t.campuses))


def outgoing_records(generated: DataFrame, accepted: DataFrame, matches: DataFrame, subjects: DataFrame) -> DataFrame:
    """All records that campuses receive: generated ones, and accepted vendor records by their campus's rule.

    Records of campuses without a rule stay as received, and a failed lookup holds no record back.  Generated records
    are numbered within their archive, which may have landed more than once or hold several submissions: by ``place``, or
    without that column by the order they landed.
    """
    columns = [*RECORD_COLUMNS, "day", "origin"]
    order = Window.partitionBy("source_file").orderBy("landed_at", "member")
    place = F.col("place") if "place" in generated.columns else F.row_number().over(order)
    return (generated.withColumn("record_pos", place).select(columns)
            .unionByName(rewrite_records(accepted, matches, subjects).select(columns))
            .unionByName(accepted.filter(~F.col("campus").isin(settings.REWRITING_CAMPUSES)).select(columns)))


def _stored_outgoing(spark: SparkSession, tables_dir: str, as_of: dt.date, folder: str) -> DataFrame:
    """Outgoing records, stored once: an export both writes and counts them."""
    led = RunLedgers(spark, tables_dir, as_of, f"{folder}/ledgers")
    vb = VendorBatch(spark, tables_dir, as_of, ledgers=led)
    return write_table(outgoing_records(all_generated(spark, tables_dir, as_of, led), vb.accepted, vb.matches,
                                        vb.tables.subjects), f"{folder}/records")


def export_catalog_xml_table(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    folder = job_folder(spark, "export_catalog_xml", out_dir)
    return export_catalog_xml(_stored_outgoing(spark, tables_dir, as_of, folder), f"{folder}/xml")


def export_catalog_binary_table(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                                out_dir: str | None = None) -> DataFrame:
    folder = job_folder(spark, "export_catalog_binary", out_dir)
    return export_catalog_binary(_stored_outgoing(spark, tables_dir, as_of, folder), f"{folder}/marc")


def rewritten(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
              campuses: list[str] | None = None) -> DataFrame:
    """Records of accepted vendor files, rewritten by their campus's rule."""
    vb = VendorBatch(spark, tables_dir, as_of)
    return rewrite_records(vb.accepted, vb.matches, vb.tables.subjects, campuses).select(
        *vb.accepted.columns)


def rewrite_catalog_uci(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    return rewritten(spark, tables_dir, as_of, ["uci"])


def rewrite_catalog_ucm(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    return rewritten(spark, tables_dir, as_of, ["ucmerced"])


def rewrite_catalog_ucsc(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    return rewritten(spark, tables_dir, as_of, ["ucsc"])


def vendor_rewrite_run(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Load, validate, gate, rewrite and export vendor files; returns the gate table.

    Writes ``gate`` (one row per file), ``rewritten`` records and their
    MARCXML and ISO 2709 exports.  Only records of accepted files are
    rewritten; a failed lookup leaves its error beside the record and holds it
    not back.
    """
    folder = job_folder(spark, "vendor_rewrite_run", out_dir)
    vb = VendorBatch(spark, tables_dir, as_of)
    gate = write_table(vb.gate, f"{folder}/gate")
    accepted = accepted_records(vb.records, gate).withColumn("day", F.to_date("received_at")) \
        .withColumn("origin", F.lit("vendor"))
    out = write_table(rewrite_records(accepted, vb.matches, vb.tables.subjects), f"{folder}/rewritten")
    export_catalog_xml(out, f"{folder}/xml")
    export_catalog_binary(out, f"{folder}/marc")
    return gate


def vendor_rewrite_on_receipt(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vendor job over all files and shipments, each judged as the run of its arrival day did.

    Replies, deposits, archives, links and deliveries that came later never
    change a file's rows.  Writes ``gate`` (one row per file with its errors),
    ``rewritten`` records of the accepted files and their MARCXML and ISO 2709
    exports per campus and arrival day.  Returns one row per rewritten record.
    """
    folder = job_folder(spark, "vendor_rewrite_on_receipt", out_dir)
    t = Tables(spark, tables_dir)
    records = write_table(
        scan_vendor_catalog(t.vendor_files.unionByName(t.vendor_shipments), t.campuses)
        .withColumn("day", F.to_date("received_at")).withColumn("origin", F.lit("vendor")), f"{folder}/records")
    wanted = records.select(first_subfield(F.col("fields"), "020", "a").alias("isbn"), "day").dropna().distinct()
    gateway = gateway_entries(parse_gateway_responses(t.gateway_responses)).withColumn("since", F.to_date("requested_at"))
    matches = write_table(matches_by_day(
        wanted, gateway, ingest_versions(t.inv_objects, t.inv_ingests), metadata_versions(t.etd_archives),
        link_versions(scan_link_feed(t.feed_lines)), t.deliveries), f"{folder}/matches")
    gate = write_table(gate_vendor_files(records, validate_vendor_records(records, matches)), f"{folder}/gate")
    out = write_table(rewrite_records(accepted_records(records, gate), matches, t.subjects), f"{folder}/rewritten")
    export_catalog_xml(out, f"{folder}/xml")
    export_catalog_binary(out, f"{folder}/marc")
    return out.select("source_file", "record_pos", "campus", "isbn", "local_id", "pq_id", "eschol_link", "leader", "fields")
