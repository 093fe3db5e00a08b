"""The four ledgers the daily jobs share, derived from the input tables.

``metadata`` (theses, one row per local id), ``ingests`` (deposits, one per
ARK), ``links`` (public links, one per link) and ``gateway`` (vendor entries,
one per vendor id).  Jobs that keep a ledger as a stored table write these;
jobs that only read them can compute them in the same plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.functions.dates import before_day_end
from thesisflow.operators.inventory import LEDGER_COLUMNS, ingest_ledger
from thesisflow.operators.ledger import earliest_per_key
from thesisflow.operators.links import LINK_COLUMNS, link_ledger
from thesisflow.operators.metadata import METADATA_COLUMNS, clean_metadata, flatten_metadata
from thesisflow.operators.routing import routed_submissions
from thesisflow.plans.common import write_table
from thesisflow.plans.intake import distinct_submissions, metadata_ledger
from thesisflow.sinks.ledger_store import LedgerStore
from thesisflow.sources.feed import scan_link_feed
from thesisflow.sources.gateway import parse_gateway_responses
from thesisflow.sources.tables import Tables

GATEWAY_COLUMNS = ["pq_id", "isbn", "author", "title"]


def gateway_ledger(parsed: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per vendor id from its earliest single-hit response, up to ``as_of`` if given."""
    rows = parsed.filter(before_day_end(F.col("requested_at"), as_of)) if as_of else parsed
    return gateway_entries(rows).select(*GATEWAY_COLUMNS)


def gateway_entries(parsed: DataFrame) -> DataFrame:
    """One row per vendor id from its earliest single-hit response, with ``requested_at``."""
    rows = parsed.filter(F.col("pq_id").isNotNull()).select("requested_at", "request_id", *GATEWAY_COLUMNS)
    return earliest_per_key(rows, "pq_id", ["requested_at", "request_id"])


class Ledgers:
    """Ledgers as of a run date: read from ``store`` if given, else computed from the tables below ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 as_of: dt.date = settings.DEFAULT_AS_OF, store: LedgerStore | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.as_of = as_of
        self.store = store

    @property
    def submissions(self) -> DataFrame:
        """Valid parsed submissions, one row per distinct (filename, member, landed_at)."""
        return distinct_submissions(self.tables.etd_archives)

    @property
    def routed(self) -> DataFrame:
        """The submissions with their way to the catalog."""
        return routed_submissions(self.submissions, self.ingests, self.links, self.tables.campuses)

    @property
    def metadata(self) -> DataFrame:
        if self.store:
            return self.store.read("metadata").select(*METADATA_COLUMNS)
        return metadata_ledger(clean_metadata(flatten_metadata(self.submissions)))

    @property
    def ingests(self) -> DataFrame:
        if self.store:
            return self.store.read("ingests").select(*LEDGER_COLUMNS)
        return ingest_ledger(self.tables.inv_objects, self.tables.inv_ingests, self.as_of)

    @property
    def feed(self) -> DataFrame:
        return scan_link_feed(self.tables.feed_lines)

    @property
    def links(self) -> DataFrame:
        if self.store:
            return self.store.read("links").select(*LINK_COLUMNS)
        return link_ledger(self.feed, self.as_of)

    @property
    def gateway(self) -> DataFrame:
        if self.store:
            return self.store.read("gateway").select(*GATEWAY_COLUMNS)
        return gateway_ledger(parse_gateway_responses(self.tables.gateway_responses), self.as_of)

    @property
    def deliveries(self) -> DataFrame:
        return self.tables.deliveries


class RunLedgers(Ledgers):
    """Ledgers that several steps of one job read: each is written below ``folder`` when first used, and read from there.

    The submissions are written too, with their way to the catalog, so every document is parsed and routed once however
    many steps need it.  A ledger that the job has already written may be assigned.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date, folder: str,
                 store: LedgerStore | None = None):
        super().__init__(spark, tables_dir, as_of, store)
        self._folder = folder

    @cached_property
    def routed(self) -> DataFrame:
        return write_table(routed_submissions(super().submissions, self.ingests, self.links, self.tables.campuses),
                           f"{self._folder}/submissions")

    @property
    def submissions(self) -> DataFrame:
        return self.routed.select("filename", "member", "landed_at", "submission")

    @cached_property
    def metadata(self) -> DataFrame:
        return write_table(super().metadata, f"{self._folder}/metadata")

    @cached_property
    def ingests(self) -> DataFrame:
        return write_table(super().ingests, f"{self._folder}/ingests")

    @cached_property
    def links(self) -> DataFrame:
        return write_table(super().links, f"{self._folder}/links")

    @cached_property
    def gateway(self) -> DataFrame:
        return write_table(super().gateway, f"{self._folder}/gateway")
