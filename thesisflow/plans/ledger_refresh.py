"""Keep the four ledgers stored between runs and fold in only what arrived since the last one."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.functions.dates import before_day_end
from thesisflow.operators.inventory import LEDGER_COLUMNS, ledger_of_jobs, latest_jobs
from thesisflow.operators.ledger import fold_changes, latest_per_key, mark_changes
from thesisflow.operators.links import LINK_COLUMNS, LINK_ORDER, usable_links
from thesisflow.operators.metadata import METADATA_COLUMNS, clean_metadata, flatten_metadata
from thesisflow.plans.common import job_folder, write_table
from thesisflow.plans.intake import LEDGER_ORDER, parsed_submissions
from thesisflow.plans.ledgers import GATEWAY_COLUMNS
from thesisflow.sinks.ledger_store import LedgerStore
from thesisflow.sources.feed import scan_link_feed
from thesisflow.sources.gateway import parse_gateway_responses
from thesisflow.sources.submissions import valid_submissions
from thesisflow.sources.tables import Tables

LEDGER_KEYS = {"metadata": "local_id", "ingests": "merritt_ark", "links": "eschol_link", "gateway": "pq_id"}
GATEWAY_ORDER = ["requested_at", "request_id"]


def refresh_ledgers(tables: Tables, store: LedgerStore, as_of: dt.date) -> DataFrame:
    """Fold the rows dated after the stored version, up to ``as_of``, into its ledgers and publish the result.

    Beside its own columns, a stored ledger keeps those that decide which row wins, so folding in several steps, or the
    same rows again, ends in the same ledger.  Of the ingest jobs, the latest of each object is kept, and the deposits
    are joined from the inventory as it stands.

    Returns one row per ledger entry that is ``new`` or ``changed``: ledger, entry_key, change.
    """
    base, folder = store.current(), store.new_folder()

    def stored(name: str) -> DataFrame | None:
        return store.spark.read.parquet(f"{base.folder}/{name}") if base else None

    def arrived(stamp: str) -> Column:
        new = before_day_end(F.col(stamp), as_of)
        return new & ~before_day_end(F.col(stamp), base.as_of) if base else new

    submissions = valid_submissions(parsed_submissions(tables.etd_archives.filter(arrived("landed_at"))))
    write_table(fold_changes(stored("metadata"), clean_metadata(flatten_metadata(submissions)), "local_id", LEDGER_ORDER,
                             METADATA_COLUMNS), f"{folder}/metadata")

    feed = scan_link_feed(tables.feed_lines.filter(arrived("fetched_on")))
    write_table(fold_changes(stored("links"), usable_links(feed), "eschol_link", LINK_ORDER, LINK_COLUMNS),
                f"{folder}/links")

    replies = parse_gateway_responses(tables.gateway_responses.filter(arrived("requested_at")))
    write_table(fold_changes(stored("gateway"), replies.filter(F.col("pq_id").isNotNull()), "pq_id", GATEWAY_ORDER,
                             GATEWAY_COLUMNS, latest=False), f"{folder}/gateway")

    jobs = latest_jobs(tables.inv_ingests.filter(arrived("submitted")))
    if base:
        jobs = latest_per_key(stored("ingest_jobs").unionByName(jobs), "inv_object_id", ["submit_date", "job_id"])
    jobs = write_table(jobs, f"{folder}/ingest_jobs")
    write_table(mark_changes(stored("ingests"), ledger_of_jobs(tables.inv_objects, jobs), "merritt_ark", LEDGER_COLUMNS),
                f"{folder}/ingests")

    store.publish(folder, as_of, base)
    return reduce(DataFrame.unionByName, [
        store.spark.read.parquet(f"{folder}/{name}").filter(F.col("change").isNotNull())
        .select(F.lit(name).alias("ledger"), F.col(key).alias("entry_key"), "change")
        for name, key in LEDGER_KEYS.items()])


def ledger_refresh_run(spark: SparkSession, tables_dir: str, last_run: dt.date = dt.date(2020, 2, 20),
                       as_of: dt.date = settings.DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Bring the stored ledgers to ``as_of`` and return what changed since the run before.

    Without ledgers below ``store_dir``, they are first built as of ``last_run``.  Other jobs read them by passing the
    store to :class:`thesisflow.plans.ledgers.Ledgers`.
    """
    tables, store = Tables(spark, tables_dir), LedgerStore(spark, job_folder(spark, "ledger_refresh_run", store_dir))
    if store.current() is None:
        refresh_ledgers(tables, store, last_run)
    return refresh_ledgers(tables, store, as_of)
