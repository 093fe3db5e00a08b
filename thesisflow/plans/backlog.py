"""The thesis backlog: where every thesis stands between landing and catalog delivery, and what it waits for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.functions.dates import before_day_end
from thesisflow.operators.backlog import backlog_counts, thesis_backlog
from thesisflow.operators.metadata import clean_metadata, flatten_metadata
from thesisflow.plans.common import job_folder, write_table
from thesisflow.plans.intake import distinct_submissions
from thesisflow.plans.ledgers import Ledgers


def thesis_backlog_run(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Write the backlog and its counts per campus, as known at the end of ``as_of``, and return the backlog."""
    folder = job_folder(spark, "thesis_backlog_run", out_dir)
    led = Ledgers(spark, tables_dir, as_of)
    archives = led.tables.etd_archives.filter(before_day_end(F.col("landed_at"), as_of))
    landings = clean_metadata(flatten_metadata(distinct_submissions(archives))).select("local_id", "landed_at")
    deliveries = led.deliveries.filter(before_day_end(F.col("date_delivered"), as_of))
    backlog = write_table(thesis_backlog(landings, led.ingests, led.links, deliveries, led.tables.campuses, as_of),
                          f"{folder}/backlog")
    write_table(backlog_counts(backlog), f"{folder}/counts")
    return backlog
