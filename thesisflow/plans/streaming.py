"""Streaming jobs over a deployment's landed files: intake and catalog records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thesisflow import settings
from thesisflow.plans.common import job_folder
from thesisflow.sources.tables import Tables
from thesisflow.streaming.generation import add_records, collect_arrivals, complete_documents
from thesisflow.streaming.intake import ledger, start_incremental_intake


def incremental_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream every landed archive into the ledger and return the final ledger."""
    folder = job_folder(spark, "incremental_intake", out_dir)
    campuses = Tables(spark, tables_dir).campuses
    # The pattern matches the table whether it is one file or a folder of part files.
    q = start_incremental_intake(spark, f"{tables_dir.rstrip('/')}/etd_archives.parque[t]", f"{folder}/ledger",
                                 f"{folder}/checkpoint", campuses)
    q.awaitTermination()
    return ledger(spark, f"{folder}/ledger")


def incremental_generation(spark: SparkSession, tables_dir: str, as_of: dt.date = settings.DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Generate the catalog record of each thesis as soon as its archive, deposit and public link have arrived.

    A run takes what has landed since the run before it with the same ``out_dir`` and writes the records of the
    documents that it completes below ``records``, each once.  Documents that lack a part wait without limit.  Returns
    every complete document so far: filename, member, landed_at, campus, ready_at.
    """
    folder = job_folder(spark, "incremental_generation", out_dir)
    t = Tables(spark, tables_dir)
    landing = {name: f"{tables_dir.rstrip('/')}/{name}.parque[t]" for name in ("etd_archives", "inv_ingests", "feed_lines")}
    documents, deposited, linked = collect_arrivals(spark, landing, folder, t.campuses, t.inv_objects)
    complete = complete_documents(documents, deposited, linked)
    add_records(spark, documents, complete, folder, t.subjects, as_of)
    return complete.drop("eschol_link")
