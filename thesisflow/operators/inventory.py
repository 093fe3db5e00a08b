"""Preservation-inventory ingests and the deposit ledger (one row per ARK)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.functions.dates import before_day_end, day_range
from thesisflow.operators.ledger import latest_per_key, versions_per_key

ETD_PROFILES = [f + settings.ETD_PROFILE_SUFFIX for f in settings.ETD_FEEDS]

RAW_INGEST_COLUMNS = ["job_id", "merritt_ark", "local_id", "version", "filename", "obj_title",
                      "obj_creator", "obj_date", "submit_date", "complete_date", "profile"]
INGEST_COLUMNS = RAW_INGEST_COLUMNS[:-1]
LEDGER_COLUMNS = ["merritt_ark", "local_id", "version", "filename", "obj_title", "obj_creator",
                  "obj_date", "complete_date"]


def _objects(inv_objects: DataFrame) -> DataFrame:
    return inv_objects.select(
        F.col("id").alias("inv_object_id"), F.col("ark").alias("merritt_ark"),
        F.col("erc_where").alias("local_id"), F.col("version_number").alias("version"),
        F.col("erc_what").alias("obj_title"), F.col("erc_who").alias("obj_creator"),
        F.col("erc_when").alias("obj_date"), F.col("modified").alias("complete_date"))


def _etd_jobs(inv_ingests: DataFrame) -> DataFrame:
    return (inv_ingests.filter(F.col("profile").isin(ETD_PROFILES))
            .select("job_id", "inv_object_id", "filename", "profile",
                    F.col("submitted").alias("submit_date")))


def raw_ingests(inv_objects: DataFrame, inv_ingests: DataFrame) -> DataFrame:
    """Every ETD ingest job joined to its inventory object (jobs without one drop).

    A monitoring object re-ingested constantly makes one join key hot; adaptive
    execution splits that partition of the job side.
    """
    return _etd_jobs(inv_ingests).join(_objects(inv_objects), "inv_object_id", "inner") \
        .select(*RAW_INGEST_COLUMNS)


def daily_ingests(inv_objects: DataFrame, inv_ingests: DataFrame, as_of: dt.date) -> DataFrame:
    """ETD ingest jobs submitted on ``as_of`` (any time of day), with their objects."""
    jobs = inv_ingests.filter(day_range(F.col("submitted"), as_of))
    return raw_ingests(inv_objects, jobs)


def normalize_ingests(raw: DataFrame) -> DataFrame:
    """Keep the last ``;``-separated local id, cut completion times to dates,
    keep four characters of ucla dates, drop rows without an ARK."""
    return (raw.filter(F.col("merritt_ark").isNotNull() & (F.col("merritt_ark") != "merritt_ark"))
            .select(
                "job_id", "merritt_ark",
                F.trim(F.substring_index("local_id", ";", -1)).alias("local_id"),
                "version", "filename", "obj_title", "obj_creator",
                F.when(F.col("profile") == "ucla_lib_etd_content", F.substring("obj_date", 1, 4))
                .otherwise(F.col("obj_date")).alias("obj_date"),
                "submit_date", F.to_date("complete_date").alias("complete_date")))


def ingest_versions(inv_objects: DataFrame, inv_ingests: DataFrame) -> DataFrame:
    """The deposit ledger on every day: one row per ARK and day with a job, with ``since`` and ``until``."""
    jobs = _etd_jobs(inv_ingests).withColumn("day", F.to_date("submit_date"))
    last_of_day = latest_per_key(jobs, ["inv_object_id", "day"], ["submit_date", "job_id"])
    raw = last_of_day.join(_objects(inv_objects), "inv_object_id", "inner").select(*RAW_INGEST_COLUMNS)
    return versions_per_key(normalize_ingests(raw), "merritt_ark", ["submit_date", "job_id"], F.to_date("submit_date"))


def ingest_ledger(inv_objects: DataFrame, inv_ingests: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per ARK from its latest ETD job up to ``as_of`` (ties: larger job id).

    An object with millions of jobs costs one row per task before it reaches
    the join; the object side then joins one row per object.
    """
    return ledger_of_jobs(inv_objects, latest_jobs(inv_ingests.filter(before_day_end(F.col("submitted"), as_of))))


def latest_jobs(inv_ingests: DataFrame) -> DataFrame:
    """The latest ETD job of each inventory object (ties: larger job id), combined map-side."""
    return latest_per_key(_etd_jobs(inv_ingests), "inv_object_id", ["submit_date", "job_id"])


def ledger_of_jobs(inv_objects: DataFrame, jobs: DataFrame) -> DataFrame:
    """The deposit ledger, given each object's latest job."""
    raw = jobs.join(_objects(inv_objects), "inv_object_id", "inner").select(*RAW_INGEST_COLUMNS)
    return latest_per_key(normalize_ingests(raw), "merritt_ark", ["submit_date", "job_id"]) \
        .select(*LEDGER_COLUMNS)


def daily_campus_counts(ledger: DataFrame, campuses: DataFrame, as_of: dt.date) -> DataFrame:
    """Deposits completed on ``as_of`` per campus, zero included."""
    from thesisflow.functions.text import feed_of_local_id
    counts = (ledger.filter(F.col("complete_date") == F.lit(as_of))
              .groupBy(feed_of_local_id("local_id").alias("eschol_abbr")).count())
    return (F.broadcast(campuses.select("campus", "eschol_abbr"))
            .join(counts, "eschol_abbr", "left")
            .select("campus", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n")))


# Reference SQL (DuckDB, tables as views by name) for the default run date.
_ETD_PROFILE_LIST = ", ".join(f"'{p}'" for p in ETD_PROFILES)

DAILY_INGESTS_SQL = f"""
SELECT g.job_id, o.ark AS merritt_ark, o.erc_where AS local_id, o.version_number AS version, g.filename,
       o.erc_what AS obj_title, o.erc_who AS obj_creator, o.erc_when AS obj_date,
       g.submitted AS submit_date, o.modified AS complete_date, g.profile
FROM inv_ingests g JOIN inv_objects o ON o.id = g.inv_object_id
WHERE g.submitted >= TIMESTAMP '2020-03-05' AND g.submitted < TIMESTAMP '2020-03-06'
  AND g.profile IN ({_ETD_PROFILE_LIST})
"""

NORMALIZED_INGESTS_SQL = f"""
SELECT g.job_id, o.ark AS merritt_ark, trim(string_split(o.erc_where, ';')[-1]) AS local_id,
       o.version_number AS version, g.filename, o.erc_what AS obj_title, o.erc_who AS obj_creator,
       CASE WHEN g.profile = 'ucla_lib_etd_content' THEN substr(o.erc_when, 1, 4) ELSE o.erc_when END AS obj_date,
       g.submitted AS submit_date, CAST(o.modified AS DATE) AS complete_date
FROM inv_ingests g JOIN inv_objects o ON o.id = g.inv_object_id
WHERE g.profile IN ({_ETD_PROFILE_LIST}) AND o.ark IS NOT NULL AND o.ark <> 'merritt_ark'
"""

INGEST_LEDGER_SQL = f"""
SELECT merritt_ark, local_id, version, filename, obj_title, obj_creator, obj_date, complete_date
FROM (SELECT *, row_number() OVER (PARTITION BY merritt_ark ORDER BY submit_date DESC, job_id DESC) AS rn
      FROM ({NORMALIZED_INGESTS_SQL}) WHERE submit_date < TIMESTAMP '2020-03-06')
WHERE rn = 1
"""

DAILY_CAMPUS_COUNTS_SQL = f"""
SELECT c.campus, coalesce(n.n, 0)::BIGINT AS n
FROM campuses c LEFT JOIN (
  SELECT regexp_extract(local_id, '^PQETD:(.*?)[0-9]*$', 1) AS abbr, count(*) AS n
  FROM ({INGEST_LEDGER_SQL}) WHERE complete_date = DATE '2020-03-05' GROUP BY 1) n
ON n.abbr = c.eschol_abbr
"""
