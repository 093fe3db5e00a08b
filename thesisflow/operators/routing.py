"""Routing of archives: ready for cataloging, safe to purge, safely transferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.functions.text import feed_of_local_id
from thesisflow.operators.inventory import INGEST_LEDGER_SQL
from thesisflow.operators.links import LINK_LEDGER_SQL


def _smallest(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(value).alias(alias))


def routed_submissions(submissions: DataFrame, ingests: DataFrame, links: DataFrame,
                       campuses: DataFrame) -> DataFrame:
    """``submissions`` with campus, merritt_ark, eschol_link, status (see :func:`catalog_readiness`) and place.

    ``place`` numbers an archive's submissions of one status, in the order they landed.  Links are looked up per archive
    first, so the documents take part in one join only.
    """
    ark_by_file = _smallest(ingests.filter(F.col("filename").isNotNull()), "filename", "merritt_ark", "merritt_ark")
    link_by_ark = _smallest(links.filter(F.col("merritt_ark").isNotNull()), "merritt_ark", "eschol_link", "eschol_link")
    dims = F.broadcast(campuses.select(F.col("inst_code").alias("_code"), "campus", "create_marc"))
    df = (submissions.withColumn("_code", F.col("submission.DISS_description.DISS_institution.DISS_inst_code"))
          .join(ark_by_file.join(link_by_ark, "merritt_ark", "left"), "filename", "left")
          .join(dims, "_code", "left"))
    status = (F.when(F.col("merritt_ark").isNull(), F.lit("not_ingested"))
              .when(F.col("eschol_link").isNull(), F.lit("no_link"))
              .when(F.col("campus").isNull(), F.lit("unknown_campus"))
              .when(~F.col("create_marc"), F.lit("not_wanted"))
              .when(~F.col("campus").isin(settings.GENERATING_CAMPUSES), F.lit("no_profile"))
              .otherwise(F.lit("ready")))
    order = Window.partitionBy("filename", "status").orderBy("landed_at", "member")
    return (df.select(*submissions.columns, "campus", "merritt_ark", "eschol_link", status.alias("status"))
            .withColumn("place", F.row_number().over(order)))


def catalog_readiness(submissions: DataFrame, ingests: DataFrame, links: DataFrame,
                      campuses: DataFrame) -> DataFrame:
    """Route each submission: not_ingested, no_link, unknown_campus, not_wanted,
    no_profile or ready (first that applies)."""
    return routed_submissions(submissions, ingests, links, campuses).select(
        "filename", "member", "landed_at", "campus", "merritt_ark", "eschol_link", "status")


def purge_eligibility(archives: DataFrame, inv_ingests: DataFrame, ingests: DataFrame,
                      links: DataFrame, deliveries: DataFrame, campuses: DataFrame) -> DataFrame:
    """Which landed archives may be removed (reported only; nothing is deleted).

    An archive may go when the inventory has a job for it, the deposit ledger
    gives it a local id, and either its campus generates no records or a
    delivery exists for a public link of one of its ARKs.
    """
    files = archives.select("filename").distinct()
    in_inventory = inv_ingests.select("filename").distinct().withColumn("_inv", F.lit(True))
    local = _smallest(ingests.filter(F.col("local_id").isNotNull() & (F.col("local_id") != "")),
                      "filename", "local_id", "local_id")
    delivered = (ingests.select("filename", "merritt_ark")
                 .join(links.select("merritt_ark", "eschol_link"), "merritt_ark", "inner")
                 .join(deliveries.select("eschol_link").distinct(), "eschol_link", "left_semi")
                 .select("filename").distinct().withColumn("_delivered", F.lit(True)))
    dims = F.broadcast(campuses.select("eschol_abbr", "create_marc"))
    df = (files.join(in_inventory, "filename", "left").join(local, "filename", "left")
          .withColumn("eschol_abbr", feed_of_local_id("local_id"))
          .join(dims, "eschol_abbr", "left").join(delivered, "filename", "left"))
    reason = (F.when(F.col("_inv").isNull(), F.lit("not_in_inventory"))
              .when(F.col("local_id").isNull(), F.lit("no_local_id"))
              .when(F.coalesce(F.col("create_marc"), F.lit(False)) & F.col("_delivered").isNull(),
                    F.lit("awaiting_delivery"))
              .otherwise(F.lit("ok")))
    return df.select("filename", "local_id", (reason == "ok").alias("can_purge"), reason.alias("reason"))


def reconcile_transfers(listings: DataFrame) -> DataFrame:
    """Compare remote and local listings: verified, size_mismatch or not_fetched."""
    remote = (listings.filter(F.col("side") == "remote").groupBy("filename")
              .agg(F.max("size_bytes").alias("remote_bytes")))
    local = (listings.filter(F.col("side") == "local").select("filename", F.col("size_bytes").alias("_size"))
             .distinct())
    joined = remote.join(local, "filename", "left")
    agg = joined.groupBy("filename", "remote_bytes").agg(
        F.max(F.when(F.col("_size") == F.col("remote_bytes"), F.col("_size"))).alias("_match"),
        F.max("_size").alias("_largest"))
    status = (F.when(F.col("_largest").isNull(), F.lit("not_fetched"))
              .when(F.col("_match").isNotNull(), F.lit("verified"))
              .otherwise(F.lit("size_mismatch")))
    return agg.select("filename", status.alias("status"), "remote_bytes",
                      F.coalesce("_match", "_largest").alias("local_bytes"))


def safe_to_remove(transfers: DataFrame) -> DataFrame:
    """Only verified files may be removed from the remote side."""
    return transfers.filter(F.col("status") == "verified")


# Reference SQL (DuckDB).
TRANSFER_STATUS_SQL = """
WITH r AS (SELECT filename, max(size_bytes) AS remote_bytes FROM file_listings WHERE side = 'remote' GROUP BY 1),
j AS (SELECT r.filename, r.remote_bytes,
             max(CASE WHEN l.size_bytes = r.remote_bytes THEN l.size_bytes END) AS matched,
             max(l.size_bytes) AS largest
      FROM r LEFT JOIN file_listings l ON l.side = 'local' AND l.filename = r.filename GROUP BY 1, 2)
SELECT filename,
       CASE WHEN largest IS NULL THEN 'not_fetched' WHEN matched IS NOT NULL THEN 'verified'
            ELSE 'size_mismatch' END AS status,
       remote_bytes, coalesce(matched, largest) AS local_bytes
FROM j
"""

PURGE_ELIGIBILITY_SQL = f"""
WITH i AS ({INGEST_LEDGER_SQL}), l AS ({LINK_LEDGER_SQL}),
f AS (SELECT DISTINCT filename FROM etd_archives),
lid AS (SELECT filename, min(local_id) AS local_id FROM i WHERE local_id IS NOT NULL AND local_id <> ''
        GROUP BY 1),
dl AS (SELECT DISTINCT i.filename FROM i JOIN l ON l.merritt_ark = i.merritt_ark
       WHERE l.eschol_link IN (SELECT eschol_link FROM deliveries)),
x AS (SELECT f.filename, lid.local_id,
             f.filename IN (SELECT filename FROM inv_ingests) AS inv,
             c.create_marc, f.filename IN (SELECT filename FROM dl) AS delivered
      FROM f LEFT JOIN lid ON lid.filename = f.filename
      LEFT JOIN campuses c ON c.eschol_abbr = regexp_extract(lid.local_id, '^PQETD:(.*?)[0-9]*$', 1))
SELECT filename, local_id,
       CASE WHEN NOT inv THEN 'not_in_inventory' WHEN local_id IS NULL THEN 'no_local_id'
            WHEN coalesce(create_marc, false) AND NOT delivered THEN 'awaiting_delivery' ELSE 'ok' END = 'ok'
         AS can_purge,
       CASE WHEN NOT inv THEN 'not_in_inventory' WHEN local_id IS NULL THEN 'no_local_id'
            WHEN coalesce(create_marc, false) AND NOT delivered THEN 'awaiting_delivery' ELSE 'ok' END AS reason
FROM x
"""
