"""Delivered catalog records that are out of date, and what their new issue adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.functions.marc import data, fields, optional, sub
from thesisflow.operators.ledger import latest_per_key

# Campuses whose vendor records are never rewritten: their generated record is where the vendor's copy is named.
NAMING_VENDOR_COPIES = [c for c in settings.GENERATING_CAMPUSES if c not in settings.REWRITING_CAMPUSES]


def exclusive_matches(matches: DataFrame) -> DataFrame:
    """Public links and ISBNs that are matched with each other only: eschol_link, isbn, pq_id (the smallest).

    A match without a link counts as another link.  Smallest and largest values tell whether there is one only, so a title
    that many theses share never gathers in one task.
    """
    known = matches.filter(F.col("isbn").isNotNull())
    by_isbn = (known.groupBy("isbn").agg(F.min("eschol_link").alias("eschol_link"), F.max("eschol_link").alias("_last"),
                                         F.count_if(F.col("eschol_link").isNull()).alias("_unlinked"),
                                         F.min("pq_id").alias("pq_id"))
               .filter((F.col("eschol_link") == F.col("_last")) & (F.col("_unlinked") == 0)))
    by_link = (known.groupBy("eschol_link").agg(F.min("isbn").alias("isbn"), F.max("isbn").alias("_last"))
               .filter(F.col("isbn") == F.col("_last")))
    return by_isbn.join(by_link.select("eschol_link", "isbn"), ["eschol_link", "isbn"]).select("eschol_link", "isbn", "pq_id")


def outdated_deliveries(deliveries: DataFrame, ready: DataFrame, matches: DataFrame) -> DataFrame:
    """Deliveries to issue again, because the thesis landed anew since or the vendor's copy has become known.

    ``ready`` holds the archives ready for cataloging.  The last one to land stands for its link (ties: the larger
    filename, then member).  Returns eschol_link, campus, filename, member, landed_at, corrected, isbn and pq_link; the last
    two are empty where nothing is known.  Once the result is logged, the same call finds nothing.
    """
    logged = latest_per_key(deliveries.select("eschol_link", "pq_link", "isbn", "date_delivered"), "eschol_link",
                            ["date_delivered"])
    newest = latest_per_key(ready.select("eschol_link", "campus", "filename", "member", "landed_at"), "eschol_link",
                            ["landed_at", "filename", "member"])
    found = exclusive_matches(matches).select("eschol_link", F.col("isbn").alias("_isbn"), "pq_id")
    logged_isbn = F.coalesce("isbn", F.lit(""))
    gains = (logged_isbn == "") & F.col("campus").isin(NAMING_VENDOR_COPIES) & F.col("_isbn").isNotNull()
    gains = gains & (F.col("_isbn") != "")
    return (logged.join(newest, "eschol_link").join(found, "eschol_link", "left")
            .withColumn("corrected", F.col("landed_at") > F.col("date_delivered")).withColumn("_gains", gains)
            .filter(F.col("corrected") | F.col("_gains"))
            .select("eschol_link", "campus", "filename", "member", "landed_at", "corrected",
                    F.when(F.col("_gains"), F.col("_isbn")).otherwise(logged_isbn).alias("isbn"),
                    F.when(F.col("_gains"), F.concat(F.lit(settings.VENDOR_URL_PREFIX), F.col("pq_id")))
                    .otherwise(F.coalesce("pq_link", F.lit(""))).alias("pq_link")))


def with_vendor_copy(record: Column, isbn: Column, pq_link: Column) -> Column:
    """The fields of a generated record with the vendor's ISBN (020) and a further link (856), where not empty."""
    return fields(F.filter(record, lambda f: f["tag"] < "020"),
                  optional(isbn != "", data("020", " ", " ", [sub("a", isbn)])),
                  F.filter(record, lambda f: f["tag"] >= "020"),
                  optional(pq_link != "", data("856", "4", "0", [sub("u", pq_link)])))
