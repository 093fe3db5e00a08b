"""The public-link feed: quoted, tab-separated lines as fetched each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow.functions.binding import evaluated_once
from thesisflow.functions.dates import iso_date

ARK_PREFIX_LENGTH = 15
HEADER_LINK_FIELD = "eScholarship Link"


def _unquote(c):
    return F.regexp_replace(F.regexp_replace(c, '^"', ""), '"$', "")


def scan_link_feed(feed_lines: DataFrame) -> DataFrame:
    """Parse feed lines into link rows.

    Keeps lines with a tab and no three tabs in a row, drops the header, and
    flags lines with fewer than five fields as ``short_line`` (missing fields
    NULL).  The ARK loses its 15-character resolver prefix.
    """
    lines = feed_lines.filter(F.col("line").contains("\t") & ~F.col("line").contains("\t\t\t"))
    parts = F.split(F.col("line"), "\t", -1)
    field = [_unquote(F.try_element_at(parts, F.lit(i))) for i in range(1, 6)]
    split = F.struct(*[f.alias(f"f{i}") for i, f in enumerate(field, 1)], F.size(parts).alias("_n"))
    return (lines.select("fetched_on", evaluated_once(split).alias("_f")).select("fetched_on", "_f.*")
            .filter(F.col("f2").isNull() | (F.col("f2") != HEADER_LINK_FIELD))
            .select("fetched_on",
                    F.col("f1").alias("title"), F.col("f2").alias("eschol_link"),
                    F.col("f3").alias("local_id"),
                    iso_date(F.col("f4")).alias("merritt_submit_date"),
                    F.col("f5").substr(F.lit(ARK_PREFIX_LENGTH + 1), F.lit(1 << 30)).alias("merritt_ark"),
                    F.when(F.col("_n") < 5, F.lit("short_line")).alias("error")))
