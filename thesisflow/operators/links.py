"""The public-link ledger and the local-id crosswalk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow.operators.inventory import INGEST_LEDGER_SQL
from thesisflow.operators.ledger import latest_per_key, versions_per_key

LINK_COLUMNS = ["eschol_link", "merritt_submit_date", "merritt_ark"]
LINK_ORDER = ["fetched_on", "merritt_submit_date", "merritt_ark"]


def usable_links(feed_rows: DataFrame) -> DataFrame:
    """Feed rows that carry a public link."""
    return feed_rows.filter(F.col("error").isNull() & F.col("eschol_link").isNotNull()
                            & (F.col("eschol_link") != "")).select("fetched_on", *LINK_COLUMNS)


def link_ledger(feed_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per public link from its latest fetch up to ``as_of``.

    Among rows of that fetch day the largest (merritt_submit_date, merritt_ark)
    wins, so the result does not depend on the order fetches are applied in.
    """
    good = usable_links(feed_rows).filter(F.col("fetched_on") <= F.lit(as_of))
    return latest_per_key(good, "eschol_link", LINK_ORDER).select(*LINK_COLUMNS)


def link_versions(feed_rows: DataFrame) -> DataFrame:
    """The link ledger on every day: one row per link and fetch, with ``since`` and ``until``."""
    return versions_per_key(usable_links(feed_rows), "eschol_link", LINK_ORDER, F.col("fetched_on"))


def link_crosswalk(ingests: DataFrame, links: DataFrame) -> DataFrame:
    """Local id to public URL through the preservation ARK (inner join)."""
    return ingests.select("merritt_ark", "local_id").join(
        links.select("merritt_ark", "eschol_link"), "merritt_ark", "inner")


# Reference SQL (DuckDB) for the feed parse and the link ledger on the default run date.
LINK_FEED_ROWS_SQL = """
WITH l AS (SELECT fetched_on, string_split(line, chr(9)) AS p FROM feed_lines
           WHERE strpos(line, chr(9)) > 0 AND strpos(line, chr(9) || chr(9) || chr(9)) = 0),
u AS (SELECT fetched_on, len(p) AS n,
             list_transform(p, lambda x: regexp_replace(regexp_replace(x, '^"', ''), '"$', '')) AS f FROM l)
SELECT fetched_on, f[1] AS title, f[2] AS eschol_link, f[3] AS local_id,
       CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE) AS merritt_submit_date,
       substr(f[5], 16) AS merritt_ark, CASE WHEN n < 5 THEN 'short_line' END AS error
FROM u WHERE f[2] IS DISTINCT FROM 'eScholarship Link'
"""

LINK_LEDGER_SQL = f"""
SELECT eschol_link, merritt_submit_date, merritt_ark FROM (
  SELECT *, row_number() OVER (PARTITION BY eschol_link
                               ORDER BY fetched_on DESC, merritt_submit_date DESC NULLS LAST,
                                        merritt_ark DESC NULLS LAST) AS rn
  FROM ({LINK_FEED_ROWS_SQL})
  WHERE error IS NULL AND eschol_link IS NOT NULL AND eschol_link <> '' AND fetched_on <= DATE '2020-03-05')
WHERE rn = 1
"""

LINK_CROSSWALK_SQL = f"""
SELECT i.merritt_ark, i.local_id, l.eschol_link
FROM ({INGEST_LEDGER_SQL}) i JOIN ({LINK_LEDGER_SQL}) l ON l.merritt_ark = i.merritt_ark
"""
