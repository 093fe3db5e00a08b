"""One state per thesis across the ledgers of landings, deposits, public links and deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow.functions.text import feed_of_local_id


def thesis_backlog(landings: DataFrame, ingests: DataFrame, links: DataFrame, deliveries: DataFrame,
                   campuses: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per local id of ``landings (local_id, landed_at)``: its dates and the step that it waits for.

    A thesis may have several archives, deposits, links and deliveries; each ledger is reduced to the earliest date per
    thesis before it is joined.  A step counts as done if the ledger has a row for it, dated or not.
    """
    landed = landings.groupBy("local_id").agg(F.to_date(F.min("landed_at")).alias("landed"))
    # Each table is aggregated on the way: per ARK, then per thesis.
    sent = deliveries.groupBy("eschol_link").agg(F.min("date_delivered").alias("sent"))
    by_ark = (links.filter(F.col("merritt_ark").isNotNull()).join(sent.withColumn("is_sent", F.lit(True)), "eschol_link", "left")
              .groupBy("merritt_ark").agg(F.min("merritt_submit_date").alias("linked"), F.min("sent").alias("sent"),
                                          F.max("is_sent").alias("is_sent")).withColumn("is_linked", F.lit(True)))
    steps = (ingests.select("local_id", "merritt_ark", "complete_date").join(by_ark, "merritt_ark", "left")
             .groupBy("local_id").agg(F.min("complete_date").alias("deposited"), F.min("linked").alias("linked"),
                                      F.to_date(F.min("sent")).alias("delivered"), F.max("is_linked").alias("is_linked"),
                                      F.max("is_sent").alias("is_sent")).withColumn("is_deposited", F.lit(True)))
    dims = F.broadcast(campuses.groupBy("eschol_abbr").agg(F.min(F.struct("campus", "eschol", "delivery_marc")).alias("c"))
                       .select("eschol_abbr", "c.*"))
    waiting = (F.when(F.col("is_deposited").isNull(), "deposit")
               .when(F.col("eschol") & F.col("is_linked").isNull(), "link")
               .when(F.col("delivery_marc") & F.col("is_sent").isNull(), "delivery"))
    return (landed.join(steps, "local_id", "left").withColumn("eschol_abbr", feed_of_local_id("local_id"))
            .join(dims, "eschol_abbr", "left").withColumn("waiting_for", waiting)
            .select("local_id", "campus", "landed", "deposited", "linked", "delivered", "waiting_for",
                    F.when(F.col("waiting_for").isNotNull(), F.datediff(
                        F.lit(as_of), F.greatest("landed", "deposited", "linked"))).alias("days_waiting")))


def backlog_counts(backlog: DataFrame) -> DataFrame:
    """Theses per campus and step that they wait for, done ones (NULL) included."""
    return backlog.groupBy("campus", "waiting_for").agg(F.count("*").alias("n"))


# Reference SQL (DuckDB) over the ledgers as views: landings, ingests, links, delivered, campuses.
THESIS_BACKLOG_SQL = """
WITH c AS (SELECT eschol_abbr, min(campus) AS campus FROM campuses GROUP BY 1),
t AS (SELECT local_id, min(landed_at)::DATE AS landed FROM landings GROUP BY 1),
s AS (SELECT t.local_id, any_value(t.landed) AS landed, min(i.complete_date) AS deposited,
             min(l.merritt_submit_date) AS linked, min(d.date_delivered)::DATE AS delivered,
             count(i.merritt_ark) AS n_deposits, count(l.eschol_link) AS n_links, count(d.eschol_link) AS n_sent
      FROM t LEFT JOIN ingests i ON i.local_id = t.local_id LEFT JOIN links l ON l.merritt_ark = i.merritt_ark
      LEFT JOIN delivered d ON d.eschol_link = l.eschol_link GROUP BY t.local_id),
w AS (SELECT s.*, k.campus, CASE WHEN n_deposits = 0 THEN 'deposit' WHEN k.eschol AND n_links = 0 THEN 'link'
                                 WHEN k.delivery_marc AND n_sent = 0 THEN 'delivery' END AS waiting_for
      FROM s LEFT JOIN c ON c.eschol_abbr = regexp_extract(s.local_id, '^PQETD:(.*?)[0-9]*$', 1)
      LEFT JOIN campuses k ON k.campus = c.campus)
SELECT local_id, campus, landed, deposited, linked, delivered, waiting_for,
       CASE WHEN waiting_for IS NOT NULL THEN DATE '2020-03-05' - greatest(landed, deposited, linked) END AS days_waiting
FROM w
"""
