"""Record linkage against the vendor gateway: candidates, search keys, requests, matches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow.functions.text import fold_ascii, strip_accents
from thesisflow.operators.inventory import INGEST_LEDGER_SQL
from thesisflow.operators.ledger import stood_on
from thesisflow.sources.gateway import GATEWAY_LEDGER_SQL

# Characters deleted from a title before searching: punctuation, then Greek letters.
TITLE_DELETE = "¡\"'“”‘’½¿ï~?!:|,()" \
               "αβγδελμπτχψω"
# Characters that separate words: hyphen, non-breaking hyphen, en dash, em dash, slash, hyphen-minus.
TITLE_SPACE = "‐‑–—/-"
# Ligatures written out before accents are folded.
LIGATURES = [("Æ", "AE"), ("æ", "ae"), ("ß", "ss")]
# Words left out of a title search, compared ignoring case.
STOP_WORDS = ["a", "an", "and", "of", "as", "in", "for", "on", "the", "near", "not", "to", "is"]
TITLE_WORDS = 4
# Surname, then the first given name (ASCII word characters).
AUTHOR_PATTERN = r"^([^,]+),\s+(\w+)"

SEARCH_PARAMS = "operation=searchRetrieve&version=1.2&maximumRecords=30&startRecord=1"


def harvest_candidates(ingests: DataFrame, gateway: DataFrame, exclusions: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """Deposits completed more than ten days before ``as_of`` whose exact title
    is not in the gateway ledger and whose ARK is not excluded."""
    titles = gateway.select(F.col("title").alias("obj_title")).filter(F.col("obj_title").isNotNull()).distinct()
    excluded = exclusions.select(F.col("ark").alias("merritt_ark")).distinct()
    old = ingests.filter(F.col("complete_date") < F.date_sub(F.lit(as_of), 10))
    return (old.join(titles, "obj_title", "left_anti")
            .join(excluded, "merritt_ark", "left_anti")
            .select("merritt_ark", "obj_creator", "obj_title"))


def _title_key(title):
    t = F.translate(title, TITLE_DELETE, "")
    t = F.translate(t, TITLE_SPACE, " " * len(TITLE_SPACE))
    for src, dst in LIGATURES:
        t = F.replace(t, F.lit(src), F.lit(dst))
    words = F.split(F.trim(strip_accents(t), ), r"(?U)[\s\x1c-\x1f]+", -1)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    kept = F.filter(words, lambda w: (w != "") & ~F.array_contains(stop, F.lower(w)))
    return F.array_join(F.slice(kept, 1, TITLE_WORDS), " ")


def author_key(creator):
    """Surname and first given name, accents folded; NULL if the name isn't written so."""
    author = strip_accents(creator)
    return F.when(author.rlike(AUTHOR_PATTERN), F.regexp_extract(author, AUTHOR_PATTERN, 0))


def search_keys(candidates: DataFrame) -> DataFrame:
    """Author and title search keys (accents folded, stop words dropped)."""
    return candidates.select(
        "merritt_ark", "obj_creator", "obj_title", author_key(F.col("obj_creator")).alias("author_key"),
        _title_key(F.col("obj_title")).alias("title_key"),
    ).withColumn("error", F.when(F.col("author_key").isNull(), F.lit("bad_author")))


def form_encode(c):
    """Form-encode text as UTF-8: letters, digits and ``_.-`` kept, space as ``+``."""
    return F.replace(F.url_encode(c), F.lit("*"), F.lit("%2A"))


def search_requests(keys: DataFrame, base_url: str) -> DataFrame:
    """A title-and-author search URL per candidate, or why it is skipped."""
    non_ascii = r"[^\x00-\x7F]"
    skip = (F.when(F.col("author_key").isNull(), F.lit("bad_author"))
            .when(F.col("author_key").rlike(non_ascii) | F.col("title_key").rlike(non_ascii),
                  F.lit("non_ascii")))
    url = F.concat(F.lit(base_url + SEARCH_PARAMS + "&query=title%3D%22"), form_encode(F.col("title_key")),
                   F.lit("%22%20AND%20author%3D%22"), form_encode(F.col("author_key")), F.lit("%22"))
    return keys.select("merritt_ark", "author_key", "title_key",
                       F.when(skip.isNull(), url).alias("url"), skip.alias("skip_reason"))


def pending_vendor_matches(gateway: DataFrame, ingests: DataFrame, metadata: DataFrame,
                           links: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Gateway entries linked to deposited theses by title, ignoring ASCII case.

    Every combination is a row (a shared title matches several theses); entries
    whose ISBN was already delivered are dropped.
    """
    delivered = deliveries.select("isbn").filter(F.col("isbn").isNotNull()).distinct()
    g = (gateway.join(delivered, "isbn", "left_anti")
         .select("title", "isbn", "pq_id", fold_ascii("title").alias("_t"))
         .filter(F.col("_t").isNotNull()))
    i = ingests.select("merritt_ark", "local_id", fold_ascii("obj_title").alias("_t"))
    m = metadata.select("local_id", "embargo_code", "sales_restrict_remove", "accept_date")
    l = links.select("merritt_ark", "eschol_link")
    return (g.join(i, "_t", "inner").join(m, "local_id", "inner")
            .join(l, "merritt_ark", "left")
            .select("title", "isbn", "pq_id", "local_id", "eschol_link", "embargo_code",
                    "sales_restrict_remove", "accept_date"))


def matches_by_day(wanted: DataFrame, gateway: DataFrame, ingests: DataFrame, metadata: DataFrame,
                   links: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pending matches of each wanted ``(isbn, day)``, as the run of that day saw the ledgers.

    ``gateway`` has each entry's first reply day as ``since``; ``ingests``,
    ``metadata`` and ``links`` hold all versions with ``since`` and ``until``.
    An ISBN delivered before the day has no match.  Starting from the wanted
    ISBNs keeps every later join as small as the vendor's files.
    """
    day = F.col("day")
    delivered = deliveries.select(F.col("isbn").alias("_isbn"), F.to_date("date_delivered").alias("_on"))
    pending = wanted.join(delivered, (F.col("isbn") == F.col("_isbn")) & (F.col("_on") < day), "left_anti")
    g = (pending.join(gateway.select("isbn", "pq_id", "title", "since"), "isbn").filter(F.col("since") <= day)
         .select("isbn", "day", "pq_id", "title", fold_ascii("title").alias("_t")))
    i = ingests.select("merritt_ark", "local_id", fold_ascii("obj_title").alias("_t"), "since", "until")
    m = metadata.select("local_id", "embargo_code", "sales_restrict_remove", "accept_date", "since", "until")
    l = links.select(F.col("merritt_ark").alias("_ark"), "eschol_link", "since", "until")
    return (g.join(i, "_t").filter(stood_on(day)).drop("since", "until")
            .join(m, "local_id").filter(stood_on(day)).drop("since", "until")
            .join(l, (F.col("merritt_ark") == F.col("_ark")) & stood_on(day), "left")
            .select("day", "title", "isbn", "pq_id", "local_id", "eschol_link", "embargo_code",
                    "sales_restrict_remove", "accept_date"))


# Reference SQL (DuckDB) for the default run date.
HARVEST_CANDIDATES_SQL = f"""
SELECT merritt_ark, obj_creator, obj_title FROM ({INGEST_LEDGER_SQL}) i
WHERE complete_date < DATE '2020-03-05' - INTERVAL 10 DAY
  AND NOT EXISTS (SELECT 1 FROM ({GATEWAY_LEDGER_SQL}) g WHERE g.title = i.obj_title)
  AND NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.ark = i.merritt_ark)
"""
