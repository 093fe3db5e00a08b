"""Stored replies of the vendor's title/author search service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow.functions.binding import evaluated_once
from thesisflow.functions.text import normalize_space

_FIELDS = """controlfield: ARRAY<STRUCT<_tag: STRING, _VALUE: STRING>>,
  datafield: ARRAY<STRUCT<_tag: STRING, _ind1: STRING, _ind2: STRING,
    subfield: ARRAY<STRUCT<_code: STRING, _VALUE: STRING>>>>"""

RESPONSE_SCHEMA = f"""numberOfRecords STRING,
records STRUCT<record: ARRAY<STRUCT<recordData: STRUCT<record: STRUCT<{_FIELDS}>>>>>,
_corrupt_record STRING"""

RESPONSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

# Inline markup the vendor leaves in titles: italic, subscript, superscript.
# After parsing, tag-like text of these names is deleted from the title.
TITLE_MARKUP = r"</?(i|sub|sup)[^>]*>"

# The same markup as real elements inside a subfield.  Unwrapping it before
# parsing keeps the element's text in place, as an XPath string value does.
INLINE_ELEMENTS = r"</?(i|sub|sup)(\s[^<>]*)?/?>"


def _first_subfield(datafields, tag: str, code: str):
    subs = F.flatten(F.transform(F.filter(datafields, lambda d: d["_tag"] == tag),
                                 lambda d: F.filter(d["subfield"], lambda s: s["_code"] == code)))
    return F.try_element_at(subs, F.lit(1))["_VALUE"]


def clean_gateway_title(c):
    """Collapse whitespace, delete i/sub/sup tags, then halve double spaces once."""
    return F.replace(F.regexp_replace(normalize_space(c), TITLE_MARKUP, ""), F.lit("  "), F.lit(" "))


def parse_gateway_responses(responses: DataFrame) -> DataFrame:
    """Vendor id, ISBN, author and cleaned title from single-hit responses.

    Zero or several hits, and malformed replies, give no row.
    """
    parsed = responses.select("request_id", "requested_at",
                              evaluated_once(F.from_xml(F.regexp_replace("response", INLINE_ELEMENTS, ""),
                                                        RESPONSE_SCHEMA, RESPONSE_OPTIONS)).alias("r"))
    hits = F.col("r.records.record")
    one = parsed.filter(F.col("r._corrupt_record").isNull() & (F.size(hits) == 1))
    rec = F.try_element_at(hits, F.lit(1))["recordData"]["record"]
    return one.select(
        "request_id", "requested_at",
        F.try_element_at(F.filter(rec["controlfield"], lambda c: c["_tag"] == "001"),
                         F.lit(1))["_VALUE"].alias("pq_id"),
        _first_subfield(rec["datafield"], "020", "a").alias("isbn"),
        _first_subfield(rec["datafield"], "100", "a").alias("author"),
        clean_gateway_title(_first_subfield(rec["datafield"], "245", "a")).alias("title"),
    )


# Reference SQL (DuckDB): single-hit replies read with patterns over the reply text.
def _sql_first(tag: str) -> str:
    pat = f'(?s)tag="{tag}"[^>]*>\\s*<[^>]*code="a">(.*?)</([A-Za-z_]+:)?subfield>'
    return f"CASE WHEN regexp_matches(response, '{pat}') THEN regexp_extract(response, '{pat}', 1) END"


def _sql_unescape(v: str) -> str:
    for a, b in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        v = f"replace({v}, '{a}', '{b}')"
    return v


_SQL_TITLE = _sql_unescape(f"regexp_replace({_sql_first('245')}, '</?(i|sub|sup)(\\s[^<>]*)?/?>', '', 'g')")

GATEWAY_ROWS_SQL = f"""
SELECT request_id, requested_at,
       regexp_extract(response, 'tag="001">([^<]*)<', 1) AS pq_id,
       {_sql_first("020")} AS isbn, {_sql_first("100")} AS author,
       replace(regexp_replace(trim(regexp_replace({_SQL_TITLE}, '[ \\t\\r\\n]+', ' ', 'g')),
                              '</?(i|sub|sup)[^>]*>', '', 'g'), '  ', ' ') AS title
FROM gateway_responses
WHERE len(regexp_extract_all(response, '<record>')) = 1
"""

GATEWAY_LEDGER_SQL = f"""
SELECT pq_id, isbn, author, title FROM (
  SELECT *, row_number() OVER (PARTITION BY pq_id ORDER BY requested_at, request_id) AS rn
  FROM ({GATEWAY_ROWS_SQL}) WHERE requested_at < TIMESTAMP '2020-03-06' AND pq_id IS NOT NULL)
WHERE rn = 1
"""
