"""MARCXML collections, with or without a namespace prefix, as record rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.functions.binding import evaluated_once
from thesisflow.sources.pieces import decoded_path, read_pieces
from thesisflow.sources.vendor import vendor_campus

RECORD_XML_SCHEMA = """_source_file STRING, _record_pos STRING, leader STRING,
controlfield ARRAY<STRUCT<_tag: STRING, _VALUE: STRING>>,
datafield ARRAY<STRUCT<_tag: STRING, _ind1: STRING, _ind2: STRING,
  subfield: ARRAY<STRUCT<_code: STRING, _VALUE: STRING>>>>,
_corrupt_record STRING"""

RECORD_XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false",
                      "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Every record element's end tag ends with this, and so does a start tag without attributes.
_SEPARATOR = "record>"

# The start tag of an element that holds a value.  A mark put behind it keeps a value of blanks only, which the parser
# would take for layout; the mark is taken off again.
_VALUE_START = r"""(<([A-Za-z_][\w.-]*:)?(?:leader|controlfield|subfield)(?:\s(?:[^>"']|"[^"]*"|'[^']*')*)?(?<!/)>)"""
_MARK = "\ue000"

# Whitespace after structural tags is layout, never part of a value.
_LAYOUT = (r"(<([A-Za-z_][\w.-]*:)?(record|datafield)(\s[^>]*)?>|"
           r"</([A-Za-z_][\w.-]*:)?(record|datafield|subfield|controlfield|leader)>)\s+")


def read_record_elements(spark: SparkSession, path: str) -> DataFrame:
    """One row per record element of the XML files below ``path``: file, position, piece (up to its end tag's name).

    Many tasks share a large file.  A damaged record keeps its position.  A value that holds the bare text ``record>``
    damages its record.
    """
    return read_pieces(spark, path, _SEPARATOR, F.col("piece").rlike(r"</([A-Za-z_][\w.-]*:)?$"))


def _text(value) -> F.Column:
    return F.coalesce(F.substring(value, 2, 1 << 30), F.lit(""))


def _record_fields(x) -> F.Column:
    control = F.transform(F.coalesce(x["controlfield"], F.array().cast("array<struct<_tag:string,_VALUE:string>>")),
                          lambda c: F.struct(c["_tag"].alias("tag"), F.lit(None).cast("string").alias("ind1"),
                                             F.lit(None).cast("string").alias("ind2"),
                                             _text(c["_VALUE"]).alias("value"),
                                             F.lit(None).cast("array<struct<code:string,value:string>>").alias("subfields")))
    data = F.transform(F.coalesce(x["datafield"], F.array().cast(
        "array<struct<_tag:string,_ind1:string,_ind2:string,subfield:array<struct<_code:string,_VALUE:string>>>>")),
        lambda d: F.struct(d["_tag"].alias("tag"), d["_ind1"].alias("ind1"), d["_ind2"].alias("ind2"),
                           F.lit(None).cast("string").alias("value"),
                           F.transform(F.coalesce(d["subfield"], F.array().cast("array<struct<_code:string,_VALUE:string>>")),
                                       lambda s: F.struct(s["_code"].alias("code"),
                                                          _text(s["_VALUE"]).alias("value")))
                           .alias("subfields")))
    return F.concat(control, data)


def scan_catalog_xml(spark: SparkSession, path: str, campuses: DataFrame) -> DataFrame:
    """Records of the MARCXML collections below ``path``.

    Each record element is parsed on its own.  A damaged one has NULL leader
    and fields, and the others stay readable.  The origin file
    and position come from the record's attributes when present, otherwise
    from the collection's file name and the record's place in it.
    """
    # The piece begins with the record's start tag, with what stands before it, or behind it.
    tag = r"(?s)^.*?(<([A-Za-z_][\w.-]*:)?record\s[^>]*>)"
    start = F.regexp_extract("piece", tag, 1)
    inner = F.when(start != "", F.regexp_replace("piece", tag, "")).otherwise(F.col("piece"))
    inner = F.regexp_replace(F.regexp_replace(inner, _LAYOUT, "$1"), _VALUE_START, f"$1{_MARK}")
    end = F.regexp_extract("piece", r"(</([A-Za-z_][\w.-]*:)?)$", 1)
    start = F.when(start != "", start).otherwise(F.concat(F.replace(end, F.lit("/"), F.lit("")), F.lit("record>")))
    body = F.concat(start, F.trim(inner), F.lit("record>"))
    parsed = (read_record_elements(spark, path).select("file", F.col("position").alias("_i"), evaluated_once(
        F.from_xml(body, RECORD_XML_SCHEMA, RECORD_XML_OPTIONS)).alias("x"))
        .withColumn("x", F.when(F.col("x._corrupt_record").isNull(), F.col("x"))))
    # A collection is named after its source file, either as a file or as a
    # ``source_file=<name>`` folder holding part files.
    folder = F.regexp_extract("file", r"source_file=([^/]*)/[^/]*$", 1)
    name = F.when(folder != "", folder).otherwise(F.regexp_extract("file", r"([^/]*?)(\.xml)?$", 1))
    source = F.coalesce(F.col("x._source_file"), decoded_path(decoded_path(name)))
    pos = F.coalesce(F.col("x._record_pos").try_cast("int"), F.col("_i"))
    fields = F.when(F.col("x").isNotNull(), _record_fields(F.col("x")))
    dims = F.broadcast(campuses.select(F.col("vendor_name").alias("_vendor"), "campus"))
    out = parsed.select(source.alias("source_file"), pos.alias("record_pos"),
                        F.substring("x.leader", 2, 1 << 30).alias("leader"), fields.alias("fields"),
                        vendor_campus(source).alias("_vendor"))
    record_id = F.try_element_at(F.filter("fields", lambda f: f["tag"] == "001"), F.lit(1))["value"]
    return out.join(dims, "_vendor", "left").select(
        "source_file", "record_pos", record_id.alias("record_id"), "campus", "leader", "fields")
