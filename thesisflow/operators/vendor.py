"""Checks on vendor catalog records and whole-file acceptance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.sources.vendor import first_subfield


def validate_vendor_records(records: DataFrame, matches: DataFrame) -> DataFrame:
    """At most one error per record: an ISBN with no pending match, else no link.

    Matches that have a ``day`` count only for records of that day.
    """
    keys = ["isbn", *(c for c in matches.columns if c == "day")]
    known = matches.select(*keys).filter(F.col("isbn").isNotNull()).distinct().withColumn("_known", F.lit(True))
    has_link = F.exists(F.filter("fields", lambda f: f["tag"] == "856"),
                        lambda f: F.exists(f["subfields"], lambda s: (s["code"] == "u")
                                           & (F.coalesce(s["value"], F.lit("")) != "")))
    return (records.withColumn("isbn", first_subfield(F.col("fields"), "020", "a")).join(known, keys, "left")
            .select("source_file", "record_pos", "record_id", "isbn",
                    F.when(F.col("_known").isNull(), F.lit("unknown_isbn"))
                    .when(~F.coalesce(has_link, F.lit(False)), F.lit("missing_link"))
                    .alias("error")))


def gate_vendor_files(records: DataFrame, errors: DataFrame) -> DataFrame:
    """Accept or reject whole files: any record error or an unknown campus rejects.

    Errors are counted per (file, kind) first, so a file with very many bad
    records never gathers them in one list; the sorted error array is then
    rebuilt from the counts.
    """
    files = records.groupBy("source_file").agg(F.first("campus", ignorenulls=True).alias("campus"),
                                               F.count(F.lit(1)).alias("n_records"))
    by_kind = (errors.filter(F.col("error").isNotNull()).groupBy("source_file", "error").count()
               .groupBy("source_file").agg(F.collect_list(F.struct("error", "count")).alias("_kinds")))
    campus_ok = F.col("campus").isNotNull() & F.col("campus").isin(settings.REWRITING_CAMPUSES)
    errs = F.array_sort(F.concat(
        F.flatten(F.transform(F.coalesce(F.col("_kinds"), F.array().cast("array<struct<error:string,count:bigint>>")),
                              lambda k: F.array_repeat(k["error"], k["count"].cast("int")))),
        F.when(campus_ok, F.array().cast("array<string>")).otherwise(F.array(F.lit("unknown_campus")))))
    return (files.join(by_kind, "source_file", "left")
            .select("source_file", "campus", (F.size(errs) == 0).alias("accepted"),
                    errs.alias("errors"), "n_records"))


def accepted_records(records: DataFrame, gate: DataFrame) -> DataFrame:
    """Records of accepted files only."""
    return records.join(gate.filter("accepted").select("source_file"), "source_file", "left_semi")


# Vendor name patterns: given name; given and middle name; given name and suffix.
NAME_GIVEN = r"^([^,]*),\s([^\s,]+)\.$"
NAME_GIVEN_MIDDLE = r"^([^,]*),\s([^,]+)\s([^,]+)\.$"
NAME_SUFFIX = r"^([^,]+),\s(.*),\s(.*)\.$"


def _dot_if_initial(c):
    return F.when(F.length(c) == 1, F.lit(".")).otherwise(F.lit(""))


def standardize_author_names(records: DataFrame) -> DataFrame:
    """Heading and byline from the vendor's free-text 100$a.

    Each of three patterns is tried; the heading joins the results of those
    that match, with full stops restored after initials and Jr/Sr.  The byline
    is ``by`` and the name in direct order with one final full stop.
    """
    has100 = records.filter(F.exists("fields", lambda f: f["tag"] == "100"))
    name = F.try_element_at(F.transform(F.filter(F.try_element_at(
        F.filter("fields", lambda f: f["tag"] == "100"), F.lit(1))["subfields"],
        lambda s: s["code"] == "a"), lambda s: s["value"]), F.lit(1))
    df = has100.select("source_file", "record_pos", name.alias("name"))
    n = F.col("name")

    def g(p, i):
        return F.regexp_extract(n, p, i)

    p1 = F.when(n.rlike(NAME_GIVEN), F.concat(g(NAME_GIVEN, 1), F.lit(", "), g(NAME_GIVEN, 2),
                                               _dot_if_initial(g(NAME_GIVEN, 2)), F.lit(", ")))
    p2 = F.when(n.rlike(NAME_GIVEN_MIDDLE), F.concat(
        g(NAME_GIVEN_MIDDLE, 1), F.lit(", "), g(NAME_GIVEN_MIDDLE, 2), F.lit(" "),
        g(NAME_GIVEN_MIDDLE, 3), _dot_if_initial(g(NAME_GIVEN_MIDDLE, 3)), F.lit(", ")))
    suffix = g(NAME_SUFFIX, 3)
    p3 = F.when(n.rlike(NAME_SUFFIX), F.concat(
        g(NAME_SUFFIX, 1), F.lit(" "), g(NAME_SUFFIX, 2), F.lit(", "), suffix,
        F.when(suffix.isin("Jr", "Sr"), F.lit(".")).otherwise(F.lit("")), F.lit(", ")))
    heading = F.concat(F.coalesce(p1, F.lit("")), F.coalesce(p2, F.lit("")), F.coalesce(p3, F.lit("")))
    byline = (F.when(n.rlike(NAME_SUFFIX), F.concat(F.lit("by "), g(NAME_SUFFIX, 2), F.lit(" "),
                                                     g(NAME_SUFFIX, 1), F.lit(", "), suffix, F.lit(".")))
              .when(n.rlike(NAME_GIVEN_MIDDLE), F.concat(
                  F.lit("by "), g(NAME_GIVEN_MIDDLE, 2), F.lit(" "), g(NAME_GIVEN_MIDDLE, 3),
                  _dot_if_initial(g(NAME_GIVEN_MIDDLE, 3)), F.lit(" "), g(NAME_GIVEN_MIDDLE, 1), F.lit(".")))
              .when(n.rlike(NAME_GIVEN), F.concat(
                  F.lit("by "), g(NAME_GIVEN, 2), _dot_if_initial(g(NAME_GIVEN, 2)), F.lit(" "),
                  g(NAME_GIVEN, 1), F.lit("."))))
    return df.select("source_file", "record_pos", "name", heading.alias("heading"), byline.alias("byline"))
