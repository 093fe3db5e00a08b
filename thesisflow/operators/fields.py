"""Field-level rules shared by record generation and rewriting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.functions.text import after, before, blank, normalize_space
from thesisflow.sources.vendor import all_subfields

KEY = ["filename", "member", "landed_at"]

# Vendor language codes and the MARC language code written for each, in the
# vendor's order.  Codes compare ignoring case; an unknown code gives blanks.
LANGUAGE_CODES = {
    "en": "eng", "af": "afr", "as": "afr", "an": "ang", "ar": "ara", "ae": "ara", "ah": "ara",
    "bq": "baq", "ca": "cat", "ch": "chi", "ce": "chi", "cr": "hrv", "cz": "cze", "da": "dan",
    "du": "dum", "de": "dum", "dl": "dum", "es": "est", "ef": "est", "ez": "est", "fi": "fin",
    "fn": "fin", "fl": "dut", "fr": "fre", "fe": "fre", "fs": "fre", "ga": "glg", "ge": "ger",
    "gn": "ger", "gr": "gre", "hi": "haw", "hn": "haw", "he": "heb", "hg": "heb", "hy": "heb",
    "hu": "hun", "eh": "hun", "ic": "ice", "ir": "gle", "it": "ita", "ie": "ita", "ja": "eng",
    "je": "jpn", "jp": "jpr", "ko": "kor", "ke": "kor", "la": "lat", "el": "lat", "lv": "lav",
    "li": "lit", "me": "enm", "no": "nor", "ne": "nor", "pn": "per", "pl": "pol", "ph": "pol",
    "pr": "por", "pe": "por", "ro": "rum", "ru": "rus", "re": "rus", "sa": "san", "sd": "nso",
    "so": "sot", "sp": "spa", "sr": "spa", "sb": "spa", "se": "spa", "sl": "spa", "sw": "swe",
    "sg": "swe", "ss": "syr", "te": "tha", "to": "nai", "ts": "ven", "tu": "tur", "tw": "tsn",
    "uk": "ukr", "ue": "ukr", "we": "wel", "yi": "yid",
}

_S = "submission"


def s(path: str) -> Column:
    return F.col(f"{_S}.{path}")


def language_code(code: Column) -> Column:
    table = F.create_map(*[x for k, v in LANGUAGE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, F.lower(code)), F.lit("   "))


def institution_campus(submissions: DataFrame, campuses: DataFrame) -> DataFrame:
    """Adds ``campus`` by institution code (text; leading zeros matter)."""
    dims = F.broadcast(campuses.select(F.col("inst_code").alias("_code"), "campus"))
    return (submissions.join(dims, s("DISS_description.DISS_institution.DISS_inst_code") == F.col("_code"), "left")
            .drop("_code"))


# ---- names ---------------------------------------------------------------

def inverted_name(name: Column) -> Column:
    """``surname, fname middle`` with whitespace normalised (missing parts read '')."""
    return normalize_space(F.concat(blank(name["DISS_surname"]), F.lit(", "), blank(name["DISS_fname"]),
                                    F.lit(" "), blank(name["DISS_middle"])))


def direct_name(name: Column) -> Column:
    """``fname middle surname suffix``, skipping empty parts."""
    parts = [normalize_space(blank(name[p])) for p in ("DISS_fname", "DISS_middle", "DISS_surname", "DISS_suffix")]
    return F.concat_ws(" ", *[F.when(p != "", p) for p in parts])


def heading_parts(name: Column) -> Column:
    """(a, c, q, e) of a name heading: suffix in $c, parenthesised form in $q."""
    inv = inverted_name(name)
    suffix = normalize_space(blank(name["DISS_suffix"]))
    has_suffix = suffix != ""
    q = F.when(F.instr(inv, "(") > 0, F.concat(F.lit("("), before(after(inv, "("), ")"), F.lit(")")))
    return F.struct(
        F.when(has_suffix, inv).otherwise(F.concat(inv, F.lit(", "))).alias("a"),
        F.when(has_suffix, F.concat(F.lit(" "), suffix, F.lit(", "))).alias("c"),
        q.alias("q"), F.lit("author.").alias("e"))


def split_authors() -> tuple[Column, Column]:
    """The primary author (the first of that type, else NULL) and every other author, in order."""
    authors = F.coalesce(s("DISS_authorship.DISS_author"),
                         F.array().cast("array<struct<_type:string,DISS_name:struct<DISS_surname:string,"
                                        "DISS_fname:string,DISS_middle:string,DISS_suffix:string>>>"))
    indexed = F.transform(authors, lambda a, i: F.struct(a.alias("a"), i.alias("i")))
    primary = F.try_element_at(F.filter(indexed, lambda x: x["a"]["_type"] == "primary"), F.lit(1))
    others = F.filter(indexed, lambda x: primary.isNull() | (x["i"] != primary["i"]))
    return primary["a"], F.transform(others, lambda x: x["a"])


def contributor_headings(submissions: DataFrame) -> DataFrame:
    """Headings of the primary author and of every other author, in order."""
    primary, others = split_authors()
    rows = F.concat(
        F.when(primary.isNotNull(), F.array(F.struct(F.lit("primary").alias("role"), F.lit(1).alias("position"),
                                                     heading_parts(primary["DISS_name"]).alias("h"))))
        .otherwise(F.array().cast("array<struct<role:string,position:int,h:struct<a:string,c:string,q:string,e:string>>>")),
        F.transform(others, lambda x, j: F.struct(F.lit("additional").alias("role"), (j + 1).alias("position"),
                                                   heading_parts(x["DISS_name"]).alias("h"))))
    return (submissions.select(*KEY, F.explode(rows).alias("r"))
            .select(*KEY, "r.role", "r.position", "r.h.a", "r.h.c", "r.h.q", "r.h.e"))


# ---- title ---------------------------------------------------------------

def nonfiling(title: Column) -> Column:
    t = F.lower(title)
    return (F.when(t.substr(1, 2) == "a ", 2).when(t.substr(1, 3) == "an ", 3)
            .when(t.substr(1, 4) == "the ", 4).otherwise(0))


def sentence_case(t: Column) -> Column:
    return F.concat(F.upper(t.substr(1, 1)), F.lower(t.substr(F.lit(2), F.lit(1 << 30))))


def title_parts(title: Column, campus: Column) -> Column:
    """(main, subtitle, nonfiling): uci splits at ': ' and sentence-cases."""
    t = normalize_space(blank(title))
    split = F.instr(t, ": ") > 0
    uci_main = F.when(split, sentence_case(before(t, ": "))).otherwise(sentence_case(t))
    uci_sub = F.when(split, F.lower(after(t, ": ")))
    is_uci = campus == "uci"
    return F.struct(F.when(is_uci, uci_main).otherwise(t).alias("main"),
                    F.when(is_uci, uci_sub).alias("subtitle"),
                    nonfiling(blank(title)).alias("nonfiling"))


def title_statements(submissions: DataFrame, campuses: DataFrame) -> DataFrame:
    df = institution_campus(submissions, campuses).filter(F.col("campus").isin(settings.GENERATING_CAMPUSES))
    p = title_parts(s("DISS_description.DISS_title"), F.col("campus"))
    return df.select(*KEY, "campus", p["main"].alias("main"), p["subtitle"].alias("subtitle"),
                     p["nonfiling"].alias("nonfiling"))


# ---- abstract ------------------------------------------------------------

def cap_abstract(text: Column) -> Column:
    limit = settings.ABSTRACT_LIMIT
    return (F.when((text.isNull()) | (text == ""), F.lit(None).cast("string"))
            .when(F.length(text) > limit, F.concat(text.substr(1, limit), F.lit("...")))
            .otherwise(text))


def generated_abstract(paras: Column) -> Column:
    """Paragraphs, whitespace normalised, each followed by U+00A0."""
    joined = F.array_join(F.transform(paras, lambda p: F.concat(normalize_space(blank(p)), F.lit("\u00a0"))), "")
    return cap_abstract(F.when(F.size(paras) > 0, joined))


def vendor_abstract(fields_col: Column) -> Column:
    """All 520$a in order, joined without a separator."""
    vals = all_subfields(fields_col, "520", "a")
    return cap_abstract(F.when(F.size(vals) > 0, F.array_join(vals, "")))


def assemble_abstracts(submissions: DataFrame, vendor_records: DataFrame) -> DataFrame:
    gen = submissions.select(F.lit("generated").alias("origin"), F.col("filename").alias("key_a"),
                             F.col("member").alias("key_b"), "landed_at",
                             generated_abstract(F.coalesce(s("DISS_content.DISS_abstract.DISS_para"),
                                                           F.array().cast("array<string>"))).alias("abstract"))
    ven = vendor_records.select(F.lit("vendor").alias("origin"), F.col("source_file").alias("key_a"),
                                F.col("record_pos").cast("string").alias("key_b"),
                                F.lit(None).cast("timestamp_ntz").alias("landed_at"),
                                vendor_abstract(F.col("fields")).alias("abstract"))
    return gen.unionByName(ven)


# ---- subjects and shelf numbers -------------------------------------------

def keywords(kw: Column) -> Column:
    parts = F.flatten(F.transform(F.coalesce(kw, F.array().cast("array<string>")),
                                  lambda k: F.split(blank(k), ", ", -1)))
    return F.filter(parts, lambda x: x != "")


def discipline(dept: Column, campus: Column) -> Column:
    return (F.when(campus == "uci", before(dept, " -"))
            .when(campus == "ucla", F.when(F.length(dept) > 5, dept.substr(F.lit(1), F.length(dept) - 5))
                  .otherwise(F.lit("")))
            .otherwise(dept))


def subject_terms(submissions: DataFrame, campuses: DataFrame) -> DataFrame:
    df = institution_campus(submissions, campuses).filter(F.col("campus").isin(settings.GENERATING_CAMPUSES))
    dept = blank(s("DISS_description.DISS_institution.DISS_inst_contact"))
    return df.select(*KEY, "campus", keywords(s("DISS_description.DISS_categorization.DISS_keyword")).alias("keywords"),
                     discipline(dept, F.col("campus")).alias("discipline"))


def shelf_subject(dept: Column) -> Column:
    """Department cut before its first '-', then before 'with', right-trimmed."""
    cut = F.substring_index(F.substring_index(dept, "-", 1), "with", 1)
    return F.regexp_replace(cut, r" +$", "")


def degree_numbers(degree: Column) -> Column:
    return F.concat(F.when(degree.contains("Ph.") | degree.contains("Ed."), F.array(F.lit("791.9")))
                    .otherwise(F.array().cast("array<string>")),
                    F.when(degree.contains("M."), F.array(F.lit("791.8"))).otherwise(F.array().cast("array<string>")))


def call_numbers(submissions: DataFrame, campuses: DataFrame, subjects: DataFrame) -> DataFrame:
    uci_code = campuses.filter(F.col("campus") == "uci").select(F.col("inst_code").alias("_code"))
    df = submissions.join(F.broadcast(uci_code), s("DISS_description.DISS_institution.DISS_inst_code") == F.col("_code"),
                          "left_semi")
    subj = shelf_subject(blank(s("DISS_description.DISS_institution.DISS_inst_contact")))
    codes = F.broadcast(subjects.select(F.col("subject").alias("_subject"), F.col("code").alias("_code")))
    df = df.select(*KEY, subj.alias("subject"), blank(s("DISS_description.DISS_degree")).alias("_degree"),
                   blank(s("DISS_description.DISS_dates.DISS_comp_date")).alias("year"))
    df = df.join(codes, F.col("subject") == F.col("_subject"), "left")
    return df.select(*KEY, F.lit("LD").alias("class"), degree_numbers(F.col("_degree")).alias("numbers"), "subject",
                     F.when(F.col("_code").isNotNull(), F.concat(F.lit("."), F.col("_code"))).alias("subject_code"),
                     "year", F.when(F.col("_code").isNull(), F.lit("unknown_subject")).alias("error"))
