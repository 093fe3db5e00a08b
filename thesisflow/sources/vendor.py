"""Vendor catalog files: binary ISO 2709 records, decoded with JVM expressions.

Each file is split at the record terminator, and each record at the
directory, field and subfield delimiters, with built-in string and
higher-order array functions; no Python runs per record.  The leader's record
length and base address and every directory entry's length and offset are
checked against the bytes, so a damaged record is flagged, not misread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.sources.pieces import decoded_path, read_pieces

CATALOG_COLUMNS = ["source_file", "record_pos", "record_id", "campus", "leader", "fields", "error"]
RECORD_END = "\x1d"
FIELD_END = "\x1e"
SUBFIELD_MARK = "\x1f"
_BIG = 1 << 30


def _is_control(tag: Column) -> Column:
    return tag < F.lit("010")


def decode_fields(entries: Column) -> Column:
    """Directory entries (tag, body) to the field struct array."""
    def one(e):
        control = _is_control(e["tag"])
        subs = F.filter(F.split(e["body"].substr(F.lit(3), F.lit(_BIG)), SUBFIELD_MARK, -1),
                        lambda s, i: i > 0)
        return F.struct(
            e["tag"].alias("tag"),
            F.when(~control, e["body"].substr(1, 1)).alias("ind1"),
            F.when(~control, e["body"].substr(2, 1)).alias("ind2"),
            F.when(control, e["body"]).alias("value"),
            F.when(~control, F.transform(subs, lambda s: F.struct(
                s.substr(1, 1).alias("code"), s.substr(F.lit(2), F.lit(_BIG)).alias("value"))))
            .alias("subfields"))
    return F.transform(entries, one)


def directory_entries(directory: Column, pieces: Column) -> Column:
    """Pair each 12-character directory entry with its field body.

    The per-element values enter the lambda as its own arguments, so each
    record's text is split once, however many fields it has.
    """
    slots = F.regexp_extract_all(directory, F.lit("(?s).{12}"), 0)
    return F.zip_with(slots, F.slice(pieces, 1, F.size(slots)), lambda d, body: F.struct(
        d.substr(1, 3).alias("tag"),
        d.substr(4, 4).try_cast("int").alias("len"),
        d.substr(8, 5).try_cast("int").alias("start"),
        body.alias("body")))


def offsets_agree(entries: Column) -> Column:
    """Every directory length and offset matches the bytes, in one pass."""
    start = F.struct(F.lit(0).alias("pos"), F.lit(True).alias("ok"))

    def step(acc, e):
        size = F.octet_length(e["body"]) + 1
        return F.struct((acc["pos"] + size).alias("pos"),
                        (acc["ok"] & (e["len"] == size) & (e["start"] == acc["pos"])).alias("ok"))
    return F.aggregate(entries, start, step, lambda acc: acc["ok"])


def split_records(files: DataFrame) -> DataFrame:
    """One row per record of each file: (source_file, received_at, record_pos, rec), bytes as they are."""
    # One character per byte: splitting text that is not UTF-8 would change its bytes.
    text = F.decode("content", "ISO-8859-1")
    return (files.select("source_file", "received_at",
                         F.posexplode(F.split(text, RECORD_END, -1)).alias("_pos", "rec"))
            .filter(F.col("rec") != "")
            .select("source_file", "received_at", (F.col("_pos") + 1).alias("record_pos"),
                    F.encode("rec", "ISO-8859-1").cast("string").alias("rec")))


def decode_records(recs: DataFrame) -> DataFrame:
    """Adds ``fields`` (NULL for a damaged record) and ``ok`` to rows with ``rec``.

    Stages: locate the directory, split the field area once, pair entries
    with bodies, then check lengths and decode.  Leader lengths and every
    directory entry are checked against the bytes, which must be UTF-8.
    """
    recs = recs.withColumn("_utf8", F.is_valid_utf8("rec")).withColumn("rec", F.make_valid_utf8("rec"))
    dir_end = F.instr(F.col("rec"), FIELD_END)
    located = recs.withColumn("_dir_end", dir_end)
    parts = located.select(
        "*", F.col("rec").substr(F.lit(25), F.col("_dir_end") - 25).alias("_directory"),
        F.split(F.col("rec").substr(F.col("_dir_end") + 1, F.lit(_BIG)), FIELD_END, -1).alias("_pieces"))
    paired = parts.withColumn("_entries", directory_entries(F.col("_directory"), F.col("_pieces")))
    leader = F.col("rec").substr(1, 24)
    n = F.size("_entries")
    ok = (F.col("_utf8") & (F.length(leader) == 24) & (F.col("_dir_end") > 25) & (F.length("_directory") % 12 == 0)
          & (leader.substr(1, 5).try_cast("int") == F.octet_length("rec") + 1)
          & (leader.substr(13, 5).try_cast("int") == F.col("_dir_end"))
          & (F.size("_pieces") == n + 1) & (F.element_at("_pieces", -1) == "")
          & offsets_agree(F.col("_entries")))
    checked = paired.withColumn("ok", F.coalesce(ok, F.lit(False)))
    return (checked.withColumn("fields", F.when(F.col("ok"), decode_fields(F.col("_entries"))))
            .drop("_dir_end", "_directory", "_pieces", "_entries", "_utf8"))


def vendor_campus(source_file: Column) -> Column:
    """The campus name in ``UC <name> MARC ...``."""
    return F.regexp_extract(source_file, r"UC (.*?) MARC", 1)


def scan_vendor_catalog(vendor_files: DataFrame, campuses: DataFrame) -> DataFrame:
    """Vendor records as rows; the leader's position 10 becomes ``a`` (UTF-8).

    Files are those whose name ends in ``unx`` (any case).  A record whose
    lengths disagree has NULL fields and ``error = 'bad_record'``.  The files are few and short beside the work of
    decoding them, so they are dealt out first.
    """
    files = vendor_files.filter(F.lower(F.col("source_file")).endswith("unx")).repartition("source_file")
    return _record_rows(split_records(files), campuses).select(*CATALOG_COLUMNS, "received_at")


def _record_rows(recs: DataFrame, campuses: DataFrame) -> DataFrame:
    """Decoded records of ``recs`` (with ``source_file``, ``record_pos`` and ``rec``) and their campus."""
    # campuses is a fixed ten-row dimension table.
    dims = F.broadcast(campuses.select(F.col("vendor_name").alias("_vendor"), F.col("campus")))
    decoded = decode_records(recs)
    out = (decoded.select(*[c for c in decoded.columns if c not in ("rec", "fields", "ok")],
                          F.overlay(F.col("rec").substr(1, 24), F.lit("a"), 10, 1).alias("leader"),
                          "fields",
                          F.when(~F.col("ok"), F.lit("bad_record")).alias("error"),
                          vendor_campus(F.col("source_file")).alias("_vendor"))
           .join(dims, "_vendor", "left"))
    record_id = F.try_element_at(F.filter("fields", lambda f: f["tag"] == "001"), F.lit(1))["value"]
    return out.withColumn("record_id", record_id)


# The folders that exported catalog files lie in; their own names carry no meaning.
_EXPORTED = r"/campus=([^/]*)/day=[^/]*/origin=[^/]*/[^/]*$"


def load_catalog_folder(spark: SparkSession, path: str, campuses: DataFrame) -> DataFrame:
    """Records of every binary catalog file below ``path``, as :func:`scan_vendor_catalog` gives them.

    Reads the vendor's files (names ending in ``unx``, any case) and those of
    :func:`thesisflow.sinks.catalog.export_catalog_binary`, whose campus is that of their folder; other files are
    skipped.  Files are read by record, so many tasks share a large one.
    """
    exported = F.regexp_extract("file", _EXPORTED, 1)
    wanted = (F.lower("file").endswith("unx") | (exported != ""))
    pieces = read_pieces(spark, path, RECORD_END, wanted).filter(F.col("piece") != "")
    rows = _record_rows(pieces.select(
        F.substring_index(decoded_path(F.col("file")), "/", -1).alias("source_file"), F.col("position").alias("record_pos"),
        F.col("piece").alias("rec"), F.when(exported != "", exported).alias("_folder")), campuses)
    return rows.withColumn("campus", F.coalesce("_folder", "campus")).select(*CATALOG_COLUMNS)


def first_subfield(fields: Column, tag: str, code: str) -> Column:
    """The first ``$code`` of the first-seen ``tag`` fields, in order."""
    subs = F.flatten(F.transform(F.filter(fields, lambda f: f["tag"] == tag),
                                 lambda f: F.filter(f["subfields"], lambda s: s["code"] == code)))
    return F.try_element_at(subs, F.lit(1))["value"]


def all_subfields(fields: Column, tag: str, code: str) -> Column:
    return F.transform(F.flatten(F.transform(F.filter(fields, lambda f: f["tag"] == tag),
                                             lambda f: F.filter(f["subfields"], lambda s: s["code"] == code))),
                       lambda s: s["value"])
