"""Write web pages as WARC records and read the archives back, without holding an oversized record whole.

A payload longer than ``SEGMENT_BYTES`` becomes several rows (record, segment number), each a WARC record of its own:
the first has the record's type, the others are continuations, as the format provides.  Spark's text writer puts the
rows into files, with the blank lines that end a record as line separator.  The reader splits the files before each
record's version line, so archives are read in parallel from any offset.  It carries a running SHA-1 from segment to
segment in order.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.llm.tables import small_side, stored
from thesisflow.session import run_folder

SEGMENT_BYTES = 1 << 16
REVISIT_BYTES = 1000
END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_types(pages: DataFrame) -> DataFrame:
    """Add payload (bytes), payload_bytes, payload_digest, record_type and refers_to to ``page_id, url, html``.

    Of equal payloads of ``REVISIT_BYTES`` or more, the page with the largest id is the response; the others revisit it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select(F.col("page_id"), payload.alias("payload")).select(
        "page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    repeated = stored(digests.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                      .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"),
                      "archive_repeats")
    rows = (pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
            .join(small_side(repeated), F.col("payload_digest") == F.col("digest"), "left"))
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return rows.select(
        "page_id", "url", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"))


def _segments(payload: Column, size: int) -> Column:
    """The payload in pieces of ``size`` bytes, also cut inside whatever looks like the start of a record."""
    whole = F.split(F.decode(payload, "ISO-8859-1"), f"(?<={VERSION[0]})(?={VERSION[1:]})".replace(".", "\\."))
    return F.flatten(F.transform(whole, lambda part: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length(part) - 1) / size)).cast("int")),
        lambda i: F.encode(F.substring(part, i * size + 1, F.lit(size)), "ISO-8859-1"))))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value.  Control characters can't stand in a header."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F]", " "),
                               F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one WARC record for each row of ``page_id, url, html`` into text files of a new folder ``path``."""
    last = F.size("segments") - 1
    short = F.octet_length("payload") <= segment_bytes
    no_start = ~F.col("payload").cast("string").contains(VERSION)
    rows = (record_types(pages).withColumn("row", F.monotonically_increasing_id())
            .withColumn("segments", F.when(F.col("record_type") == "revisit", F.array(F.lit(b"")))
                        .when(short & no_start, F.array("payload")).otherwise(_segments(F.col("payload"), segment_bytes)))
            .select("*", last.alias("last"), F.posexplode("segments").alias("segment", "block")))
    first, split = F.col("segment") == 0, F.col("last") > 0
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                    F.col("row").cast("string"), F.lit(">"))
    header = F.concat(
        F.lit(VERSION), _header("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation")),
        _header("WARC-Record-ID", F.when(first, name).otherwise(
            F.concat(F.regexp_replace(name, ">$", ":"), F.col("segment").cast("string"), F.lit(">")))),
        _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.when(F.col("url") != "", F.col("url"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Payload-Length", F.col("payload_bytes")),
        _header("WARC-Profile", F.when(F.col("record_type") == "revisit", F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Segment-Number", F.when(split, F.col("segment") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, name)),
        _header("WARC-Segment-Total-Length", F.when(split & (F.col("segment") == F.col("last")), F.col("payload_bytes"))),
        _header("Content-Type", F.lit("text/html; charset=utf-8")), _header("Content-Length", F.octet_length("block")))
    text = F.concat(header.cast("binary"), F.lit(b"\r\n"), F.col("block")).cast("string")
    rows.select(text.alias("value")).write.option("lineSep", END).text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored segment: headers as a map, the record and segment it belongs to, and its block of bytes."""
    value = F.regexp_replace(F.substring_index("value", END, 1), f"^{VERSION}", "").alias("head")
    size = F.octet_length(F.substring_index("value", END, 1)) + 5
    rows = spark.read.option("lineSep", END + VERSION).text(path).filter("value <> ''")
    return (rows.select(value, F.expr("cast(value as binary)").alias("bytes"), size.alias("from"))
            .withColumn("headers", F.expr("str_to_map(head, '\\r\\n', ': ')"))
            .select("headers", F.coalesce(F.col("headers")["WARC-Segment-Origin-ID"], F.col("headers")["WARC-Record-ID"])
                    .alias("record"), F.coalesce(F.col("headers")["WARC-Segment-Number"], F.lit("1")).cast("int")
                    .alias("segment"), F.substring("bytes", F.col("from"), F.col("headers")["Content-Length"].cast("int"))
                    .alias("block")))


def _running_digests(segments: DataFrame) -> DataFrame:
    """SHA-1 and length of records in several segments, taken up segment by segment."""

    def digest(batches):
        record, running, size = None, None, 0
        for batch in batches:
            out = []
            for name, block in zip(batch.column("record").to_pylist(), batch.column("block")):
                if name != record:
                    if record is not None:
                        out.append((record, running.hexdigest(), size))
                    record, running, size = name, hashlib.sha1(), 0
                running.update(block.as_buffer())
                size += len(block.as_buffer())
            yield _batch(out)
        if record is not None:
            yield _batch([(record, running.hexdigest(), size)])

    def _batch(rows):
        record, digest, size = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(record, pa.string()), pa.array(digest, pa.string()),
                                           pa.array(size, pa.int64())], ["record", "digest", "size"])

    return (segments.select("record", "segment", "block").repartition("record")
            .sortWithinPartitions("record", "segment").mapInArrow(digest, "record string, digest string, size long"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to, intact.

    Digest and length of a response are those of the bytes read; ``intact`` tells whether they are as written.  Those
    of a revisit, which has no payload of its own, are the ones it was written with.
    """
    found = read_segments(spark, path)
    head = lambda name: F.col("headers")[name]
    split = head("WARC-Segment-Number").isNotNull()
    first = found.filter(head("WARC-Type") != "continuation")
    single = first.filter(~split).select("headers", "record", F.sha1("block").alias("digest"),
                                         F.octet_length("block").cast("long").alias("size"))
    several = first.filter(split).select("headers", "record").join(_running_digests(found.filter(split)), "record")
    records = single.unionByName(several)
    revisit = head("WARC-Type") == "revisit"
    written = F.substring(head("WARC-Payload-Digest"), 6, 40), head("WARC-Payload-Length").cast("long")
    page = lambda name: F.expr(f"try_cast(split_part(trim(BOTH '<>' FROM headers['{name}']), ':', 3) as long)")
    return records.select(
        page("WARC-Record-ID").alias("page_id"), F.when(revisit, written[1]).otherwise(F.col("size")).alias("payload_bytes"),
        F.when(revisit, written[0]).otherwise(F.col("digest")).alias("payload_digest"),
        head("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        (revisit | (F.col("digest") == written[0]) & (F.col("size") == written[1])).alias("intact"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``page_id, url, html`` as WARC archives below the shared folder and return what is read back.

    Each row gives one record.  Null pages have an empty payload; rows that repeat, or lack an id, keep a record each.
    An empty table gives an empty result; other columns are ignored.
    """
    path = run_folder(pages.sparkSession, "web_archive")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list the records read back."""
    return archive_round_trip(spark.read.parquet(f"{tables_dir}/pages.parquet"))
