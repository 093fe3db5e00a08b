"""Landed submission archives: the submission documents inside them."""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.sources.mounted import list_files, mounted_folder
from thesisflow.sources.pieces import decoded_path


def is_submission_member(member) -> F.Column:
    """A member ending ``_DATA.xml`` whose last path segment is not a dot file."""
    last = F.substring_index(member, "/", -1)
    return member.endswith("_DATA.xml") & ~last.startswith(".")


def _submissions_in(file: str | pa.BufferReader) -> list[tuple[str | None, str | None]]:
    """Name and text of each submission document in a zip file; one empty entry if any can't be read in full."""
    try:
        with zipfile.ZipFile(file) as archive:
            names = [n for n in dict.fromkeys(archive.namelist())
                     if n.endswith("_DATA.xml") and not n.rsplit("/", 1)[-1].startswith(".")]
            return [(n, archive.read(n).decode("utf-8")) for n in names]
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError):
        return [(None, None)]


# Texts are handed on in batches of about so many characters.
BATCH_CHARS = 4 << 20


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of zip files ``(file, landed_at, zip)``; ``zip`` is the path to open, or the file's bytes."""
    for batch in batches:
        row, members, texts, chars = [], [], [], 0
        zips = batch.column("zip")
        for i, archive in enumerate(zips):
            for member, text in _submissions_in(
                    archive.as_py() if pa.types.is_string(zips.type) else pa.BufferReader(archive.as_buffer())):
                row.append(i)
                members.append(member)
                texts.append(text)
                chars += len(text or "")
            if chars >= BATCH_CHARS or i == len(zips) - 1:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file").take(pa.array(row, pa.int64())), pa.array(members, pa.string()),
                     pa.array(texts, pa.string()), batch.column("landed_at").take(pa.array(row, pa.int64()))],
                    ["file", "member", "xml", "landed_at"])
                row, members, texts, chars = [], [], [], 0


def load_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Submission documents of the zip files below ``path``, in the form of :func:`scan_submission_archives`.

    A file lies in a folder ``landed_at=<time>``, or else landed when it was last changed.  Only the submission
    documents are unpacked, on the executors; other members may be of any size or damaged.  A file that is no zip file,
    or whose documents can't be read in full as UTF-8, gives one row with ``error = 'unreadable_archive'``.

    A landing folder may hold millions of small files.  If it is mounted on every machine, tasks list and open them;
    files of other stores pass through Spark's reader, which lists them all at once.
    """
    folder = mounted_folder(spark, path)
    if folder:
        files = list_files(spark, folder).withColumn("zip", F.col("path"))
    else:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .withColumnRenamed("content", "zip"))
    name = decoded_path(F.col("path"))
    landed = F.regexp_extract(name, "/landed_at=([^/]*)/[^/]*$", 1)
    files = files.select(F.substring_index(name, "/", -1).alias("file"), F.coalesce(
        landed.try_cast("timestamp_ntz"), F.col("modificationTime").cast("timestamp_ntz")).alias("landed_at"), "zip")
    return (files.mapInArrow(_unpack, "file string, member string, xml string, landed_at timestamp_ntz").distinct()
            .select(F.col("file").alias("filename"), "member", "xml", "landed_at",
                    F.when(F.col("member").isNull(), F.lit("unreadable_archive")).alias("error")))


def submission_documents(archives: DataFrame) -> DataFrame:
    """Submission documents of an archive listing, repeats kept.

    ``archives`` holds one row per archive member (filename, member, content,
    landed_at). Jobs that fold documents into a ledger use this form: repeated
    identical rows collapse in the ledger's own aggregation, so the document
    text is never shuffled for de-duplication.
    """
    return (archives
            .filter(is_submission_member(F.col("member")))
            .select("filename", "member", F.col("content").alias("xml"), "landed_at"))


def scan_submission_archives(archives: DataFrame) -> DataFrame:
    """One row per distinct submission document, plus one per unreadable archive.

    Unreadable archives are listed with a NULL member; they give a row with
    ``error = 'unreadable_archive'`` and the run goes on.
    """
    docs = (submission_documents(archives).dropDuplicates(["filename", "member", "xml", "landed_at"])
            .withColumn("error", F.lit(None).cast("string")))
    bad = (archives.filter(F.col("member").isNull())
           .select("filename", "landed_at").dropDuplicates()
           .select("filename", F.lit(None).cast("string").alias("member"),
                   F.lit(None).cast("string").alias("xml"), "landed_at",
                   F.lit("unreadable_archive").alias("error")))
    return docs.unionByName(bad)


# Reference SQL (DuckDB).
SUBMISSION_DOCUMENTS_SQL = """
SELECT DISTINCT filename, member, content AS xml, landed_at, CAST(NULL AS VARCHAR) AS error
FROM etd_archives
WHERE suffix(member, '_DATA.xml') AND NOT starts_with(string_split(member, '/')[-1], '.')
UNION ALL
SELECT DISTINCT filename, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), landed_at, 'unreadable_archive'
FROM etd_archives WHERE member IS NULL
"""
