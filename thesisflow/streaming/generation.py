"""Streaming generation: a thesis gets its catalog record once its archive, deposit and public link have all arrived.

The archive listing, the ingest jobs and the link feed are three file streams.  Each appends what it brings to a stored
table of arrivals; Spark's checkpoint and the table's own log keep every arrival once, however a run ends.  Then the
documents that are complete and have no record yet get one.  Their records count once they are committed, so a run
that stops before leaves them to the next.

Only the earliest arrival of each key matters, so repeated jobs and daily repeated links are reduced before they are
joined, and neither the order of the streams nor the bounds of their batches change the result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.operators.generate import generate_records
from thesisflow.operators.inventory import normalize_ingests, raw_ingests
from thesisflow.operators.links import usable_links
from thesisflow.plans.common import write_table
from thesisflow.sources.archives import submission_documents
from thesisflow.sources.feed import scan_link_feed
from thesisflow.sources.submissions import parse_submissions, valid_submissions
from thesisflow.streaming.intake import _commit, _snapshots, written_rows

DOCUMENT_KEY = ["filename", "member", "landed_at"]


def cataloged_documents(archives: DataFrame, campuses: DataFrame) -> DataFrame:
    """Valid submissions of the campuses whose records are generated, with their campus."""
    wanted = campuses.filter(F.col("create_marc") & F.col("campus").isin(settings.GENERATING_CAMPUSES))
    code = F.col("submission.DISS_description.DISS_institution.DISS_inst_code")
    docs = submission_documents(archives).repartition(*DOCUMENT_KEY)  # spreads the parsing
    return (valid_submissions(parse_submissions(docs)).withColumn("inst_code", code)
            .join(F.broadcast(wanted.select("inst_code", "campus")), "inst_code")
            .select(*DOCUMENT_KEY, "campus", "submission"))


def deposits(inv_ingests: DataFrame, inv_objects: DataFrame) -> DataFrame:
    """Which archive file each ingest job stored under which ARK, and when: filename, merritt_ark, at."""
    return (normalize_ingests(raw_ingests(inv_objects, inv_ingests)).filter("filename is not null")
            .select("filename", "merritt_ark", F.col("submit_date").cast("timestamp_ntz").alias("at")))


def public_links(feed_lines: DataFrame) -> DataFrame:
    """Which ARK has which public link, and since when: merritt_ark, eschol_link, at."""
    return (usable_links(scan_link_feed(feed_lines)).filter("merritt_ark is not null")
            .select("merritt_ark", "eschol_link", F.col("fetched_on").cast("timestamp_ntz").alias("at")))


def complete_documents(documents: DataFrame, deposited: DataFrame, linked: DataFrame) -> DataFrame:
    """Documents whose three parts have arrived: the key, campus, eschol_link and ready_at (when the last one came).

    A file with several ARKs or links is ready with the first pair that is complete; ties go to the lesser link.
    """
    jobs = deposited.groupBy("filename", "merritt_ark").agg(F.min("at").alias("deposited_at"))
    links = linked.groupBy("merritt_ark").agg(F.min(F.struct("at", "eschol_link")).alias("link"))
    files = (jobs.join(links, "merritt_ark").groupBy("filename")
             .agg(F.min(F.struct(F.greatest("deposited_at", "link.at").alias("at"), "link.eschol_link")).alias("public")))
    return (documents.select(*DOCUMENT_KEY, "campus").dropDuplicates(DOCUMENT_KEY).join(files, "filename")
            .select(*DOCUMENT_KEY, "campus", F.col("public.eschol_link").alias("eschol_link"),
                    F.greatest(F.col("landed_at").cast("timestamp_ntz"), "public.at").alias("ready_at")))


def collect_arrivals(spark: SparkSession, landing: dict[str, str], folder: str, campuses: DataFrame,
                     inv_objects: DataFrame, files_per_batch: int = 1000) -> list[DataFrame]:
    """Append what is new in the ``landing`` folders to the stored arrivals: documents, deposits and links.

    ``landing`` has the paths of ``etd_archives``, ``inv_ingests`` and ``feed_lines``.  The three streams run side by
    side and end when they have read what was there at their start.
    """
    def stream(name: str) -> DataFrame:
        return (spark.readStream.schema(spark.read.parquet(landing[name]).schema)
                .option("maxFilesPerTrigger", files_per_batch).parquet(landing[name]))

    arrivals = {"documents": cataloged_documents(stream("etd_archives"), campuses),
                "deposits": deposits(stream("inv_ingests"), inv_objects),
                "links": public_links(stream("feed_lines"))}
    running = [rows.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoints/{name}")
               .trigger(availableNow=True).start(f"{folder}/{name}") for name, rows in arrivals.items()]
    for query in running:
        query.awaitTermination()
    return [spark.read.schema(rows.schema).parquet(f"{folder}/{name}") for name, rows in arrivals.items()]


def add_records(spark: SparkSession, documents: DataFrame, complete: DataFrame, folder: str, subjects: DataFrame,
                as_of: dt.date) -> None:
    """Write the catalog record of every complete document that has none yet."""
    done = len(dict(_snapshots(spark, folder)))
    attempt = f"{done:012d}-{uuid.uuid4().hex[:8]}"
    if done:
        written = written_rows(spark, folder, "records").withColumnRenamed("source_file", "filename")
        complete = complete.join(written.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_anti")
    ready = write_table(documents.drop("campus").dropDuplicates(DOCUMENT_KEY).join(complete, DOCUMENT_KEY),
                        f"{folder}/ready/{attempt}")
    records = reduce(DataFrame.unionByName,
                     [generate_records(ready, campus, as_of, subjects) for campus in settings.GENERATING_CAMPUSES])
    records.write.parquet(f"{folder}/records/{attempt}")
    _commit(spark, folder, attempt)
