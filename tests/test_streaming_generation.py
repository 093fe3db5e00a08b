"""Streaming catalog records: what waits, what is ready, and that each record is written once."""

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from thesisflow.operators.inventory import normalize_ingests, raw_ingests
from thesisflow.plans.intake import submissions
from thesisflow.plans.streaming import incremental_generation
from thesisflow.sources.feed import scan_link_feed
from thesisflow.streaming import generation

STREAMS = {"etd_archives": "landed_at", "inv_ingests": "submitted", "feed_lines": "fetched_on"}


def expected(spark, root):
    """Every archive, job and link tried with every other: {(filename, member, landed_at): (campus, ready_at)}."""
    table = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in (*STREAMS, "inv_objects", "campuses")}
    campus = {r.inst_code: r.campus for r in table["campuses"].collect() if r.create_marc}
    jobs = normalize_ingests(raw_ingests(table["inv_objects"], table["inv_ingests"])).collect()
    since = {}
    for r in scan_link_feed(table["feed_lines"]).withColumn("at", F.col("fetched_on").cast("timestamp_ntz")).collect():
        if r.error is None and r.eschol_link:
            since.setdefault(r.merritt_ark, []).append(r.at)
    by_file = {}
    for job in jobs:
        by_file.setdefault(job.filename, []).extend(max(job.submit_date, at) for at in since.get(job.merritt_ark, []))
    code = "submission.DISS_description.DISS_institution.DISS_inst_code"
    return {(d.filename, d.member, d.landed_at): (campus[d.code], min(max(d.landed_at, at) for at in by_file[d.filename]))
            for d in submissions(spark, root).select("filename", "member", "landed_at", F.col(code).alias("code")).collect()
            if campus.get(d.code) in ("uci", "ucla", "ucsd") and by_file.get(d.filename)}


def test_records_follow_the_last_part_in_any_batches(spark, small, tmp_path, monkeypatch):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name in ("inv_objects", "campuses", "subjects"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")

    def land(name, condition):
        rows = spark.read.parquet(f"{small}/{name}.parquet").filter(condition)
        rows.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")

    # The links run ahead of the archives, and the ingest jobs come last.
    land("feed_lines", "true")
    land("etd_archives", "landed_at < '2019-09-01'")
    land("inv_ingests", "submitted < '2019-06-01'")
    first = incremental_generation(spark, root, out_dir=out).count()
    land("etd_archives", "landed_at >= '2019-09-01'")
    land("inv_ingests", "submitted >= '2019-06-01'")

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as m:
        m.setattr(generation, "_commit", stop)
        with pytest.raises(InterruptedError):
            incremental_generation(spark, root, out_dir=out)
    found = incremental_generation(spark, root, out_dir=out)
    want = expected(spark, small)
    assert {(r.filename, r.member, r.landed_at): (r.campus, r.ready_at) for r in found.collect()} == want
    assert 0 < first < len(want) == found.count()
    records = generation.written_rows(spark, out, "records").select("source_file", "member", "landed_at", "campus")
    assert rows_of_spark(records) == rows_of_spark(found.drop("ready_at"))
