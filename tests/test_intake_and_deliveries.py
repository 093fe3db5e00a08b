"""Streaming intake, late replies, the delivery match rule and damaged vendor files.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from thesisflow.plans.intake import intake_run
from thesisflow.plans.ledgers import gateway_ledger
from thesisflow.plans.streaming import incremental_intake
from thesisflow.sources.vendor import scan_vendor_catalog
from thesisflow.streaming import intake
from thesisflow.streaming.intake import written_rows


def test_streamed_folder_gives_the_ledger_of_one_run(spark, small, tmp_path):
    folder = str(tmp_path / "tables")
    spark.read.parquet(f"{small}/etd_archives.parquet").repartition(4).write.parquet(f"{folder}/etd_archives.parquet")
    spark.read.parquet(f"{small}/campuses.parquet").write.parquet(f"{folder}/campuses.parquet")
    whole = intake_run(spark, small)
    assert rows_of_spark(incremental_intake(spark, folder, str(tmp_path / "out"))) == rows_of_spark(whole)
    assert rows_of_spark(incremental_intake(spark, small)) == rows_of_spark(whole)
    deposits = written_rows(spark, str(tmp_path / "out" / "ledger"), "deposits")
    assert deposits.count() == deposits.distinct().count()


def test_stopped_and_replayed_batches_request_each_deposit_once(spark, small, tmp_path, monkeypatch):
    campuses = spark.read.parquet(f"{small}/campuses.parquet")
    archives = spark.read.parquet(f"{small}/etd_archives.parquet").filter("landed_at < '2019-06-01'")
    early, late = archives.filter("landed_at < '2019-04-15'"), archives.filter("landed_at >= '2019-04-15'")
    once, again = str(tmp_path / "once"), str(tmp_path / "again")
    for n, batch in enumerate((early, late)):
        intake.fold_batch(spark, batch, n, once, campuses)

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as m:
        m.setattr(intake, "_commit", stop)
        with pytest.raises(InterruptedError):
            intake.fold_batch(spark, early, 0, again, campuses)
    for n, batch in ((0, early), (1, late), (1, late)):  # the last batch is replayed after its commit
        intake.fold_batch(spark, batch, n, again, campuses)
    for name in ("deposits", "quarantine"):
        found = rows_of_spark(written_rows(spark, again, name))
        assert found == rows_of_spark(written_rows(spark, once, name))
    assert rows_of_spark(intake.ledger(spark, again)) == rows_of_spark(intake.ledger(spark, once))
    assert written_rows(spark, again, "deposits").count() > 0


def test_ledger_without_date_keeps_late_replies(spark):
    day = dt.datetime(2031, 1, 1)
    parsed = spark.createDataFrame([(1, day, "p1", "i", "a", "t")],
                                   "request_id long, requested_at timestamp_ntz, pq_id string, isbn string, "
                                   "author string, title string")
    assert gateway_ledger(parsed).count() == 1
    assert gateway_ledger(parsed, dt.date(2020, 3, 5)).count() == 0


def test_invalid_byte_leaves_other_files_readable(spark, small):
    files = spark.read.parquet(f"{small}/vendor_files.parquet")
    first = files.agg(F.min("source_file")).first()[0]
    damaged = files.withColumn("content", F.when(F.col("source_file") == first, F.overlay(
        F.col("content"), F.lit(b"\xff"), 400, 1)).otherwise(F.col("content")))
    campuses = spark.read.parquet(f"{small}/campuses.parquet")
    whole, found = (scan_vendor_catalog(table, campuses) for table in (files, damaged))
    others = F.col("source_file") != first
    assert rows_of_spark(found.filter(others)) == rows_of_spark(whole.filter(others))
    assert found.count() == whole.count()
