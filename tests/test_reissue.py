"""Reissued catalog records on hand-worked rows and on whole tables.  The hand-worked rows are made up."""

import datetime as dt

from thesisflow import settings
from thesisflow.operators.reissue import exclusive_matches, outdated_deliveries
from thesisflow.plans.ledgers import Ledgers
from thesisflow.plans.reissue import catalog_reissue_run, due_for_reissue

URL = settings.VENDOR_URL_PREFIX


def at(n):
    return dt.datetime(2020, 1, n, 12)


def test_matches_that_are_exclusive_on_both_sides(spark):
    matches = spark.createDataFrame([
        ("i1", "l1", "p2"), ("i1", "l1", "p1"),  # one pair, with two vendor entries
        ("i2", "l2", "p3"), ("i3", "l2", "p4"),  # a link with two ISBNs
        ("i4", "l3", "p5"), ("i4", "l4", "p6"),  # an ISBN with two links
        ("i5", "l5", "p7"), ("i5", None, "p7"),  # a missing link is another one
        ("i6", "l6", "p8"), (None, "l6", "p9"),  # a missing ISBN is none
        ("i7", None, "p0")], "isbn string, eschol_link string, pq_id string")
    assert sorted(map(tuple, exclusive_matches(matches).collect())) == [("l1", "i1", "p1"), ("l6", "i6", "p8")]


def test_outdated_deliveries(spark):
    deliveries = spark.createDataFrame([
        ("l1", None, None, at(5)), ("l2", "", "", at(5)), ("l3", "u", "i0", at(5)), ("l4", "", "", at(5)),
        ("l5", "", "", at(5)), ("gone", "", "", at(1)), ("l2", "", "", at(5))],
        "eschol_link string, pq_link string, isbn string, date_delivered timestamp_ntz")
    ready = spark.createDataFrame([
        ("l1", "ucla", "a.zip", "m", at(6)), ("l1", "ucla", "b.zip", "m", at(6)), ("l1", "ucla", "c.zip", "m", at(4)),
        ("l2", "ucsd", "d.zip", "m", at(5)),  # landed at the very time of delivery
        ("l3", "ucla", "e.zip", "m", at(7)), ("l4", "uci", "f.zip", "m", at(2)), ("l5", "ucla", "g.zip", "m", at(2)),
        ("new", "ucla", "h.zip", "m", at(9))],
        "eschol_link string, campus string, filename string, member string, landed_at timestamp_ntz")
    matches = spark.createDataFrame([("i2", "l2", "p2"), ("i3", "l3", "p3"), ("i4", "l4", "p4")],
                                    "isbn string, eschol_link string, pq_id string")
    found = outdated_deliveries(deliveries, ready, matches)
    assert sorted((r.eschol_link, r.filename, r.corrected, r.isbn, r.pq_link) for r in found.collect()) == [
        ("l1", "b.zip", True, "", ""), ("l2", "d.zip", False, "i2", URL + "p2"), ("l3", "e.zip", True, "i0", "u")]


def test_reissue_job_writes_files_and_finds_nothing_again(spark, small, tmp_path):
    folder = str(tmp_path / "run")
    issued = catalog_reissue_run(spark, small, out_dir=folder).collect()
    assert 0 < len(issued) == len({r.eschol_link for r in issued})
    for r in issued:
        values = {(f.tag, s.code): s.value for f in r.fields for s in f.subfields or []}
        assert values.get(("020", "a"), "") == r.isbn
        links = [s.value for f in r.fields if f.tag == "856" for s in f.subfields if s.code == "u"]
        assert links == [r.eschol_link] + ([r.pq_link] if r.pq_link else [])
    logged = spark.read.parquet(f"{folder}/deliveries")
    led = Ledgers(spark, small, settings.DEFAULT_RUN_TS.date())
    assert logged.count() == led.deliveries.select("eschol_link").distinct().count()
    assert due_for_reissue(led, logged, settings.DEFAULT_RUN_TS).count() == 0
