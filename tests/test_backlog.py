"""The thesis backlog on hand-worked rows and against SQL.  All rows are made up."""

import datetime as dt

from oracle import assert_same, duck
from thesisflow.operators.backlog import THESIS_BACKLOG_SQL, backlog_counts, thesis_backlog
from thesisflow.plans.backlog import thesis_backlog_run
from thesisflow.plans.intake import distinct_submissions
from thesisflow.operators.metadata import clean_metadata, flatten_metadata
from thesisflow.plans.ledgers import Ledgers

DAY = [dt.date(2020, 1, n) for n in range(1, 10)]


def at(n):
    return dt.datetime(2020, 1, n, 12)


def test_each_thesis_has_one_row_whatever_its_ledgers_hold(spark):
    make = spark.createDataFrame
    campuses = make([("full", "aa", True, True), ("later", "aa", True, True), ("plain", "bb", False, False)],
                    "campus string, eschol_abbr string, eschol boolean, delivery_marc boolean")
    landings = make([(f"PQETD:{i}", at(n)) for i, n in (
        ("aa1", 3), ("aa1", 2), ("aa2", 1), ("aa3", 1), ("aa4", 4), ("bb1", 1), ("cc1", 1))], "local_id string, landed_at timestamp_ntz")
    ingests = make([("PQETD:aa1", "k1", DAY[4]), ("PQETD:aa1", "k2", DAY[3]), ("PQETD:aa2", "k3", None),
                    ("PQETD:aa3", "k4", DAY[1]), ("PQETD:bb1", "k5", DAY[1])],
                   "local_id string, merritt_ark string, complete_date date")
    links = make([("l1", DAY[6], "k1"), ("l2", DAY[5], "k2"), ("l3", None, "k2"), ("l4", None, "k4")],
                 "eschol_link string, merritt_submit_date date, merritt_ark string")
    deliveries = make([("l1", at(8)), ("l2", at(7)), ("other", at(1))], "eschol_link string, date_delivered timestamp_ntz")
    backlog = thesis_backlog(landings, ingests, links, deliveries, campuses, DAY[8])
    assert sorted(map(tuple, backlog.collect())) == [
        ("PQETD:aa1", "full", DAY[1], DAY[3], DAY[5], DAY[6], None, None),
        ("PQETD:aa2", "full", DAY[0], None, None, None, "link", 8),
        ("PQETD:aa3", "full", DAY[0], DAY[1], None, None, "delivery", 7),
        ("PQETD:aa4", "full", DAY[3], None, None, None, "deposit", 5),
        ("PQETD:bb1", "plain", DAY[0], DAY[1], None, None, None, None),
        ("PQETD:cc1", None, DAY[0], None, None, None, "deposit", 8)]
    assert {tuple(r) for r in backlog_counts(backlog).collect()} == {
        ("full", None, 1), ("full", "link", 1), ("full", "delivery", 1), ("full", "deposit", 1), ("plain", None, 1),
        (None, "deposit", 1)}


def test_backlog_equals_sql(spark, small, tmp_path):
    led, con = Ledgers(spark, small), duck(small)
    tables = {"ingests": led.ingests, "links": led.links, "delivered": led.deliveries,
              "landings": clean_metadata(flatten_metadata(distinct_submissions(led.tables.etd_archives)))}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / name))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path / name}/*.parquet')")
    assert_same(thesis_backlog_run(spark, small), con, THESIS_BACKLOG_SQL)
