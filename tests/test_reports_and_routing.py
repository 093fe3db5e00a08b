"""Campus reports, their files, routing and delivery plans on hand-worked rows.  All rows are made up."""

import datetime as dt

import pytest
from thesisflow.operators.linkage import pending_vendor_matches
from thesisflow.operators.routing import catalog_readiness

AS_OF = dt.date(2020, 3, 5)
ACCEPTED = dt.date(2019, 8, 31)


def day(n):
    return AS_OF - dt.timedelta(days=n)


@pytest.fixture(scope="module")
def ledgers(spark):
    make = spark.createDataFrame
    codes = {"uci1": 1, "uci2": 0, "uci3": 9, "ucm5": 2, "ucr6": 0, "ucr7": 0, "ucr8": 0, "ucsf6": 0, "ucsf7": 0,
             "ucla1": 0, "ucla2": 0}
    short = {"ucm5": "5 years", "ucr6": "0123456789"}
    metadata = make([(f"PQETD:{k}", c, ACCEPTED, short.get(k), None) for k, c in codes.items()],
                    "local_id string, embargo_code int, accept_date date, local_embargo_period string, sales_restrict_remove date")
    deposits = [("k1", "uci1", "Salt MARSH", 3), ("k2", "uci2", "Shared", 3), ("k3", "uci3", "Code unknown", 3),
                ("k5b", "ucm5", "Merced", 30), ("k5a", "ucm5", "Merced", 40), ("k6", "ucr6", "Six", 6),
                ("k7", "ucr7", "Seven", 7), ("k8", "ucr8", "Later", -1), ("k9", "ucsf6", "Six", 6), ("k10", "ucsf7", "Seven", 7),
                ("k11", "ucla1", "Old", (AS_OF - dt.date(2017, 1, 1)).days), ("k12", "ucla2", "New", (AS_OF - dt.date(2017, 1, 2)).days)]
    ingests = make([(k, f"PQETD:{i}", t, "Marsh, Ann", day(n)) for k, i, t, n in deposits],
                   "merritt_ark string, local_id string, obj_title string, obj_creator string, complete_date date")
    links = make([("k1", "l1"), ("k5b", "l5"), ("k6", "l6")], "merritt_ark string, eschol_link string")
    gateway = make([("salt marsh", "p1", "i1"), ("SHARED", "p2", "i2"), ("shared", "p3", "i3"), (None, "p4", "i4")],
                   "title string, pq_id string, isbn string")
    deliveries = make([("l1", "i9", dt.datetime(2020, 1, 2, 23, 59))],
                      "eschol_link string, isbn string, date_delivered timestamp_ntz")
    campuses = make([("uci", "uci"), ("ucmerced", "ucm"), ("ucr", "ucr"), ("ucsf", "ucsf"), ("ucla", "ucla")],
                    "campus string, eschol_abbr string")
    return metadata, ingests, links, gateway, deliveries, campuses


def test_vendor_matches_pair_titles_and_skip_delivered_isbns(spark, ledgers):
    metadata, ingests, links, gateway, deliveries, _ = ledgers
    found = pending_vendor_matches(gateway, ingests, metadata, links, deliveries)
    assert sorted((r.pq_id, r.local_id, r.eschol_link, r.embargo_code) for r in found.collect()) == [
        ("p1", "PQETD:uci1", "l1", 1), ("p2", "PQETD:uci2", None, 0), ("p3", "PQETD:uci2", None, 0)]
    sent = deliveries.union(spark.createDataFrame([("x", "i2", None)], deliveries.schema))
    assert {r.pq_id for r in pending_vendor_matches(gateway, ingests, metadata, links, sent).collect()} == {"p1", "p3"}


def test_archives_are_routed_by_the_first_rule_that_applies(spark):
    make = spark.createDataFrame
    files = {"none.zip": "01", "nolink.zip": "01", "strange.zip": "1", "unwanted.zip": "02", "other.zip": "03", "good.zip": "01"}
    submissions = make([(f, "m", dt.datetime(2020, 1, 1), ((((c,),),))) for f, c in files.items()],
                       "filename string, member string, landed_at timestamp_ntz, submission "
                       "struct<DISS_description:struct<DISS_institution:struct<DISS_inst_code:string>>>")
    ingests = make([(f, f"{a}-{f}") for f in files if f != "none.zip" for a in "ba"], "filename string, merritt_ark string")
    links = make([(f"a-{f}", f"{n}-{f}") for f in files if f != "nolink.zip" for n in "21"], "merritt_ark string, eschol_link string")
    campuses = make([("01", "uci", True), ("02", "ucsf", False), ("03", "ucr", True)],
                    "inst_code string, campus string, create_marc boolean")
    found = {r.filename: (r.status, r.campus) for r in catalog_readiness(submissions, ingests, links, campuses).collect()}
    assert found == {"none.zip": ("not_ingested", "uci"), "nolink.zip": ("no_link", "uci"), "strange.zip": ("unknown_campus", None),
                     "unwanted.zip": ("not_wanted", "ucsf"), "other.zip": ("no_profile", "ucr"), "good.zip": ("ready", "uci")}
    good = catalog_readiness(submissions, ingests, links, campuses).filter("status = 'ready'").first()
    assert (good.merritt_ark, good.eschol_link) == ("a-good.zip", "1-good.zip")
