"""Vendor files judged as of their arrival day, and the catalog files written for them."""

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from thesisflow.operators.ledger import versions_per_key
from thesisflow.operators.linkage import matches_by_day
from thesisflow.plans.vendor import export_catalog_binary_table, export_catalog_xml_table, outgoing_records

D = [dt.date(2020, 1, n) for n in range(1, 10)]


def test_versions_replace_each_other_by_day(spark):
    rows = spark.createDataFrame([("a", 1, D[0], "old"), ("a", 2, D[0], "same day"), ("a", 3, D[4], "new"),
                                  ("b", 1, D[2], "only")], "k string, n int, d date, v string")
    got = {tuple(r) for r in versions_per_key(rows, "k", "n", F.col("d")).select("k", "v", "since", "until").collect()}
    assert got == {("a", "same day", D[0], D[4]), ("a", "new", D[4], None), ("b", "only", D[2], None)}


def test_matches_see_only_what_the_day_knew(spark):
    make = spark.createDataFrame
    wanted = make([("i1", D[1]), ("i1", D[3]), ("i1", D[6]), ("i1", D[8])], "isbn string, day date")
    gateway = make([("i1", "p1", "Salt MARSH", D[2])], "isbn string, pq_id string, title string, since date")
    ingests = make([("ark1", "t1", "Salt Marsh", D[0], None)],
                   "merritt_ark string, local_id string, obj_title string, since date, until date")
    metadata = make([("t1", 1, D[0], D[5]), ("t1", 0, D[5], None)],
                    "local_id string, embargo_code int, since date, until date") \
        .withColumn("sales_restrict_remove", F.lit(None).cast("date")).withColumn("accept_date", F.lit(D[0]))
    links = make([("ark1", "link1", D[5], None)], "merritt_ark string, eschol_link string, since date, until date")
    deliveries = make([("i1", dt.datetime(2020, 1, 8, 12)), (None, dt.datetime(2020, 1, 1))],
                      "isbn string, date_delivered timestamp_ntz")
    got = matches_by_day(wanted, gateway, ingests, metadata, links, deliveries)
    # Day 2: no reply yet. Day 4: no link yet. Day 7: linked, embargo lifted. Day 9: delivered the day before.
    assert sorted(map(tuple, got.select("day", "embargo_code", "eschol_link").collect())) == [
        (D[3], 1, None), (D[6], 0, "link1")]


def test_outgoing_vendor_records_are_rewritten(spark):
    field = "struct<tag:string,ind1:string,ind2:string,value:string,subfields:array<struct<code:string,value:string>>>"
    kind = (f"source_file string, record_pos int, record_id string, campus string, leader string, fields array<{field}>, "
            "day date, origin string")
    # Made-up records: one archive that landed twice, and vendor records of a campus with a rule and of one without.
    fields = [("020", " ", " ", None, [("a", "i1")]), ("260", " ", " ", None, [("a", "Ann Arbor")])]
    leader = "00000nam a2200000 a 4500"
    generated = spark.createDataFrame(
        [("a.zip", 1, "t", "uci", leader, fields, D[n], "generated", "a.xml", dt.datetime(2020, 1, n + 1)) for n in (4, 2)],
        f"{kind}, member string, landed_at timestamp_ntz")
    accepted = spark.createDataFrame([("v1", 1, "v", "ucmerced", leader, fields, D[0], "vendor"),
                                      ("v2", 1, "v", "ucx", leader, fields, D[0], "vendor")], kind)
    matches = spark.createDataFrame([], "isbn string, local_id string, pq_id string, eschol_link string, embargo_code int, "
                                        "sales_restrict_remove date, accept_date date")
    subjects = spark.createDataFrame([("Botany", "B1")], "subject string, code string")
    rows = outgoing_records(generated, accepted, matches, subjects).collect()
    assert sorted((r.source_file, r.record_pos, r.day) for r in rows) == [
        ("a.zip", 1, D[2]), ("a.zip", 2, D[4]), ("v1", 1, D[0]), ("v2", 1, D[0])]
    place = {r.source_file: f.subfields[0].value for r in rows for f in r.fields if f.tag == "260"}
    assert (place["v1"], place["v2"]) == ("[Merced, CA]", "Ann Arbor")
