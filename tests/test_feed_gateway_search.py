import datetime as dt

from pyspark.sql import functions as F

from thesisflow.operators.linkage import search_keys, search_requests
from thesisflow.sources.feed import scan_link_feed
from thesisflow.sources.gateway import parse_gateway_responses

TAB = "\t"


def q(*fields):
    return TAB.join(f'"{f}"' for f in fields)


def test_feed_lines(spark):
    # Made-up feed lines: a header, junk, a short line and two good ones.
    lines = [
        q("Title", "eScholarship Link", "Local ID", "Date", "ARK"),
        "", "<html><body>error</body></html>",
        q("A title", "https://pub.example.org/item/qz/abc", "PQETD:uci1", "2020-03-05", "https://n2t.ex/ark:/99999/fk1"),
        q("A title", "https://pub.example.org/item/qz/abc", "PQETD:uci1", "2020-03-05", "https://n2t.ex/ark:/99999/fk1"),
        '"Cut"' + TAB + TAB + TAB + '"x"',
        q("Short", "https://pub.example.org/item/qz/s", "PQETD:uci2"),
        q("Bad date", "https://pub.example.org/item/qz/d", "PQETD:uci3", "not a date", "https://n2t.ex/ark:/99999/fk3"),
    ]
    df = spark.createDataFrame([(dt.date(2020, 3, 5), x) for x in lines], "fetched_on date, line string")
    rows = sorted((r.title, r.eschol_link, r.merritt_submit_date, r.merritt_ark, r.error)
                  for r in scan_link_feed(df).collect())
    assert rows == [
        ("A title", "https://pub.example.org/item/qz/abc", dt.date(2020, 3, 5), "ark:/99999/fk1", None),
        ("A title", "https://pub.example.org/item/qz/abc", dt.date(2020, 3, 5), "ark:/99999/fk1", None),
        ("Bad date", "https://pub.example.org/item/qz/d", None, "ark:/99999/fk3", None),
        ("Short", "https://pub.example.org/item/qz/s", None, None, "short_line"),
    ]


def _reply(records):
    body = "".join(
        f'<record><recordData><mx:record xmlns:mx="urn:example:marcxml"><mx:controlfield tag="001">{i}</mx:controlfield>'
        f'<mx:datafield tag="020" ind1=" " ind2=" "><mx:subfield code="a">isbn{i}</mx:subfield></mx:datafield>'
        f'<mx:datafield tag="100" ind1="1" ind2=" "><mx:subfield code="a">Doe, Jo.</mx:subfield></mx:datafield>'
        f'<mx:datafield tag="245" ind1="1" ind2="0"><mx:subfield code="a">{t}</mx:subfield></mx:datafield>'
        f'</mx:record></recordData></record>' for i, t in records)
    return (f'<?xml version="1.0"?><searchRetrieveResponse xmlns="urn:example:srw"><numberOfRecords>{len(records)}'
            f'</numberOfRecords><records>{body}</records></searchRetrieveResponse>')


def test_gateway_single_hits_only(spark):
    # Made-up vendor replies: zero, one and two hits, inline markup, escaped markup, a broken reply.
    replies = [(1, _reply([])), (2, _reply([("p2", "Salt <i>marsh</i>  tides\n")])),
               (3, _reply([("p3", "A"), ("p3b", "B")])), (4, _reply([("p4", "H&lt;sub&gt;2&lt;/sub&gt;O   study")])),
               (5, _reply([("p5", "x")])[:120])]
    df = spark.createDataFrame([(i, dt.datetime(2020, 1, 1), r) for i, r in replies],
                               "request_id bigint, requested_at timestamp_ntz, response string")
    got = {r.request_id: (r.pq_id, r.isbn, r.author, r.title) for r in parse_gateway_responses(df).collect()}
    assert got == {2: ("p2", "isbnp2", "Doe, Jo.", "Salt marsh tides"), 4: ("p4", "isbnp4", "Doe, Jo.", "H2O study")}


def test_search_keys_and_urls(spark):
    rows = [("ark1", "Núñez, Ana María", "The Æther of “Tidal” Marsh-Lands: α study in a bay"),
            ("ark2", "NoComma", "Plain title"),
            ("ark3", "Zhāng, Wěi", "Über naïve ﬁelds")]
    df = spark.createDataFrame(rows, "merritt_ark string, obj_creator string, obj_title string")
    keys = {r.merritt_ark: (r.author_key, r.title_key, r.error) for r in search_keys(df).collect()}
    assert keys["ark1"] == ("Nunez, Ana", "AEther Tidal Marsh Lands", None)
    assert keys["ark2"] == (None, "Plain title", "bad_author")
    assert keys["ark3"] == ("Zhang, Wei", "Uber nave fields", None)
    reqs = {r.merritt_ark: (r.url, r.skip_reason) for r in search_requests(search_keys(df), "https://g.example/sru?").collect()}
    assert reqs["ark2"] == (None, "bad_author")
    assert reqs["ark1"][0] == ("https://g.example/sru?operation=searchRetrieve&version=1.2&maximumRecords=30"
                               "&startRecord=1&query=title%3D%22AEther+Tidal+Marsh+Lands%22%20AND%20author%3D%22"
                               "Nunez%2C+Ana%22")
