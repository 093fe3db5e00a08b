import datetime as dt

from pyspark.sql import functions as F

from thesisflow.operators.fields import (
    assemble_abstracts, call_numbers, contributor_headings, subject_terms, title_statements)
from thesisflow.operators.metadata import clean_metadata, deposit_manifest, embargo_end_fixed, flatten_metadata
from thesisflow.plans.intake import metadata_ledger_from_archives, parsed_submissions
from thesisflow.sources.archives import scan_submission_archives
from thesisflow.sources.submissions import quarantine, valid_submissions

# A made-up submission document for the tests.
SAMPLE = """<?xml version="1.0" encoding="UTF-8"?>
<DISS_submission publishing_option="0" embargo_code="4" third_party_search="Y"><DISS_authorship><DISS_author type="primary"><DISS_name><DISS_surname>Núñez</DISS_surname><DISS_fname>Ana</DISS_fname><DISS_middle/></DISS_name></DISS_author><DISS_author type="additional"><DISS_name><DISS_surname>Lee</DISS_surname><DISS_fname>Kim (Kimberly)</DISS_fname><DISS_middle>J</DISS_middle><DISS_suffix>Jr.</DISS_suffix></DISS_name></DISS_author></DISS_authorship><DISS_description page_count="212" external_id="http://dissertations.umi.com/uci:12345"><DISS_title>The Tidal Marsh: A Field Study</DISS_title><DISS_dates><DISS_comp_date>2019</DISS_comp_date><DISS_accept_date>01/01/2019</DISS_accept_date></DISS_dates><DISS_degree>Ph.D.</DISS_degree><DISS_institution><DISS_inst_code>0030</DISS_inst_code><DISS_inst_name>Example University</DISS_inst_name><DISS_inst_contact>Ecology - Ph.D.</DISS_inst_contact></DISS_institution><DISS_advisor><DISS_name><DISS_surname>Okafor</DISS_surname><DISS_fname>Sam</DISS_fname></DISS_name></DISS_advisor><DISS_categorization><DISS_keyword>marsh, tides</DISS_keyword><DISS_language>en</DISS_language></DISS_categorization></DISS_description><DISS_content><DISS_abstract><DISS_para>First  part.</DISS_para><DISS_para>Second.</DISS_para></DISS_abstract></DISS_content><DISS_restriction><DISS_sales_restriction code="1" remove="06/30/2022"/></DISS_restriction><DISS_creative_commons_license><DISS_abbreviation>none</DISS_abbreviation></DISS_creative_commons_license></DISS_submission>
"""

T0 = dt.datetime(2019, 5, 1, 7, 30)
T1 = dt.datetime(2019, 6, 1, 7, 30)


def archives(spark):
    rows = [
        ("a.zip", "nunez_uci_12345_DATA.xml", SAMPLE, 10, T0),
        ("a.zip", "nunez_uci_12345_DATA.xml", SAMPLE, 10, T0),          # listed twice
        ("a.zip", "nunez_uci_12345.pdf", None, 10, T0),
        ("a.zip", "__MACOSX/._nunez_uci_12345_DATA.xml", "\x00\x07", 10, T0),
        ("b.zip", "cut_uci_1_DATA.xml", SAMPLE[:300], 5, T0),           # truncated document
        ("c.zip", None, None, 3, T0),                                   # unreadable archive
        ("d.zip", "nunez_uci_12345_DATA.xml", SAMPLE.replace("Tidal", "Salt"), 12, T1),  # corrected later
    ]
    return spark.createDataFrame(rows, "filename string, member string, content string, archive_bytes bigint, "
                                       "landed_at timestamp_ntz")


def campuses(spark):
    return spark.createDataFrame(
        [("uci", "0030", "uci", True, True, True, True, "sftp", "Irvine"),
         ("ucd", "0029", "ucd", False, False, False, False, None, "Davis")],
        "campus string, inst_code string, eschol_abbr string, eschol boolean, create_marc boolean, "
        "delivery_marc boolean, delivery_csv boolean, delivery_method string, vendor_name string")


def test_scan_and_quarantine(spark):
    scan = scan_submission_archives(archives(spark))
    got = sorted((r.filename, r.member, r.error) for r in scan.collect())
    assert got == [("a.zip", "nunez_uci_12345_DATA.xml", None), ("b.zip", "cut_uci_1_DATA.xml", None),
                   ("c.zip", None, "unreadable_archive"), ("d.zip", "nunez_uci_12345_DATA.xml", None)]
    q = quarantine(parsed_submissions(archives(spark))).collect()
    assert [(r.filename, r.reason) for r in q] == [("b.zip", "malformed_xml")]


def test_flatten_and_clean(spark):
    subs = valid_submissions(parsed_submissions(archives(spark))).filter(F.col("filename") == "a.zip").limit(1)
    raw = flatten_metadata(subs).first()
    assert raw.author == "Núñez, Ana " and raw.advisor == "Okafor, Sam " and raw.local_id == "uci:12345"
    assert raw.sales_restrict_remove == "06/30/2022" and raw.aux_file == "N" and raw.embargo_code == "4"
    clean = clean_metadata(flatten_metadata(subs)).first()
    assert clean.local_id == "PQETD:uci12345" and clean.accept_date == dt.date(2019, 1, 1)
    assert clean.cc_license is None and clean.embargo_code == 4 and clean.third_party_sales is None
    assert clean.sales_restrict_remove == dt.date(2022, 6, 30)


def test_ledger_keeps_latest_landing(spark):
    led = metadata_ledger_from_archives(archives(spark)).collect()
    assert len(led) == 1 and led[0].title == "The Salt Marsh: A Field Study"


def test_deposit_and_catalog_embargo(spark):
    subs = valid_submissions(parsed_submissions(archives(spark))).filter(F.col("filename") == "a.zip").limit(1)
    d = deposit_manifest(subs, campuses(spark)).first()
    assert (d.creator, d.profile, d.year, d.error) == ("Núñez, Ana", "uci_lib_etd_content", "2019", None)
    e = embargo_end_fixed(subs).first()
    assert (e.embargo_code, e.embargo_until) == ("4", "06/30/2022")
    three = subs.withColumn("submission", F.col("submission").withField("_embargo_code", F.lit("3")))
    assert embargo_end_fixed(three).first().embargo_until == "12/31/2021"


def test_field_rules(spark):
    subs = valid_submissions(parsed_submissions(archives(spark))).filter(F.col("filename") == "a.zip").limit(1)
    heads = sorted((r.role, r.position, r.a, r.c, r.q) for r in contributor_headings(subs).collect())
    assert heads == [("additional", 1, "Lee, Kim (Kimberly) J", " Jr., ", "(Kimberly)"),
                     ("primary", 1, "Núñez, Ana, ", None, None)]
    t = title_statements(subs, campuses(spark)).first()
    assert (t.main, t.subtitle, t.nonfiling) == ("The tidal marsh", "a field study", 4)
    st = subject_terms(subs, campuses(spark)).first()
    assert st.keywords == ["marsh", "tides"] and st.discipline == "Ecology"
    subjects = spark.createDataFrame([("Ecology", "E2")], "subject string, code string")
    c = call_numbers(subs, campuses(spark), subjects).first()
    assert (c["class"], c.numbers, c.subject, c.subject_code, c.year, c.error) == (
        "LD", ["791.9"], "Ecology", ".E2", "2019", None)
    vendor = spark.createDataFrame([], "source_file string, record_pos int, fields array<struct<tag:string,"
                                       "ind1:string,ind2:string,value:string,subfields:array<struct<code:string,value:string>>>>")
    ab = assemble_abstracts(subs, vendor).first()
    assert ab.abstract == "First part.\u00a0Second.\u00a0"


def test_abstract_cap(spark):
    from thesisflow.operators.fields import cap_abstract
    df = spark.createDataFrame([("x" * 9980,), ("y" * 9981,), ("",)], "t string")
    got = [r[0] for r in df.select(cap_abstract(F.col("t"))).collect()]
    assert got[0] == "x" * 9980 and got[1] == "y" * 9980 + "..." and got[2] is None
