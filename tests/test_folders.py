"""Catalog records and submissions read from folders of real files.  All records are made up."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from thesisflow.sources.archives import load_archive_folder
from thesisflow.sources.catalog_xml import scan_catalog_xml
from thesisflow.sources.vendor import load_catalog_folder, scan_vendor_catalog

FIELD = "struct<tag:string,ind1:string,ind2:string,value:string,subfields:array<struct<code:string,value:string>>>"
RECORDS = (f"source_file string, record_pos int, record_id string, campus string, leader string, fields array<{FIELD}>, "
           "day date, origin string")


@pytest.fixture(scope="module")
def campuses(spark):
    return spark.createDataFrame([("uci", "Irvine"), ("ucla", "LA + West")], "campus string, vendor_name string")


def record(n, value):
    data = ("245", "1", " ", None, [("a", value), ("b", f"part {n} <&> \"ß\"")])
    return ("UC Irvine MARC 1.UNX", n, f"r{n}", "uci", "00000nam a2200000 a 4500",
            [("001", None, None, f"r{n}", None), data], dt.date(2020, 1, 1), "vendor")


VALUES = ["  ", " marsh ", "", "\ta  b", "日本 <b>x</b>", "a > b </i>"]


def test_large_xml_file_is_shared_by_tasks_and_keeps_positions(spark, campuses, tmp_path, monkeypatch):
    def element(n):
        body = "<m:leader>x</m:leader>" if n != 7 else "<m:leader>x</m:oops>"  # one damaged record
        field = f'<m:datafield tag="245" ind1=" " ind2=" ">\n <m:subfield code="a">{n}</m:subfield><m:subfield code="b"/></m:datafield>'
        return f"\n <m:record>\n  {body}\n{field}\n</m:record>"
    text = '<?xml version="1.0"?>\n<m:collection xmlns:m="urn:x">' + "".join(map(element, range(1, 400))) + "</m:collection>"
    (tmp_path / "UC%20Irvine%20MARC%201.UNX.xml").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = scan_catalog_xml(spark, str(tmp_path), campuses).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.source_file, r.campus) for r in found} == {("UC Irvine MARC 1.UNX", "uci")}
    assert sorted((r.record_pos, r.fields and r.fields[0].subfields[0].value) for r in found) == [
        (n, str(n) if n != 7 else None) for n in range(1, 400)]


def test_folder_of_vendor_files_gives_the_rows_of_the_table(spark, small, tmp_path):
    campuses = spark.read.parquet(f"{small}/campuses.parquet")
    files = spark.read.parquet(f"{small}/vendor_files.parquet").collect()
    # Made-up damage: three bytes of a cut four-byte character, whose replacement has as many bytes.
    damaged = files[0].content.replace(b"nam", b"\xf0\x9f\x98", 1)
    files[0] = files[0].__class__(**{**files[0].asDict(), "content": damaged})
    for n, f in enumerate(files):
        (tmp_path / f"day {n}").mkdir()
        (tmp_path / f"day {n}" / f.source_file).write_bytes(f.content)
    (tmp_path / "notes.txt").write_bytes(b"not a catalog file\x1d")
    table = spark.createDataFrame(files, spark.read.parquet(f"{small}/vendor_files.parquet").schema)
    want = scan_vendor_catalog(table, campuses).drop("received_at")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = rows_of_spark(load_catalog_folder(spark, str(tmp_path), campuses))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == rows_of_spark(want)
    assert want.filter("error = 'bad_record'").select("record_pos").collect()[0].record_pos == 1


def zipped(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return out.getvalue()


def test_zip_folder_lists_documents_and_damage(spark, tmp_path):
    text = "<x>ü</x>" * 500
    whole = zipped([("a/s_DATA.xml", text), ("a/._s_DATA.xml", b"\x00\xff"), ("a/thesis.pdf", b"%PDF" * 1000), ("b_data.xml", "no")])
    broken = bytearray(whole)
    at = whole.index(b"a/s_DATA.xml") + 20
    broken[at:at + 4] = b"\xff\xff\xff\xff"
    other = bytearray(whole)
    at = whole.index(b"a/thesis.pdf") + 14
    other[at:at + 2] = b"\xff\xff"  # damage to a member that nobody needs
    files = {"landed_at=2020-01-02 03%3A04%3A05/one + two.zip": whole, "broken.zip": bytes(broken), "text.zip": b"no zip",
             "other.zip": bytes(other), "latin.zip": zipped([("l_DATA.xml", "ü".encode("latin-1"))]),
             "empty.zip": zipped([("readme.txt", "")])}
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    found = load_archive_folder(spark, str(tmp_path))
    assert sorted(map(tuple, found.select("filename", "member", "xml", "error").collect())) == [
        ("broken.zip", None, None, "unreadable_archive"), ("latin.zip", None, None, "unreadable_archive"),
        ("one + two.zip", "a/s_DATA.xml", text, None), ("other.zip", "a/s_DATA.xml", text, None),
        ("text.zip", None, None, "unreadable_archive")]
    landed = found.filter(F.col("filename") == "one + two.zip").first().landed_at
    assert landed == dt.datetime(2020, 1, 2, 3, 4, 5)


def test_landing_folder_is_listed_by_tasks(spark, tmp_path):
    for n in range(30):
        folder = tmp_path / f"batch {n % 3}" / f"landed_at=2020-01-02 03:04:{n:02d}"
        folder.mkdir(parents=True)
        (folder / "a.zip").write_bytes(zipped([("a_DATA.xml", f"<x>{n}</x>")]))
    (tmp_path / "_unfinished").mkdir()
    (tmp_path / "_unfinished" / "b.zip").write_bytes(b"half a file")
    (tmp_path / "cut.zip").write_bytes(b"")
    found = load_archive_folder(spark, f"file://{tmp_path}")
    # Spark's own file readers keep every file's status in one process.
    assert not any(f.endswith(".zip") for f in found.inputFiles())
    assert sorted((r.landed_at.second, r.xml) for r in found.filter("error is null").collect()) == [
        (n, f"<x>{n}</x>") for n in range(30)]
    assert [r.filename for r in found.filter("error is not null").collect()] == ["cut.zip"]
    # A pattern goes through Spark's reader and gives the same rows.
    some = load_archive_folder(spark, f"{tmp_path}/batch*")
    assert rows_of_spark(some) == rows_of_spark(found.filter("error is null"))
