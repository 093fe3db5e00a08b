import datetime as dt

from thesisflow.operators.vendor import gate_vendor_files, standardize_author_names, validate_vendor_records
from thesisflow.sources.vendor import scan_vendor_catalog

FT, SF, RT = "\x1e", "\x1f", "\x1d"


def iso_record(fields, leader_tail="nam a2200000 4 4500"):
    """Encode a record byte by byte: an independent encoder for the tests."""
    bodies = []
    for tag, content in fields:
        if tag < "010":
            bodies.append((tag, (content + FT).encode()))
        else:
            ind, subs = content
            bodies.append((tag, (ind + "".join(SF + c + v for c, v in subs) + FT).encode()))
    directory, offset = b"", 0
    for tag, b in bodies:
        directory += f"{tag}{len(b):04d}{offset:05d}".encode()
        offset += len(b)
    base = 24 + len(directory) + 1
    total = base + offset + 1
    leader = f"{total:05d}{leader_tail[:7]}{base:05d}{leader_tail[12:]}".encode()
    assert len(leader) == 24
    return leader + directory + FT.encode() + b"".join(b for _, b in bodies) + RT.encode()


# Made-up vendor records.
REC1 = [("001", "3000000001"), ("005", "20200101000000.0"), ("020", ("  ", [("a", "9791000000001")])),
        ("100", ("1 ", [("a", "Núñez, Ana.")])), ("245", ("10", [("a", "Tidal  marsh:"), ("b", "a study.")])),
        ("520", ("  ", [("a", "One. ")])), ("520", ("  ", [("a", "Two.")])),
        ("856", ("40", [("u", "http://vendor.example/docview/3000000001")]))]
REC2 = [("001", "3000000002"), ("020", ("  ", [("a", "9791000000002")])), ("100", ("1 ", [("a", "Rivera, Luis, Jr.")]))]


def campuses(spark):
    return spark.createDataFrame([("uci", "Irvine"), ("ucd", "Davis")], "campus string, vendor_name string")


def files(spark):
    good = iso_record(REC1) + iso_record(REC2)
    broken = bytearray(iso_record(REC1))
    broken[0:5] = b"00999"
    rows = [("UC Irvine MARC 20200101_000001.UNX", dt.datetime(2020, 1, 2), good),
            ("UC Davis MARC 20200101_000002.unx", dt.datetime(2020, 1, 2), bytes(broken)),
            ("notes.txt", dt.datetime(2020, 1, 2), b"skip me")]
    return spark.createDataFrame(rows, "source_file string, received_at timestamp_ntz, content binary")


def test_decode(spark):
    recs = {(r.source_file[:9], r.record_pos): r for r in scan_vendor_catalog(files(spark), campuses(spark)).collect()}
    assert set(recs) == {("UC Irvine", 1), ("UC Irvine", 2), ("UC Davis ", 1)}
    r1 = recs[("UC Irvine", 1)]
    assert r1.campus == "uci" and r1.record_id == "3000000001" and r1.leader[9] == "a" and r1.error is None
    assert [f.tag for f in r1.fields] == [t for t, _ in REC1]
    f245 = r1.fields[4]
    assert (f245.ind1, f245.ind2, [(s.code, s.value) for s in f245.subfields]) == (
        "1", "0", [("a", "Tidal  marsh:"), ("b", "a study.")])
    assert r1.fields[0].value == "3000000001" and r1.fields[0].subfields is None
    bad = recs[("UC Davis ", 1)]
    assert bad.fields is None and bad.error == "bad_record" and bad.campus == "ucd"


def test_validation_and_gate(spark):
    recs = scan_vendor_catalog(files(spark), campuses(spark))
    matches = spark.createDataFrame([("9791000000001",)], "isbn string")
    errs = {r.record_pos: r.error for r in validate_vendor_records(recs, matches).collect() if r.source_file.startswith("UC Irvine")}
    assert errs == {1: None, 2: "unknown_isbn"}
    gate = {r.source_file[:9]: (r.accepted, r.errors, r.n_records)
            for r in gate_vendor_files(recs, validate_vendor_records(recs, matches)).collect()}
    assert gate["UC Irvine"] == (False, ["unknown_isbn"], 2)
    assert gate["UC Davis "] == (False, ["unknown_campus", "unknown_isbn"], 1)


def test_author_patterns(spark):
    rows = [("f", 1, "Rivera, Ana."), ("f", 2, "Rivera, Ana M."), ("f", 3, "Rivera, Luis, Jr."), ("f", 4, "Plain name")]
    recs = spark.createDataFrame(
        [(s, p, [("100", "1", " ", None, [("a", n)])]) for s, p, n in rows],
        "source_file string, record_pos int, fields array<struct<tag:string,ind1:string,ind2:string,value:string,"
        "subfields:array<struct<code:string,value:string>>>>")
    got = {r.record_pos: (r.heading, r.byline) for r in standardize_author_names(recs).collect()}
    assert got[1] == ("Rivera, Ana, ", "by Ana Rivera.")
    assert got[2] == ("Rivera, Ana M., ", "by Ana M. Rivera.")
    assert got[3] == ("Rivera Luis, Jr., ", "by Luis Rivera, Jr.")
    assert got[4] == ("", None)


def test_wrong_directory_offset_is_flagged(spark):
    # Made-up damage for the test: the second directory entry's offset is off by one.
    raw = bytearray(iso_record(REC2))
    entry = 24 + 12
    offset = int(raw[entry + 7:entry + 12])
    raw[entry + 7:entry + 12] = f"{offset + 1:05d}".encode()
    rows = [("UC Irvine MARC 20200101_000003.UNX", dt.datetime(2020, 1, 2), bytes(raw) + iso_record(REC1))]
    df = spark.createDataFrame(rows, "source_file string, received_at timestamp_ntz, content binary")
    got = {r.record_pos: (r.error, r.fields is None) for r in scan_vendor_catalog(df, campuses(spark)).collect()}
    assert got == {1: ("bad_record", True), 2: (None, False)}
