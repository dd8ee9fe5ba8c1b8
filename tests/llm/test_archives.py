"""The captures in these archives are made up for the tests."""

import gzip
import hashlib
import os

import pytest

from stockflow.llm import archives as a

V1 = b"1 0 crawler\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 crawler\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, *captures):
    out = b"filedesc://x.arc 0.0.0.0 2001 text/plain %d\n" % len(version) + version + b"\n"
    for url, content in captures:
        extra = b"200 - - 0 x.arc " if version is V2 else b""
        out += b"%s 10.0.0.1 20010203040506 text/html %s%d\n" % (url, extra, len(content)) + content + b"\n"
    return out


def page(body, end=b"\r\n"):
    return b"HTTP/1.1 200 OK" + end + b"X: y" + end + end + body


LONG = b"\r\n\r\nWARC/1.1 looks like a record \xff" * 5


def test_reads_both_versions_by_declared_length():
    for version in (V1, V2):
        data = arc(version, (b"http://a/ b c", page(LONG)), (b"http://c", page(b"", b"\n")), (b"dns:c", b"1.2.3.4"))
        found = list(a.read_arc(data))
        assert [c.fields["URL"] for c in found] == ["http://a/ b c", "http://c", "dns:c"]
        assert [c.payload for c in found] == [LONG, b"", b"1.2.3.4"]
        assert found[0].date == "2001-02-03T04:05:06Z"
    assert a.Capture({"Archive-date": "199711"}, b"").date == "1997-11-01T00:00:00Z"


def test_refuses_what_is_no_archive():
    whole = arc(V1, (b"http://a", page(LONG)))
    for data in (b"hello", whole[:-20], whole.replace(b"1 0 crawler", b"7 0 crawler")):
        with pytest.raises(a.BadArchive):
            list(a.read_arc(data))


def test_record_ids_tell_their_place():
    for place in ((0, 0), (None, 3), (-5, 1), (2**63 - 1, 2**40), (-2**63, 7)):
        assert a.place_of(a.record_id(*place)) == place


def test_converted_records_come_back(spark, scratch):
    small = b"x" * 99
    files = {
        4: arc(V2, (b"http://4", page(LONG)), (b"http://4b", page(small)), (b"http://4c", page(LONG))),
        2: arc(V1, (b"http://2", page(LONG)), (b"dns:2", LONG)),
        3: arc(V1, (b"http://3", page(small)), (b"http://3b", page(b""))), 5: b"", 6: None}
    df = spark.createDataFrame(list(files.items()) + [(None, arc(V1, (b"http://n", page(b"y" * 100)))),
                                                      (9, arc(V1, (b"http://9", page(b"y" * 100))))],
                               "archive_id long, content binary")
    a.convert_archives(df.withColumnRenamed("x", "y"), scratch)
    got = {r.url: (r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in a.read_records(spark, scratch).collect()}
    digest = {x: hashlib.sha256(x).hexdigest() for x in (LONG, small, b"", b"y" * 100)}
    assert got == {
        "http://2": ("response", len(LONG), digest[LONG], None), "dns:2": ("revisit", len(LONG), digest[LONG], 2),
        "http://4": ("revisit", len(LONG), digest[LONG], 2), "http://4c": ("revisit", len(LONG), digest[LONG], 2),
        "http://3": ("response", 99, digest[small], None), "http://4b": ("response", 99, digest[small], None),
        "http://3b": ("response", 0, digest[b""], None), "http://n": ("response", 100, digest[b"y" * 100], None),
        "http://9": ("revisit", 100, digest[b"y" * 100], None)}
    name = next(n for n in os.listdir(scratch) if n.endswith(".warc.gz") and not n.startswith("."))
    with gzip.open(os.path.join(scratch, name)) as file:
        assert file.readline() == b"WARC/1.1\r\n"


def test_no_archives(spark, scratch):
    a.convert_archives(spark.createDataFrame([], "archive_id long, content binary"), scratch)
    assert a.read_records(spark, scratch).collect() == []
