"""ARC archives converted to WARC and read back, on small made-up archives."""

import gzip
import hashlib

import pytest

from logosift.llm import archives

PAGE = b"<p>" + b"the same long page " * 10
V1_ABOUT = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
V1 = b"filedesc://old.arc 0.0.0.0 19960923142103 text/plain %d\n%s\n" % (len(V1_ABOUT), V1_ABOUT)
V2_ABOUT = (b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename"
            b" Archive-length\n")
V2 = b"filedesc://new.arc 0.0.0.0 20010923142103 text/plain 200 - - 0 new.arc %d\n%s\n" % (len(V2_ABOUT), V2_ABOUT)


def response(payload, end=b"\r\n"):
    return b"HTTP/1.0 200 OK" + end + b"Server: none" + end + end + payload


def v1(url, body, date=b"19970101000000", length=None):
    return b"%s 192.0.2.7 %s text/html %d\n%s\n" % (url, date, len(body) if length is None else length, body)


def v2(url, body, date=b"20020101000000"):
    return b"%s 192.0.2.8 %s text/html 200 abc - 99 new.arc %d\n%s\n" % (url, date, len(body), body)


OLD = V1 + v1(b"http://a.example/with space", response(PAGE)) + v1(b"dns:a.example", b"19970101 a.example 192.0.2.7") \
    + v1(b"http://b.example/", response(b"short\r\n\r\nbut in two parts", b"\n"))
NEW = V2 + v2(b"http://c.example/", response(PAGE)) + b"not a record line\n" + v2(b"http://d.example/", response(b"")) \
    + v2(b"http://e.example/", response(PAGE), b"19960101000000")
CUT = V1 + v1(b"http://f.example/", response(b"cut off"), length=5000)


@pytest.fixture(scope="module")
def files(spark):
    members = b"".join(gzip.compress(NEW[a:a + 300]) for a in range(0, len(NEW), 300))
    rows = [("old.arc", OLD, 1), ("new.arc.gz", members, 2), ("cut.arc", CUT, 3), ("empty.arc", b"", 4), ("null.arc", None, 5),
            ("broken.arc.gz", gzip.compress(OLD)[:-20], 6)]
    return spark.createDataFrame(rows, "path string, content binary, url int")


def test_both_versions_are_read(files):
    found = archives.read_arc(files.where("path != 'broken.arc.gz'")).collect()
    by_url = {r.url: r for r in found}
    assert len(found) == 10 and by_url["filedesc://new.arc"].content_type == "text/plain"
    assert by_url["http://a.example/with space"].payload == PAGE
    assert by_url["http://b.example/"].payload == b"short\r\n\r\nbut in two parts"
    assert by_url["dns:a.example"].http is None
    assert by_url["http://c.example/"].ip == "192.0.2.8"
    assert [r.url for r in found if r.truncated] == ["http://f.example/"]
    for record in found:
        data = {"old.arc": OLD, "new.arc.gz": NEW, "cut.arc": CUT}[record.path]
        assert data[record.offset:].startswith(record.url.encode())


def test_warc_round_trip(spark, files, tmp_path):
    converted = archives.convert(archives.read_arc(files.where("path in ('old.arc', 'new.arc.gz')")))
    archives.write_warc(converted, str(tmp_path / "warc"))
    back = archives.read_warc(spark.read.format("binaryFile").load(str(tmp_path / "warc"))).collect()
    by_url = {r.fields.get("warc-target-uri"): r for r in back}
    assert sorted(r.fields["warc-type"] for r in back) == ["resource", *["response"] * 3, *["revisit"] * 2, *["warcinfo"] * 2]
    first = by_url["http://e.example/"]  # the earliest date
    assert first.payload == PAGE and first.fields["warc-date"] == "1996-01-01T00:00:00Z"
    for url in ("http://a.example/with space", "http://c.example/"):
        again = by_url[url]
        assert again.fields["warc-refers-to"] == first.fields["warc-record-id"] and again.payload == b""
        assert again.fields["warc-payload-digest"] == "sha256:" + hashlib.sha256(PAGE).hexdigest()
        assert again.http.startswith(b"HTTP/1.0 200 OK")
    assert by_url["http://b.example/"].payload == b"short\r\n\r\nbut in two parts"
    assert len({r.fields["warc-record-id"] for r in back}) == 8
    stored = archives.stored_payloads(archives.read_warc(spark.read.format("binaryFile").load(str(tmp_path / "warc"))))
    assert {r.payload_bytes for r in stored.where("type = 'revisit'").collect()} == {len(PAGE)}


def test_damaged_and_empty_archives(files):
    assert archives.read_arc(files.where("path in ('empty.arc', 'null.arc')")).count() == 0
    found = archives.read_arc(files.where("path = 'broken.arc.gz'")).collect()
    assert 1 <= len(found) < 5  # what comes before the damage
    assert not archives.convert(archives.read_arc(files.limit(0))).count()


def test_large_records_cross_pieces():
    body = response(b"x" * 3_000_000)
    data = gzip.compress(V1 + v1(b"http://a.example/", body) + v1(b"http://b.example/", body))
    assert [len(r[6]) for r in archives.arc_records(data)][1:] == [3_000_000] * 2
