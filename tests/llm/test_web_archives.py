"""Legacy archives converted and read back, record by record."""

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from settlekit.llm import web_archives

V1 = b"1 0 crawl\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 crawl\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
LONG = b"<p>long page</p>\r\n\r\nWARC/1.1\r\n" * 50


def page(body, number=0):
    return b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % number + body


def archive(opening, middle, records):
    """An archive of made-up records (url, digits, type, block)."""
    lines = [b"filedesc://old.arc 0.0.0.0 19991231235959 text/plain%s %d\n%s" % (middle, len(opening), opening)]
    lines += [b"%s 192.0.2.7 %s %s%s %d\n%s" % (url, digits, kind, middle, len(block), block) for url, digits, kind, block in records]
    return b"\n".join(lines) + b"\n"


@pytest.fixture()
def converted(spark, scratch_dir):
    old, new = os.path.join(scratch_dir, "old"), os.path.join(scratch_dir, "new")
    os.makedirs(old)
    first = [
        (b"http://a.example/", b"20010203040506", b"text/html", page(LONG, 1)),
        (b"http://a.example/with blank", b"200102", b"text/html", page("é\xff".encode("latin-1"), 2)),
        (b"dns:a.example", b"20010203040506", b"text/dns", b"192.0.2.7"),
        (b"http://a.example/empty", b"20010203040506", b"text/html", page(b"", 3)),
        (b"http://a.example/short", b"20010203040506", b"text/html", page(b"short", 4)),
    ]
    second = [
        (b"http://b.example/", b"20050203040506", b"text/html", page(LONG, 5)),
        (b"http://b.example/short", b"nonsense", b"text/html", page(b"short", 6)),
        (b"http://b.example/copy", b"20040203040506", b"text/html", page(LONG, 7)),
    ]
    cut = archive(V1, b"", [(b"http://c.example/", b"20060203040506", b"text/html", page(b"x" * 2000, 8))])[:-500]
    files = {"one.arc": archive(V1, b"", first), "two.arc.gz": gzip.compress(archive(V2, b" 200 - - 0 f", second)), "cut.arc": cut, "none.arc": b""}
    files["junk.arc"] = b"junk\n\n" + archive(V1, b"", [(b"http://d.example/", b"2007", b"text/html", page(b"d", 9))])
    for name, content in files.items():
        with open(os.path.join(old, name), "wb") as file:
            file.write(content)
    web_archives.convert_archives(spark, old, new)
    return web_archives.read_warc(spark, new)


def test_records_survive(converted):
    rows = converted.withColumn("number", F.regexp_extract("head", "X-Number: ([0-9]+)", 1)).collect()
    found = {r.number: r for r in rows if r.number}
    assert len(rows) == 14 and len({r.record_id for r in rows}) == 14
    assert [found[n].type for n in "123456789"] == ["revisit", "response", "response", "response", "response", "response", "revisit", "response", "response"]
    # The latest of equal long payloads stays; short ones are all kept.
    assert found["1"].refers_to == found["7"].refers_to == found["5"].record_id
    assert found["1"].payload == b"" and found["5"].payload == LONG
    assert found["1"].payload_bytes == len(LONG) and "X-Number: 5" in found["1"].original
    for number, payload in {"1": LONG, "2": "é\xff".encode("latin-1"), "3": b"", "4": b"short", "9": b"d"}.items():
        assert found[number].digest == hashlib.sha1(payload).hexdigest()
    assert found["2"].payload == "é\xff".encode("latin-1") and found["2"].url == "http://a.example/with blank"
    assert [found[n].time for n in "1269"] == ["2001-02-03T04:05:06Z", "2001-02-01T00:00:00Z", "1999-12-31T23:59:59Z", "2007-01-01T00:00:00Z"]
    assert 1400 < found["8"].payload_bytes < 2000
    assert sorted(r.type for r in rows if not r.number) == ["resource"] + ["warcinfo"] * 4


def test_identifiers_are_the_same_on_a_rerun(spark, converted, scratch_dir):
    again = os.path.join(scratch_dir, "again")
    web_archives.convert_archives(spark, os.path.join(scratch_dir, "old"), again)
    ids = lambda records: sorted(r[0] for r in records.select("record_id").collect())
    assert ids(web_archives.read_warc(spark, again)) == ids(converted)
