"""ARC files to WARC files and back, with damaged and odd records. All archives here are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from glosaflow.llm import warc

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version: int, *records: tuple[str, bytes], date: str = "19970203040506") -> bytes:
    """An ARC file of (url, block) records."""
    more = " 200 - - 0 x.arc" if version == 2 else ""
    opening = f"{version} 0 Archive\nURL and so on\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 {date} text/plain{more} {len(opening)}\n".encode() + opening + b"\n"
    for url, block in records:
        out += f"{url} 192.0.2.7 {date} text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def files(spark, *contents: bytes | None):
    return spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "path string, content binary")


def test_both_versions_give_the_same_records(spark):
    binary = bytes(range(256)) * 3
    records = [("http://a.example/x y", HTTP + b"one\n\nWARC/1.1\r\n"), ("http://b.example/", HTTP + binary),
               ("dns:b.example", b"b.example 192.0.2.7"), ("http://c.example/", b"")]
    one, two = arc(1, *records), gzip.compress(arc(2, *records[:2])) + gzip.compress(arc(2, *records[2:]))
    rows = warc.arc_records(files(spark, one, two, None, b"", b"no archive\nat all 7\n")).collect()
    assert len(rows) == 8 and len({r.record_id for r in rows}) == 8
    for half in (rows[:4], rows[4:]):
        assert [r.url for r in half] == [url for url, _ in records]
        assert [r.record_type for r in half] == ["response", "response", "resource", "resource"]
        assert [bytes(r.payload) for r in half] == [b"one\n\nWARC/1.1\r\n", binary, b"b.example 192.0.2.7", b""]
        assert {(r.ip, r.date, r.mime, r.truncated) for r in half} == {("192.0.2.7", "1997-02-03T04:05:06Z", "text/html", False)}
        assert all(r.payload_digest == digest(bytes(r.payload)) and r.payload_bytes == len(r.payload) for r in half)


def test_damaged_files_keep_their_readable_records(spark):
    whole = arc(1, ("http://a.example/", HTTP + b"first"), ("http://b.example/", HTTP + b"second"))
    packed = gzip.compress(whole) + gzip.compress(arc(1, ("http://c.example/", os.urandom(5000))))[:-2000]
    rows = warc.arc_records(files(spark, whole[:-4], packed)).collect()
    assert [(bytes(r.payload), r.truncated) for r in rows[:2]] == [(b"first", False), (b"sec", True)]
    assert [bytes(r.payload) for r in rows[2:4]] == [b"first", b"second"]


def test_round_trip_with_revisits(spark, scratch_dir):
    payloads = [b"same", b"same", b"", b"", b"other", b"same", b"\xff\x00\r\n\r\n"]
    content = arc(1, *[(f"http://a.example/{i}", HTTP + p) for i, p in enumerate(payloads)], ("dns:a", b"same"))
    number = F.regexp_extract("url", r"(\d+)$", 1).try_cast("int")
    for least, originals in ((0, {0: 5, 1: 5, 2: 3}), (1, {0: 5, 1: 5})):
        out = os.path.join(scratch_dir, f"warc{least}")
        records = warc.with_revisits(warc.arc_records(files(spark, content)), prefer=number, least_bytes=least)
        warc.write_warc(records, out, per_file=3)
        assert sum(name.endswith(".gz") and not name.startswith(".") for name in os.listdir(out)) >= 3
        back = warc.warc_records(warc.archive_files(spark, out))
        rows = {r.url: r for r in back.collect()}
        assert rows["dns:a"].record_type == "resource" and bytes(rows["dns:a"].payload) == b"same"
        for i, payload in enumerate(payloads):
            row = rows[f"http://a.example/{i}"]
            assert row.record_type == ("revisit" if i in originals else "response") and bytes(row.http) == HTTP
            assert row.payload_digest == digest(payload) and row.date == "1997-02-03T04:05:06Z"
            assert row.payload is None if i in originals else bytes(row.payload) == payload
            assert row.refers_url == (f"http://a.example/{originals[i]}" if i in originals else None)
        found = {r.n: r.original for r in warc.resolved(back.withColumn("n", number), "n", "payload_bytes").where("n >= 0").collect()}
        assert {n: (o.n, o.payload_bytes) for n, o in found.items() if o} == {
            n: (o, len(payloads[o])) for n, o in originals.items()}


def test_an_empty_listing_gives_no_records(spark, scratch_dir):
    none = warc.with_revisits(warc.arc_records(files(spark, b"").limit(0)), prefer=F.col("url"))
    assert none.count() == 0
    warc.write_warc(none, os.path.join(scratch_dir, "none"))
