"""Conversion of small ARC files, made up for the tests, and their round trip through WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm.legacy_archives import BATCH_BYTES, arc_records, archive_again, convert_arc, mark_revisits, read_warc, write_warc

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version: int, payloads: list[bytes], head: bytes = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n") -> bytes:
    body = f"{version} 0 made up\n{FIELDS[version]}\n".encode()
    middle = " 200 - - 0 a.arc" if version == 2 else ""
    out = f"filedesc://a.arc 0.0.0.0 20210104000000 text/plain{middle} {len(body)}\n".encode() + body + b"\n"
    for i, payload in enumerate(payloads):
        block = head + payload
        out += f"http://a.example/{i} 192.0.2.1 20210104093015 text/html{middle} {len(block)}\n".encode() + block + b"\n"
    return out


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary").selectExpr("*", "'x' AS url", "1 AS payload")


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_header_versions(spark, version, pack):
    payloads = [b"", b"a\r\n\r\nb\n\n", "über".encode(), b"\xff\x00 not text"]
    rows = convert_arc(files(spark, [("a.arc", pack(arc(version, payloads)))])).orderBy("url").collect()
    assert [(bytes(r.payload), r.payload_bytes, r.payload_digest) for r in rows] == [(p, len(p), sha1(p)) for p in payloads]
    assert {(r.date, r.mime, r.ip, r.record_type) for r in rows} == {
        ("2021-01-04T09:30:15Z", "text/html", "192.0.2.1", "response")}
    assert len({r.record_id for r in rows}) == len(payloads)


def test_record_without_http_head_is_a_resource(spark):
    row, = convert_arc(files(spark, [("a.arc", arc(1, [b"plain"], head=b""))])).collect()
    assert (row.record_type, bytes(row.payload)) == ("resource", b"plain")


def test_null_empty_foreign_and_cut_files(spark):
    whole = arc(1, [b"first", b"second"])
    rows = [(None, None), ("b", b""), ("c", b"%PDF-1.4\n..."), ("d", gzip.compress(b"")), ("e", whole[:whole.index(b"http://a.example/1")])]
    assert [bytes(r.payload) for r in convert_arc(files(spark, rows)).collect()] == [b"first"]
    assert convert_arc(files(spark, [])).collect() == []


def test_round_trip_keeps_equal_payloads_once(spark, tmp_path):
    payloads = [b"same", b"WARC/1.0\r\n\r\n", b"same", b"", b"", b"same"]
    records = convert_arc(files(spark, [("a.arc", arc(2, payloads))]))
    write_warc(mark_revisits(records, F.col("url")), str(tmp_path / "warc"))
    back = {int(r.url[-1]): r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert sorted(back) == list(range(len(payloads)))
    keeper = {p: max(i for i, q in enumerate(payloads) if q == p) for p in payloads}
    for i, payload in enumerate(payloads):
        row, first = back[i], back[keeper[payload]]
        assert row.payload_digest == sha1(payload)
        if i == keeper[payload]:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", first.record_id, None)


def test_damage_ends_a_file_not_the_job(spark):
    whole = arc(1, [b"first", b"second" * 1000])
    packed = gzip.compress(whole)
    rows = [("version block", whole[:90]), ("record", whole[:-500]), ("padding", gzip.compress(whole) + bytes(512)),
            ("gzip head", packed[:4] + b"\xff" * 40), ("gzip tail", packed[:-6]), ("sound", whole)]
    got = {}
    for r in convert_arc(files(spark, rows)).select("url", "payload_bytes", "record_id").collect():
        got.setdefault(r.payload_bytes, []).append(r.record_id)
    assert len(got[5]) == len(set(got[5])) == 4 and len(got[6000]) == 3


def test_records_longer_than_a_piece():
    """Offsets, and with them record ids, are the same whether a file is packed or not."""
    payloads = [b"x" * (BATCH_BYTES + 5), b"", b"y" * (2 * BATCH_BYTES), b"last"]
    plain = list(arc_records("a.arc", arc(1, payloads)))
    assert [r[6] for r in plain] == payloads
    assert plain == list(arc_records("a.arc", gzip.compress(arc(1, payloads), 1)))


def test_archived_again(spark, tmp_path):
    rows = [("a.arc", arc(1, [b"same", b"other"])), ("b.arc", arc(2, [b"same", b""]))]
    key = F.concat(F.when(F.col("ip") != "", F.lit("k")), F.substring("url", -1, 1))
    got = archive_again(files(spark, rows), key, str(tmp_path / "warc")).collect()
    assert sorted((r.key, r.payload_bytes, r.record_type, r.refers_to_key or "") for r in got) == [
        ("k0", 4, "response", ""), ("k0", 4, "revisit", "k0"), ("k1", 0, "response", ""), ("k1", 5, "response", "")]
