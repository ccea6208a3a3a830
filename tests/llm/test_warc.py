"""Archives: exact round trip, shared payloads and damage."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import pytest

from atlaspark.llm import warc


def test_round_trip_with_shared_payloads(spark, scratch):
    long, other = b"<p>" + b"same words " * 20, "ü\r\n\r\n".encode() * 40
    rows = [(5, "http://a/5", long), (3, "http://a/ü \n3", long), (9, None, long), (3, "http://a/3", long), (None, None, long)]
    rows += [(1, "u", b"short"), (2, "u", b"short"), (4, "u", None), (6, "u", other), (7, "u", b"x" * 300_000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, uri string, payload binary"), f"{scratch}/a", "2020-01-01T00:00:00Z", archive_bytes=300)
    got = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(got) == len(rows) and all(r.verified for r in got)
    want = []
    for page_id, _, payload in rows:
        payload = payload or b""
        revisit = payload == long and page_id != 3
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None, None if revisit else payload))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in got), key=key) == sorted(want, key=key)


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, uri string, payload binary"), f"{scratch}/a", "2020-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{scratch}/a").count() == 0


def test_damage_is_seen():
    record = warc.record_bytes(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)[-2]
    assert not warc.parse_record(record.replace(b"\r\n\r\npayload", b"\r\n\r\npaYload"))[-2]  # damaged for this test
    with pytest.raises(ValueError):
        warc.parse_record(record[:-5])
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(gzip.compress(record)[:-9])))


def test_odd_pages(spark, odd):
    pages = spark.read.parquet(os.path.join(odd, "pages.parquet"))
    assert warc.archive_pages(spark, odd).count() == pages.count()
