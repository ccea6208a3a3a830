"""Responses that land late or again in a stream; all rows are made up."""

from __future__ import annotations

from datetime import datetime

from atlaspark.schema import RESPONSES_SCHEMA
from atlaspark.session import new_work_dir
from atlaspark.streaming import jobs


def _response(number: int, day: int, body: str | None = None):
    at = datetime(2024, 5, day)
    body = body or f'[{{"cca3":"C{number}"}}]'
    return number, 1, "https://example.org", 1, at, at, 200, "application/json", 5, body, None


def test_late_responses_are_kept_and_copies_add_nothing(spark):
    base = new_work_dir(spark, "late_responses")
    landing, out, progress = f"{base}/landing", f"{base}/out", f"{base}/progress"
    waves = [
        [_response(1, 20)],
        [_response(3, 21), _response(3, 21)],
        [_response(2, 2), _response(1, 20), _response(4, 1, "[1,")],  # days behind, a copy, a damaged body
        [_response(2, 2), _response(4, 1, "[1,")],
    ]
    for wave in waves:  # each on a restarted query
        spark.createDataFrame(wave, RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.await_all(jobs.start_ingest(spark, landing, out, progress))
    assert sorted(r.cca3 for r in jobs.read_ingested(spark, out).collect()) == ["C1", "C2", "C3"]
    assert [r.response_id for r in jobs.read_quarantined(spark, out).collect()] == [4]
