"""Daily polls against plain Python, with stops and a batch that runs again."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta

import pytest

from atlaspark.sources import tables
from atlaspark.streaming import polls
from atlaspark.streaming.jobs import await_all
from tests.test_crawling import count, normalized


def plain(endpoints, pages, last):
    rows = set()
    for e in endpoints:
        served = sorted((p for p in pages if p.url == normalized(e.url)), key=lambda p: (p.served_from, p.page_id))
        day = e.added_at.replace(hour=0, minute=0, second=0, microsecond=0)
        day += timedelta(day < e.added_at)
        before = None
        while e.active and day <= last:
            now = [p for p in served if p.served_from <= day][-1:]
            if now and (before is None or (before.http_status, before.body) != (now[0].http_status, now[0].body)):
                rows.add((e.url_index, day, now[0].page_id, now[0].http_status, count(now[0])))
            before, day = now[0] if now else None, day + timedelta(1)
    return rows


@pytest.mark.parametrize("stops", [["2027-01-01"], ["2026-03-01", "2026-03-01", "2026-03-02", "2027-01-01"]])
def test_changed_answers(spark, odd, scratch, stops):
    endpoints, pages = tables.endpoints(spark, odd), tables.served_pages(spark, odd)
    for last in stops:
        await_all(polls.start_polls(spark, endpoints, polls.recorded_answers(pages), f"{scratch}/out", f"{scratch}/checkpoint", last))
    got = [tuple(r) for r in polls.read_changes(spark, f"{scratch}/out").collect()]
    want = plain(endpoints.collect(), pages.collect(), datetime(2027, 1, 1))
    assert want and len(got) == len(set(got)) and set(got) == want


def test_a_batch_cut_off_before_its_commit_runs_again(spark, odd, scratch):
    endpoints, pages = tables.endpoints(spark, odd), tables.served_pages(spark, odd)
    run = lambda last: await_all(polls.start_polls(spark, endpoints, polls.recorded_answers(pages), f"{scratch}/out", f"{scratch}/checkpoint", last))
    run("2026-05-01")
    run("2026-09-01")
    want = sorted(map(str, polls.read_changes(spark, f"{scratch}/out").collect()))
    # as if the stream had stopped between the output of the second batch and its commit
    for name in ("1", ".1.crc"):
        shutil.move(f"{scratch}/checkpoint/commits/{name}", f"{scratch}/{name}")
    run("2026-09-01")
    assert sorted(map(str, polls.read_changes(spark, f"{scratch}/out").collect())) == want
