"""Longest runs against a sequential scan in Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from atlaspark.operators.sequences import longest_runs
from atlaspark.plans import responses as R
from atlaspark.sources.tables import read_table
from tests.reference import usable_body


def brute(rows):
    """rows: (key, t, id, flag) -> {key: (n, n_flag, best, end)}"""
    out = {}
    by = {}
    for k, t, i, f in rows:
        by.setdefault(k, []).append((t, i, f))
    for k, seq in by.items():
        seq.sort()
        best, end, cur = 0, None, 0
        for t, i, f in seq:
            cur = cur + 1 if f else 0
            if f and cur >= best:
                best, end = cur, t
        out[k] = (len(seq), sum(1 for s in seq if s[2]), best, end if best else None)
    return out


def test_longest_runs_random_with_hot_key(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(4000):
        k = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # key 1 is hot
        t = base + dt.timedelta(minutes=rnd.randint(0, 100000))
        rows.append((k, t, i, rnd.random() < 0.7))
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, id long, f boolean")
    got = {r.k: (r.n_rows, r.n_flagged, r.longest_run, r.run_ended_at)
           for r in longest_runs(df, "k", ["t", "id"], "f", "t", partitions=16).collect()}
    assert got == brute(rows)


def test_endpoint_failure_streaks_matches_python(spark, odd):
    raw = read_table(spark, odd, "responses").collect()
    seen = {}
    for r in raw:
        seen.setdefault(r.response_id, r)
    rows = [(r.url_index, r.fetched_at, r.response_id, usable_body(r.http_status, r.body) is None)
            for r in seen.values()]
    got = {r.url_index: (r.n_fetches, r.n_failed, r.longest_failure_run, r.run_ended_at)
           for r in R.endpoint_failure_streaks(spark, odd).collect()}
    assert got == brute(rows)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_changed_rows_random_with_hot_key(spark, reuse):
    """The result must not depend on whether Spark reads one shuffle twice."""
    from atlaspark.operators.sequences import changed_rows

    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        k = "HOT" if rnd.random() < 0.5 else f"K{rnd.randint(1, 20)}"
        rows.append((k, rnd.randint(0, 10**6), i, rnd.choice(["a", "b", None, "a,b"])))
    df = spark.createDataFrame(rows, "k string, t long, id long, v string")
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = sorted((r.k, r.t, r.id, r.previous, r.value)
                     for r in changed_rows(df, "k", ["t", "id"], "v", partitions=16).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    want = []
    for k, seq in by.items():
        seq.sort(key=lambda r: (r[1], r[2]))
        for prev, cur in zip(seq, seq[1:]):
            if prev[3] != cur[3]:
                want.append((k, cur[1], cur[2], prev[3], cur[3]))
    assert got == sorted(want)
