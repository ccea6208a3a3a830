"""Periodic runs against a search through all periods and starts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from atlaspark.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, find_runs, periodic_runs, run_report


def all_runs(words) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // MIN_REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(MIN_WORDS, MIN_REPEATS * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 9)), max_size=6))
def test_same_runs_as_a_full_search(parts):
    words = [word for part, times in parts for word in part * times]
    assert list(map(tuple, periodic_runs(np.array(words, np.int64)).tolist())) == all_runs(words)


def test_long_periods_and_long_runs():
    rng = random.Random(3)
    for period in (1, 2, 3, 63, 64, 65, 130):
        part = [rng.randrange(50) for _ in range(period)]
        words = [99, *part * 5, *part[: period // 2], 98]
        assert [run for run in periodic_runs(np.array(words)).tolist() if run[1] > 4 * period] == [list(run) for run in all_runs(words) if run[1] > 4 * period]
    assert periodic_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_documents(spark):
    """Made-up texts, among them a missing, an empty and a very long one, and repeated rows."""
    texts = [None, "", " \n", "so so so so so so it is", "a b c a b c a b c a b c a b end", "no runs here", "no runs here", "x y " * 50_000, "\u00a0 " * 7]
    rows = [(k if k != 5 else None, text, k) for k, text in enumerate(texts)] + [(3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    got = {r.doc_id: r for r in find_runs(docs).collect()}
    assert [r.doc_id for r in find_runs(docs).where("doc_id = 3").collect()] == [3, 3]
    assert [tuple(r) for r in got[3].runs] == [(0, 6, 1)] and got[3].collapsed == "so it is"
    assert [tuple(r) for r in got[4].runs] == [(0, 14, 3)] and got[4].collapsed == "a b c end"
    assert tuple(got[7].strongest) == (0, 100_000, 2) and got[7].collapsed == "x y"
    assert got[0].runs == got[1].runs == got[2].runs == got[None].runs == [] and got[0].collapsed == "" and got[0].strongest is None
    assert got[8].collapsed == "\u00a0"
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert tuple(report[4])[:6] == (4, 1, 0, 14, 3, 4666) and report[4].runs_sha256 == hashlib.sha256(b"0,14,3\n").hexdigest()
    assert tuple(report[0])[1:6] == (0, None, None, None, None) and report[0].runs_sha256 == report[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(docs.limit(0)).collect() == []
