"""Poll backoff against a sequential scan of each endpoint's fetches in Python."""

from __future__ import annotations

import datetime as dt
import random

from atlaspark.plans import responses as R
from tests.reference import usable_body

RESPONSES = (
    "response_id long, url_index long, fetched_at timestamp_ntz, http_status int, body string"
)
ENDPOINTS = "url_index long, url string, added_at timestamp_ntz, active boolean"


def brute(responses, endpoints, base=R.POLL_BASE_SECONDS, cap=R.MAX_BACKOFF_DOUBLINGS):
    once = {}
    for r in responses:
        once.setdefault(r[0], r)
    by = {}
    for rid, url_index, t, status, body in once.values():
        ok = usable_body(status, body) is not None
        by.setdefault(url_index, []).append(((t, rid), ok))
    out = {}
    for url_index, url, added_at, active in endpoints:
        if active is False:
            continue
        seq = sorted(by.get(url_index, []))
        trailing = 0
        for _, ok in seq:
            trailing = 0 if ok else trailing + 1
        last_attempt = seq[-1][0][0] if seq else None
        oks = [k[0] for k, ok in seq if ok]
        backoff = base * 2 ** min(trailing, cap)
        due = last_attempt + dt.timedelta(seconds=backoff) if seq else added_at
        out[url_index] = (url, last_attempt, oks[-1] if oks else None, trailing, backoff, due)
    return out


def run(spark, responses, endpoints):
    got = R.poll_backoff_of(
        spark.createDataFrame(responses, RESPONSES), spark.createDataFrame(endpoints, ENDPOINTS)
    )
    assert got.columns == [
        "url_index", "url", "last_attempt_at", "last_success_at", "trailing_failures",
        "backoff_seconds", "next_poll_at",
    ]
    return {r[0]: tuple(r[1:]) for r in got.collect()}


def test_small_cases(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0)

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    # Made-up fetch log: endpoint 1 fails twice after a success, with a
    # delivery repeated and a failure at the same instant as the success but
    # a larger id; 2 never succeeds (NULL status included); 3 ends in a
    # success; 4 is never fetched; 5 is inactive; 6 has a NULL flag.
    responses = [
        (10, 1, at(0), 200, "[]"),
        (11, 1, at(0), 500, None),
        (12, 1, at(5), 200, "[1, 2"),
        (12, 1, at(5), 200, "[1, 2"),
        (20, 2, at(1), None, None),
        (21, 2, at(2), 404, "not found"),
        (22, 2, at(3), 503, None),
        (23, 2, at(4), 503, None),
        (24, 2, at(5), 503, None),
        (25, 2, at(6), 503, None),
        (26, 2, at(7), 503, None),
        (27, 2, at(8), 503, None),
        (30, 3, at(0), 500, None),
        (31, 3, at(9), 204, '[{"a": 1}]'),
        (50, 5, at(0), 500, None),
        (60, 6, at(0), 500, None),
    ]
    endpoints = [
        (1, "https://one.example/a", at(-60), True),
        (2, "https://two.example/b", at(-60), True),
        (3, "https://three.example/c", at(-60), True),
        (4, "https://four.example/d", at(-30), True),
        (5, "https://five.example/e", at(-60), False),
        (6, None, at(-60), None),
    ]
    got = run(spark, responses, endpoints)
    assert got == brute(responses, endpoints)
    assert got[1][3] == 2 and got[1][4] == 3600
    assert got[2][3] == 8 and got[2][4] == 900 * 64
    assert got[3][3] == 0 and got[4] == ("https://four.example/d", None, None, 0, 900, at(-30))
    assert 5 not in got and 6 in got


def test_random_log_with_hot_endpoint(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    responses = []
    for i in range(3000):
        url_index = 1 if rnd.random() < 0.35 else rnd.randint(2, 40)  # endpoint 1 is hot
        t = base + dt.timedelta(seconds=rnd.randint(0, 5000))
        ok = rnd.random() < (0.2 if url_index % 3 == 0 else 0.8)
        row = (i, url_index, t, 200 if ok else rnd.choice([500, 404, None]), "[]" if ok else None)
        responses.append(row)
        if rnd.random() < 0.1:
            responses.append(row)
    endpoints = [
        (k, f"https://host{k}.example/x", base, rnd.choice([True, True, False, None]))
        for k in range(1, 46)
    ]
    assert run(spark, responses, endpoints) == brute(responses, endpoints)


def test_sort_merge_path_under_cluster_settings(spark):
    from atlaspark.session import CLUSTER_CONF

    rnd = random.Random(12)
    base = dt.datetime(2026, 2, 1)
    responses = [
        (i, 1 if rnd.random() < 0.4 else rnd.randint(2, 20), base + dt.timedelta(seconds=rnd.randint(0, 900)),
         rnd.choice([200, 500, None]), rnd.choice(["[]", None, "{}"]))
        for i in range(1500)
    ]
    endpoints = [(k, f"https://host{k}.example/x", base, True) for k in range(1, 22)]
    settings = {**CLUSTER_CONF, "spark.sql.shuffle.partitions": "8",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert run(spark, responses, endpoints) == brute(responses, endpoints)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
