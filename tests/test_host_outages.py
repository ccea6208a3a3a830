"""Host outages against a per-hour scan in Python."""

from __future__ import annotations

import datetime as dt
import random

from atlaspark.plans import endpoints as E
from tests.reference import usable_body

RESPONSES = (
    "response_id long, url_index long, fetched_at timestamp_ntz, http_status int, body string"
)
ENDPOINTS = "url_index long, url string"


def brute(responses, endpoints):
    hosts = {}
    for url_index, url in endpoints:
        scheme, sep, rest = url.strip().partition("://")
        host = rest.split("/")[0].split("?")[0].lower()
        if sep and scheme.lower() in ("http", "https") and host:
            hosts[url_index] = host
    any_ok = {}
    for _, url_index, t, status, body in responses:
        key = (url_index, t.replace(minute=0, second=0, microsecond=0))
        any_ok[key] = any_ok.get(key, False) or usable_body(status, body) is not None
    out = {}
    for (url_index, hour), ok in any_ok.items():
        if url_index in hosts:
            n, failed = out.get((hosts[url_index], hour), (0, 0))
            out[(hosts[url_index], hour)] = (n + 1, failed + (not ok))
    return {k: (n, f, f / n, n >= 2 and f == n) for k, (n, f) in out.items()}


def run(spark, responses, endpoints):
    got = E.host_outages_of(
        spark.createDataFrame(responses, RESPONSES), spark.createDataFrame(endpoints, ENDPOINTS)
    )
    assert got.columns == ["host", "hour", "n_endpoints", "n_failed_endpoints", "failed_share", "outage"]
    return {(r.host, r.hour): (r.n_endpoints, r.n_failed_endpoints, r.failed_share, r.outage)
            for r in got.collect()}


def test_small_cases(spark):
    h = dt.datetime(2026, 7, 1, 10)
    # Made-up endpoints on two hosts and a fetch log over two hours.
    endpoints = [
        (1, "https://a.example/v3/alpha/fra"),
        (2, "https://A.example/v3/alpha/deu"),
        (3, "https://a.example/v3/alpha/ita"),
        (4, "https://b.example/v3/alpha/fra"),
        (5, "ftp://b.example/v3/alpha/deu"),  # not an allowed URL
    ]
    responses = [
        (1, 1, h.replace(minute=5), 500, None),
        (2, 2, h.replace(minute=10), None, None),
        (3, 3, h.replace(minute=59), 200, "[1, 2"),  # all three of host a fail at 10:00
        (4, 1, h.replace(hour=11, minute=1), 503, None),
        (5, 1, h.replace(hour=11, minute=30), 200, "[]"),  # a later success in the hour
        (6, 2, h.replace(hour=11), 500, None),
        (6, 2, h.replace(hour=11), 500, None),
        (7, 4, h.replace(minute=20), 500, None),  # one failed endpoint is not an outage
        (8, 5, h, 500, None),
        (9, 99, h, 500, None),  # not in the endpoint list
    ]
    got = run(spark, responses, endpoints)
    assert got == brute(responses, endpoints)
    assert got[("a.example", h)] == (3, 3, 1.0, True)
    assert got[("a.example", h.replace(hour=11))] == (2, 1, 0.5, False)
    assert got[("b.example", h)] == (1, 1, 1.0, False)
    assert len(got) == 3


def test_random_log_with_busy_host(spark):
    rnd = random.Random(31)
    t0 = dt.datetime(2026, 3, 29)
    endpoints = [(i, f"https://{'hot' if i % 3 else 'h' + str(i % 5)}.example/p{i}") for i in range(1, 60)]
    responses = []
    for rid in range(2000):
        row = (rid, rnd.randint(1, 62), t0 + dt.timedelta(minutes=rnd.randint(0, 600)),
               rnd.choice([200, 500, None]), rnd.choice(["[]", None]))
        responses.append(row)
        if rnd.random() < 0.1:
            responses.append(row)
    assert run(spark, responses, endpoints) == brute(responses, endpoints)
