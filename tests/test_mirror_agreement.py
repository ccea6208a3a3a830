"""Mirror agreement against a per-endpoint scan in Python."""

from __future__ import annotations

import datetime as dt
import json
import random

from atlaspark.plans import endpoints as E
from tests.reference import usable_body

RESPONSES = (
    "response_id long, url_index long, fetched_at timestamp_ntz, http_status int, body string"
)
ENDPOINTS = "url_index long, url string"


def brute(responses, endpoints):
    once = {}
    for r in responses:
        once.setdefault(r[0], r)
    latest = {}
    for rid, url_index, t, status, body in once.values():
        elems = usable_body(status, body)
        if elems is None:
            continue
        if url_index not in latest or (t, rid) > latest[url_index][0]:
            codes = [e.get("cca3") if isinstance(e, dict) else None for e in elems]
            key = tuple(sorted(codes, key=lambda c: (c is None, c or "")))
            latest[url_index] = ((t, rid), key)
    paths = {}
    for url_index, url in endpoints:
        scheme, _, rest = url.partition("://")
        host, slash, tail = rest.partition("/")
        if scheme.lower() not in ("http", "https") or not host:
            continue
        entry = paths.setdefault("/" + tail if slash else "", ([], []))
        entry[0].append(host.lower())
        entry[1].append((host.lower(), latest.get(url_index, (None, None))[1]))
    out = {}
    for path, (hosts, versions) in paths.items():
        if len(set(hosts)) < 2:
            continue
        with_data = {h for h, v in versions if v is not None}
        distinct = {v for _, v in versions if v is not None}
        out[path] = (len(set(hosts)), len(with_data), len(distinct), len(distinct) <= 1)
    return out


def run(spark, responses, endpoints):
    got = E.mirror_agreement_of(
        spark.createDataFrame(responses, RESPONSES), spark.createDataFrame(endpoints, ENDPOINTS)
    )
    assert got.columns == ["path", "n_hosts", "n_hosts_with_data", "n_versions", "agree"]
    return {r[0]: tuple(r[1:]) for r in got.collect()}


def body(*codes):
    return json.dumps([{"cca3": c} if c is not None else {"name": "x"} for c in codes])


def test_small_cases(spark):
    t0 = dt.datetime(2026, 6, 1)
    # Made-up endpoint list and fetch log for three mirror hosts.
    endpoints = [
        (1, "https://a.example/v3/region/asia?page=1"),
        (2, "https://B.example/v3/region/asia?page=1"),
        (3, "https://c.example/v3/region/asia?page=1"),
        (4, "https://a.example/v3/alpha/fra"),
        (5, "https://b.example/v3/alpha/fra"),
        (6, "ftp://c.example/v3/alpha/fra"),  # scheme not allowed
        (7, "https://a.example/v3/alpha/deu"),  # one host only
        (8, "https://a.example/v3/alpha/ita"),
        (9, "https://b.example/v3/alpha/ita"),
    ]
    responses = [
        (1, 1, t0, 200, body("JPN", "CHN")),
        (2, 2, t0, 200, body("CHN", "JPN")),  # same codes, other order
        (3, 3, t0, 200, body("CHN", None)),  # an element without cca3
        (4, 3, t0 + dt.timedelta(minutes=1), 500, None),  # newest fails: keep the older one
        (5, 4, t0, 200, body("FRA")),
        (5, 4, t0, 200, body("FRA")),
        (6, 5, t0, 200, body("FRA")),
        (7, 5, t0 + dt.timedelta(minutes=2), 200, "[" + body("FRA")),  # not usable
        (8, 7, t0, 200, body("DEU")),
        (9, 8, t0, 200, body("ITA")),
        (10, 9, t0, 404, body("ITA")),
    ]
    got = run(spark, responses, endpoints)
    assert got == brute(responses, endpoints)
    assert got["/v3/region/asia?page=1"] == (3, 3, 2, False)
    assert got["/v3/alpha/fra"] == (2, 2, 1, True)
    assert got["/v3/alpha/ita"] == (2, 1, 1, True)
    assert "/v3/alpha/deu" not in got


def test_random_mirrors(spark):
    rnd = random.Random(21)
    t0 = dt.datetime(2026, 1, 1)
    endpoints = [(i, f"https://h{rnd.randint(1, 4)}.example/v3/alpha/p{rnd.randint(1, 15)}")
                 for i in range(1, 120)]
    responses = []
    for rid in range(1, 700):
        codes = [rnd.choice(["AAA", "BBB", "CCC", None]) for _ in range(rnd.randint(0, 3))]
        responses.append((rid, rnd.randint(1, 125), t0 + dt.timedelta(seconds=rnd.randint(0, 60)),
                          rnd.choice([200, 200, 500]), body(*codes)))
    assert run(spark, responses, endpoints) == brute(responses, endpoints)
