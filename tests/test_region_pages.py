"""Region page completeness against a page-by-page scan in Python."""

from __future__ import annotations

import datetime as dt
import random
import re

from atlaspark.plans import endpoints as E
from tests.reference import usable_body

RESPONSES = (
    "response_id long, url_index long, fetched_at timestamp_ntz, http_status int, body string"
)
ENDPOINTS = "url_index long, url string"
URL_FORM = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$", re.S)


def region_page(url):
    if url is None:
        return None
    t = url.strip()
    m = URL_FORM.match(t)
    if not m or m.group(1).lower() not in ("http", "https") or not m.group(2):
        return None
    n = f"{m.group(1).lower()}://{m.group(2).lower()}{m.group(3)}"
    p = re.fullmatch(r"([^?#]+)\?page=([0-9]+)", n)
    if not p or int(p.group(2)) < 1:
        return None
    return p.group(1), int(p.group(2))


def brute(responses, endpoints):
    once = {}
    for r in responses:
        once.setdefault(r[0], r)
    latest = {}
    for rid, url_index, t, status, body in once.values():
        if url_index not in latest or (t, rid) > latest[url_index][0]:
            latest[url_index] = ((t, rid), usable_body(status, body) is not None)
    pages = {}
    for url_index, url in endpoints:
        rp = region_page(url)
        if rp is None:
            continue
        ok, fetched = pages.get(rp, (False, False))
        if url_index in latest:
            pages[rp] = (ok or latest[url_index][1], True)
        else:
            pages[rp] = (ok, fetched)
    regions = {}
    for (region, page), state in pages.items():
        regions.setdefault(region, {})[page] = state
    out = {}
    for region, ps in regions.items():
        max_page = max(ps)
        ok_pages = {p for p, (ok, _) in ps.items() if ok}
        first = 1
        while first in ok_pages:
            first += 1
        out[region] = (
            len(ps),
            max_page,
            len(ok_pages),
            sum(1 for ok, fetched in ps.values() if fetched and not ok),
            sum(1 for _, fetched in ps.values() if not fetched),
            max_page - len(ps),
            first,
            first > max_page,
        )
    return out


def run(spark, responses, endpoints):
    got = E.page_completeness_of(
        spark.createDataFrame(responses, RESPONSES), spark.createDataFrame(endpoints, ENDPOINTS)
    )
    assert got.columns == [
        "region_url", "n_pages", "max_page", "n_ok_pages", "n_failed_pages",
        "n_unfetched_pages", "n_unlisted_pages", "first_missing_page", "complete",
    ]
    return {r[0]: tuple(r[1:]) for r in got.collect()}


def test_small_cases(spark):
    t0 = dt.datetime(2026, 5, 1)

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    # Made-up endpoint list and fetch log.
    endpoints = [
        (1, "https://api.example.org/v3/region/asia?page=1"),
        (2, " HTTPS://API.example.org/v3/region/asia?page=2 "),  # same region after normalising
        (3, "https://api.example.org/v3/region/asia?page=02"),  # page 2 again
        (4, "https://api.example.org/v3/region/asia?page=4"),  # page 3 unlisted
        (5, "https://api.example.org/v3/region/europe?page=1"),
        (6, "https://api.example.org/v3/region/europe?page=2"),
        (7, "https://api.example.org/v3/region/europe?page=0"),  # not a page
        (8, "ftp://api.example.org/v3/region/africa?page=1"),  # scheme not allowed
        (9, "https://api.example.org/v3/region/africa?page=1&lang=en"),  # not the paged form
        (10, "https://api.example.org/v3/region/oceania?page=999999999"),
        (11, None),
    ]
    responses = [
        (100, 1, at(0), 200, "[]"),
        (101, 2, at(0), 500, None),
        (102, 3, at(1), 200, '[{"a": 1}]'),  # page 2 ok through its second endpoint
        (103, 4, at(0), 200, "[]"),
        (104, 4, at(5), 503, None),  # the latest fetch of page 4 failed
        (105, 5, at(0), 200, "[]"),
        (106, 5, at(0), 200, "[]"),
        (106, 5, at(0), 200, "[]"),
        (107, 6, at(0), 200, '["x"]'),
        (108, 10, at(0), 200, "[]"),
    ]
    got = run(spark, responses, endpoints)
    assert got == brute(responses, endpoints)
    asia = "https://api.example.org/v3/region/asia"
    assert got[asia] == (3, 4, 2, 1, 0, 1, 3, False)
    assert got["https://api.example.org/v3/region/europe"][-2:] == (3, True)
    assert got["https://api.example.org/v3/region/oceania"][-2:] == (1, False)
    assert set(got) == {asia, "https://api.example.org/v3/region/europe",
                        "https://api.example.org/v3/region/oceania"}


def test_random_pages_with_hot_region(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    endpoints, responses = [], []
    rid = 0
    for url_index in range(1, 400):
        region = "hot" if rnd.random() < 0.35 else f"r{rnd.randint(1, 25)}"  # one hot region
        endpoints.append((url_index, f"https://api.example.org/v3/region/{region}?page={rnd.randint(1, 30)}"))
        for _ in range(rnd.randint(0, 4)):
            rid += 1
            ok = rnd.random() < 0.85
            row = (rid, url_index, base + dt.timedelta(seconds=rnd.randint(0, 50)),
                   200 if ok else rnd.choice([500, None]), "[]" if ok else None)
            responses.append(row)
            if rnd.random() < 0.1:
                responses.append(row)
    assert run(spark, responses, endpoints) == brute(responses, endpoints)


def test_without_broadcasts(spark):
    rnd = random.Random(8)
    base = dt.datetime(2026, 2, 1)
    endpoints = [(i, f"https://api.example.org/v2/region/r{rnd.randint(1, 6)}?page={rnd.randint(1, 12)}")
                 for i in range(1, 120)]
    responses = [(i, rnd.randint(1, 130), base + dt.timedelta(seconds=rnd.randint(0, 99)),
                  rnd.choice([200, 503]), rnd.choice(["[]", "[1,"]))
                 for i in range(600)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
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


def test_long_page_numbers_are_pages(spark):
    urls = [(1, "http://h/r?page=12345678901"), (2, "http://h/r?page=007"), (3, "http://h/r?page=0"), (4, "http://h/r?page=" + "9" * 50)]
    got = E.paged_endpoints(spark.createDataFrame(urls, ENDPOINTS)).collect()
    assert {(r.url_index, r.page) for r in got} == {(1, 12345678901), (2, 7)}
