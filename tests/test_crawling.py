"""Crawls and limited fetches against plain Python over the same pages."""

from __future__ import annotations

import json
import re
import time
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from atlaspark.plans import crawling
from atlaspark.sources import tables
from atlaspark.sources.host_limits import fetch_in_lanes


def normalized(url):
    """The URL in the form in which it is requested, or None if it may not be."""
    m = re.fullmatch(r"(?s)([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]+)(.*)", (url or "").strip(" \t\r\n\f\v"))
    return f"{m[1].lower()}://{m[2].lower()}{m[3]}" if m and m[1].lower() in ("http", "https") else None


def count(page):
    try:
        body = json.loads(page.body or "")
    except ValueError:
        return None
    return len(body) if isinstance(body, list) and 200 <= (page.http_status or 0) <= 299 else None


def plain(endpoints, pages):
    newest = {}
    for page in sorted(pages, key=lambda p: (p.served_from, p.page_id)):
        newest[page.url] = page
    start = {normalized(e.url) for e in endpoints if e.active} - {None}
    depth, queue = dict.fromkeys(start, 0), list(start)
    for url in queue:
        page = newest.get(url)
        link = normalized(page.next_url) if page and 200 <= (page.http_status or 0) <= 299 else None
        if link and link not in depth:
            depth[link] = depth[url] + 1
            queue.append(link)
    answer = lambda url: (newest[url].page_id, newest[url].http_status, count(newest[url])) if url in newest else (None, None, None)
    return {(url, depth[url], *answer(url)) for url in queue}


@pytest.fixture(scope="module", params=["odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_crawl_visits_each_page_once(spark, folder):
    got = [tuple(r) for r in crawling.crawl_paged_endpoints(spark, folder).collect()]
    want = plain(tables.endpoints(spark, folder).collect(), tables.served_pages(spark, folder).collect())
    assert len(got) == len(set(got)) and set(got) == want


def test_loops_end_and_records_are_typed(spark, scratch):
    """The hosts and pages are made up for this test."""
    endpoints = [(1, " HTTP://One.example/a", True), (2, "http://one.example/a", True), (3, "http://off.example/", False), (4, None, True), (5, "file:///etc/hosts", True)]
    pages = [(1, "http://one.example/a", 200, " HTTP://one.example/b", '[{"cca3": "AAA"}, 7]'), (2, "http://one.example/b", 200, "http://one.example/a", '[{"cca3": "BBB"}]'), (3, "http://off.example/", 200, None, "[]")]
    endpoints = spark.createDataFrame(endpoints, "url_index long, url string, active boolean")
    pages = spark.createDataFrame(pages, "page_id long, url string, http_status int, next_url string, body string").selectExpr("*", "timestamp_ntz '2026-01-01 00:00:00' AS served_from")
    got = {tuple(r) for r in crawling.crawl(endpoints, pages, f"{scratch}/crawl").collect()}
    assert got == {("http://one.example/a", 0, 1, 200, 2), ("http://one.example/b", 1, 2, 200, 1)}
    assert sorted(r.cca3 for r in spark.read.parquet(f"{scratch}/crawl/records").collect()) == ["AAA", "BBB"]
    assert crawling.crawl(endpoints.limit(0), pages, f"{scratch}/none").count() == 0


def most_at_once(rows):
    """The most requests to one host at any moment."""
    steps = defaultdict(list)
    for r in rows:
        steps[r.host] += [(r.started_at, 1), (r.ended_at, -1)]
    return max(max(sum(step for _, step in sorted(s)[: k + 1]) for k in range(len(s))) for s in steps.values())


def test_limited_fetches(spark, folder):
    got = crawling.fetch_within_host_limits(spark, folder).collect()
    want = plain(tables.endpoints(spark, folder).collect(), tables.served_pages(spark, folder).collect())
    assert sorted(map(str, ((r.url, 0, r.page_id, r.http_status, r.n_records) for r in got))) == sorted(str(w) for w in want if w[1] == 0)
    assert all(r.host == re.split("[/?#]", r.url.split("://")[1])[0] for r in got)
    assert all((r.ended_at - r.started_at).total_seconds() >= 0.0199 for r in got) and most_at_once(got) <= 8


def test_hot_host_uses_its_whole_limit(spark):
    def send(url):
        time.sleep(0.01)
        return {"length": len(url)}

    urls = spark.range(400).selectExpr("'hot.example' AS host", "concat('http://hot.example/', id) AS url", "id")
    got = fetch_in_lanes(urls, send, [T.StructField("length", T.IntegerType())], per_host=3).collect()
    assert sorted(r.id for r in got) == list(range(400)) and all(r.length == len(r.url) for r in got)
    assert 2 <= most_at_once(got) <= 3
