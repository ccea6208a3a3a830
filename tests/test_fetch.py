"""Fetching URL tables offline: local files and made-up transports."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from atlaspark.plans import endpoints as E
from atlaspark.plans.fetching import fetch_and_count
from atlaspark.sources.api_source import register
from atlaspark.sources.http import fetch_urls


def _write_payloads(folder):
    # Made-up payload files: two small arrays and a broken body.
    os.makedirs(folder, exist_ok=True)
    files = {
        "a.json": json.dumps([{"cca3": "AAA", "population": 1}, {"cca3": "BBB", "population": 2}]),
        "b.json": "[]",
        "c.json": '[{"cca3":"CCC"',
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    return {name: f"file://{folder}/{name}" for name in files}


def test_fetch_local_files_keeps_every_row(spark, scratch):
    urls = _write_payloads(f"{scratch}/p")
    rows = [(1, urls["a.json"]), (2, urls["a.json"]), (3, urls["b.json"]), (4, urls["c.json"]),
            (5, f"file://{scratch}/p/missing.json"), (6, "ftp://example.invalid/x"), (7, None)]
    df = spark.createDataFrame(rows, "url_index long, url string").repartition(3)
    got = {r.url_index: r for r in fetch_and_count(df, allow_local_files=True).collect()}
    assert set(got) == set(range(1, 8))
    assert got[1].ok and got[1].n_records == 2 and got[1].error is None
    assert got[2].ok and got[2].n_records == 2
    assert got[3].ok and got[3].n_records == 0
    assert got[4].ok and got[4].n_records is None
    assert not got[5].ok and got[5].error
    assert not got[6].ok and "not allowed" in got[6].error
    assert not got[7].ok


def test_local_files_refused_unless_allowed(spark, scratch):
    urls = _write_payloads(f"{scratch}/p")
    df = spark.createDataFrame([(1, urls["a.json"])], "url_index long, url string")
    r = fetch_and_count(df).first()
    assert not r.ok and "not allowed" in r.error


def test_fetch_order_and_statuses_with_made_up_transport(spark):
    def transport(url, timeout):
        # Made-up server: status taken from the URL, body echoes it.
        code = int(url.rsplit("/", 1)[1])
        if code == 0:
            raise TimeoutError("made-up timeout")
        return code, "application/json", json.dumps([{"code": code}])

    rows = [(i, f"https://api.example.invalid/{c}") for i, c in enumerate([200, 404, 0, 503, 200])]
    df = spark.createDataFrame(rows, "url_index long, url string").coalesce(1)
    got = fetch_urls(df, transport=transport, concurrency=3).collect()
    assert [r.url_index for r in got] == [0, 1, 2, 3, 4]
    assert [r.status for r in got] == [200, 404, None, 503, 200]
    assert [r.ok for r in got] == [True, False, False, False, True]
    assert "TimeoutError" in got[2].error


def test_api_data_source_one_partition_per_url(spark, scratch):
    urls = _write_payloads(f"{scratch}/p")
    register(spark)
    chosen = [urls["a.json"], urls["b.json"], urls["a.json"]]
    raw = (
        spark.read.format("country_api")
        .option("urls", json.dumps(chosen))
        .option("schemes", "file")
        .load()
    )
    assert raw.rdd.getNumPartitions() == 3
    rows = sorted(raw.collect(), key=lambda r: r.url_index)
    assert [r.ok for r in rows] == [True, True, True]
    recs = E.records_of_fetches(raw.withColumn("content_type", F.lit(None).cast("string")))
    assert sorted(r.cca3 for r in recs.collect()) == ["AAA", "AAA", "BBB", "BBB"]


def test_check_urls_made_up(spark):
    # Made-up endpoint URLs covering each normalisation rule.
    rows = [
        (1, "  HTTPS://Example.COM/Path?Q=1 "), (2, "https://example.com/Path?Q=1"),
        (3, "file:///var/x.json"), (4, "htps:/example.com/a"), (5, None), (6, "http://"),
        (7, "ftp://example.com/a"), (8, "https://example.com/path?q=1"), (9, "http://Host:8080#Frag"),
    ]
    df = spark.createDataFrame(rows, "url_index long, url string")
    got = {r.url_index: r for r in E.check_urls(df).collect()}
    assert got[1].normalized == "https://example.com/Path?Q=1" and got[1].allowed
    assert got[1].duplicate_of is None and got[2].duplicate_of == 1
    assert not got[3].allowed and got[3].normalized == "file:///var/x.json"
    assert not got[4].allowed and got[4].normalized == "htps:/example.com/a"
    assert got[5].normalized is None and got[5].allowed is False and got[5].duplicate_of is None
    assert not got[6].allowed
    assert not got[7].allowed
    assert got[8].duplicate_of is None
    assert got[9].normalized == "http://host:8080#Frag" and got[9].allowed


def test_retry_rounds_until_success(spark, sf001, scratch):
    marks = f"{scratch}/marks"
    os.makedirs(marks, exist_ok=True)

    def flaky(url, timeout):
        # Made-up server that fails each URL's first request.
        import hashlib

        key = os.path.join(marks, hashlib.sha1(url.encode()).hexdigest())
        if not os.path.exists(key):
            open(key, "w").close()
            raise ConnectionError("made-up reset")
        return 200, "application/json", "[]"

    got = E.retry_failed_fetches(spark, sf001, transport=flaky).collect()
    assert got, "some endpoints have a failed latest attempt"
    for r in got:
        if r.error == "url not allowed":
            assert r.rounds == 1 and not r.ok
        else:
            assert r.ok and r.rounds == 2


def test_fetch_raise_policy(spark):
    def transport(url, timeout):
        # Made-up server answering 500 to everything.
        return 500, "text/html", "<html></html>"

    df = spark.createDataFrame([(1, "https://api.example.invalid/x")], "url_index long, url string")
    with pytest.raises(Exception):
        fetch_urls(df, transport=transport, on_error="raise").collect()
    assert fetch_urls(df, transport=transport).first().status == 500


def _body_server(spark, tables_dir):
    """A made-up transport answering each endpoint URL with a stored 2xx
    body of the fetch log (or 404 when none is stored)."""
    from atlaspark.functions.urls import normalize_url
    from atlaspark.sources.tables import read_table

    ep = read_table(spark, tables_dir, "endpoints").select("url_index", normalize_url(F.col("url")).alias("u"))
    resp = read_table(spark, tables_dir, "responses").where("http_status between 200 and 299 and body is not null")
    pairs = ep.join(resp.select("url_index", "body"), "url_index").groupBy("u").agg(F.max("body").alias("body"))
    served = {r.u: r.body for r in pairs.collect()}

    def transport(url, timeout):
        if url in served:
            return 200, "application/json", served[url]
        return 404, "application/json", '{"status":404}'

    return transport, served


def test_fetch_endpoints_one_row_per_endpoint(spark, sf001):
    transport, _ = _body_server(spark, sf001)
    got = E.fetch_endpoints(spark, sf001, transport=transport).collect()
    checked = {r.url_index: r for r in E.check_endpoint_urls(spark, sf001).collect()}
    assert sorted(r.url_index for r in got) == sorted(checked)
    for r in got:
        if not checked[r.url_index].allowed:
            assert r.error == "url not allowed" and r.status is None


def test_fetch_count_records_counts_typed_records(spark, sf001):
    from tests.reference import convert, usable_body
    from atlaspark.schema import COUNTRY_SCHEMA

    transport, served = _body_server(spark, sf001)
    got = E.fetch_count_records(spark, sf001, transport=transport).first()
    checked = E.check_endpoint_urls(spark, sf001).collect()
    n_records = n_corrupt = n_fetched = 0
    for r in checked:
        if not r.allowed:
            continue
        body = served.get(r.normalized)
        if body is None:
            continue
        n_fetched += 1
        for e in usable_body(200, body) or []:
            if isinstance(e, dict):
                n_records += 1
                n_corrupt += convert(e, COUNTRY_SCHEMA)[1]
    assert got.n_urls == len(checked)
    assert (got.n_fetched, got.n_records, got.n_corrupt) == (n_fetched, n_records, n_corrupt)


def test_each_url_of_a_long_list_gets_a_partition_of_its_own(spark):
    """Made-up URLs with gaps between their numbers."""
    urls = spark.range(0, 900, 3).select(
        F.col("id").alias("url_index"), F.format_string("http://a.test/%d", "id").alias("url"),
        F.format_string("http://a.test/%d", "id").alias("normalized"), F.lit(True).alias("allowed"),
    )
    fetched = E.fetch_checked(spark, urls, transport=lambda url, timeout: (200, None, "[]"), one_per_task=True)
    tasks = fetched.select("url_index", F.spark_partition_id().alias("task")).collect()
    assert [tuple(row) for row in tasks] == [(3 * k, k) for k in range(300)]
    assert E.fetch_checked(spark, urls.limit(0), one_per_task=True).collect() == []


def test_read_api_endpoints_agrees_with_the_data_source(spark, sf001, scratch):
    transport, _ = _body_server(spark, sf001)
    distributed = E.read_api_endpoints(spark, sf001, transport=transport)
    first = {}
    for r in E.check_endpoint_urls(spark, sf001).where("allowed").collect():
        first[r.normalized] = min(r.url_index, first.get(r.normalized, r.url_index))
    assert {r.url_index for r in distributed.collect()} <= set(first.values())
    def key(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    got = sorted(((r.cca3, r.population, r.corrupt) for r in distributed.collect()), key=key)
    assert got, "stored bodies hold records"
    # The data-source path, fed the same bodies through local files.
    folder = f"{scratch}/served"
    os.makedirs(folder)
    served = {}
    _, bodies = _body_server(spark, sf001)
    for i, (u, body) in enumerate(sorted(bodies.items())):
        path = os.path.join(folder, f"{i}.json")
        with open(path, "w") as fh:
            fh.write(body)
        served[u] = f"file://{path}"
    register(spark)
    raw = spark.read.format("country_api").option("urls", json.dumps(sorted(served.values()))) \
        .option("schemes", "file").load()
    via_source = E.records_of_fetches(raw.withColumn("content_type", F.lit(None).cast("string")))
    assert sorted(((r.cca3, r.population, r.corrupt) for r in via_source.collect()), key=key) == got


def test_read_json_api_types_records(spark, scratch):
    from atlaspark.sources.api_source import read_json_api

    urls = _write_payloads(f"{scratch}/p")
    chosen = [urls["a.json"], urls["c.json"], urls["b.json"], f"file://{scratch}/p/none.json"]
    recs = read_json_api(spark, chosen, schemes=("file",))
    got = sorted((r.url_index, r.position, r.cca3, r.population) for r in recs.collect())
    assert got == [(0, 0, "AAA", 1), (0, 1, "BBB", 2)]


def test_fetch_endpoints_fetches_each_url_once_in_order(spark, sf001, scratch):
    log = f"{scratch}/calls"
    os.makedirs(log, exist_ok=True)

    def counting(url, timeout):
        # Made-up server that records every request it receives.
        import uuid

        open(os.path.join(log, uuid.uuid4().hex), "w").write(url)
        return 200, "application/json", "[]"

    rows = E.fetch_endpoints(spark, sf001, transport=counting).collect()
    ids = [r.url_index for r in rows]
    assert ids == sorted(ids)
    allowed = sum(1 for r in E.check_endpoint_urls(spark, sf001).collect() if r.allowed)
    assert len(os.listdir(log)) == allowed


def test_retries_refetch_damaged_bodies(spark, sf001):
    # Made-up server that always ends in the middle of an array.
    got = E.retry_failed_fetches(spark, sf001, max_rounds=2, transport=lambda url, timeout: (200, None, '[{"cca3":'))
    fetched = got.where("error <> 'url not allowed'").collect()
    assert fetched and all((r.ok, r.rounds) == (False, 2) for r in fetched)
