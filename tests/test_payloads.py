"""Typing raw responses and JSON lines, against plain-Python references."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from atlaspark.plans import responses as R
from atlaspark.plans import snapshots as S
from atlaspark.schema import COUNTRY_SCHEMA
from atlaspark.sources import payloads
from atlaspark.sources.tables import read_table
from tests.reference import convert, strict_loads, usable_body


def _expected_records(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["response_id"], r)
    out = {}
    for rid, r in seen.items():
        arr = usable_body(r["http_status"], r["body"])
        if arr is None:
            continue
        for pos, elem in enumerate(arr):
            if not isinstance(elem, dict):
                continue
            typed, bad = convert(elem, COUNTRY_SCHEMA)
            out[(rid, pos)] = (typed, bad)
    return out


def _check_records(actual_rows, expected):
    got = {(r["response_id"], r["position"]): r for r in actual_rows}
    assert set(got) == set(expected)
    for k, (typed, bad) in expected.items():
        r = got[k]
        assert r["corrupt"] == bad, (k, typed)
        assert r["population"] == typed["population"]
        assert r["cca3"] == typed["cca3"]
        assert r["tld"] == typed["tld"]
        assert (r["name"].asDict(recursive=True) if r["name"] else None) == typed["name"]
        assert r["area"] == typed["area"]
        cur = {k2: v.asDict() for k2, v in r["currencies"].items()} if r["currencies"] else r["currencies"]
        assert cur == typed["currencies"]


def test_ingest_matches_python_typing(spark, odd):
    raw = read_table(spark, odd, "responses")
    expected = _expected_records([r.asDict() for r in raw.collect()])
    _check_records(payloads.ingest(raw).collect(), expected)


def test_ingest_job_writes_records_and_quarantine(spark, sf001):
    rec = R.ingest_responses(spark, sf001)
    assert rec.columns[:4] == ["response_id", "url_index", "fetched_at", "position"]
    assert rec.columns[-1] == "corrupt" and len(rec.columns) == 4 + 27 + 1
    raw = read_table(spark, sf001, "responses")
    _check_records(rec.collect(), _expected_records([r.asDict() for r in raw.collect()]))


def test_typing_rules_on_made_up_records(spark):
    # Made-up records exercising the typing rules.
    recs = [
        '{"cca3":"AAA","population":"many","area":3}',
        '{"cca3":"BBB","population":2147483648}',
        '{"cca3":"CCC","population":1200.0}',
        '{"cca3":"DDD","population":12,"currencies":{"X":{"name":"x","Symbol":"$"}}}',
        '{"cca3":"EEE","population":null,"gini":{"2019":1}}',
    ]
    df = spark.createDataFrame(list(enumerate(recs)), "id int, text string")
    out = {r.id: r for r in payloads.apply_schema(df, "text").collect()}
    assert out[0].population is None and out[0].corrupt and out[0].area == 3.0 and out[0].cca3 == "AAA"
    assert out[1].population is None and out[1].corrupt
    assert out[2].population is None and out[2].corrupt
    assert out[3].population == 12 and not out[3].corrupt
    assert out[3].currencies["X"].symbol is None and out[3].currencies["X"].name == "x"
    assert out[4].population is None and not out[4].corrupt


def test_split_payloads_round_trip(spark, odd):
    split = R.split_payloads(spark, odd).collect()
    raw = [r.asDict() for r in read_table(spark, odd, "responses").collect()]
    want = {}
    for r in raw:
        arr = usable_body(r["http_status"], r["body"])
        if arr is not None:
            for pos, e in enumerate(arr):
                want[(r["response_id"], pos)] = e
    got = {(r.response_id, r.position): strict_loads(r.record) for r in split}
    assert got == want


def test_split_payloads_element_kinds(spark):
    # Made-up bodies with every kind of element and some broken bodies.
    bodies = [
        (1, 200, '[1, "a", null, {"x":1,"b":[2]}, [1,2], "12", true, "{\\"q\\":1}"]'),
        (2, 200, ' [ ] '),
        (3, 200, '{"status":404}'),
        (4, 200, '[{"a":1},{"b"'),
        (5, 200, '[1,2] trailing'),
        (6, 503, '[1]'),
        (7, 200, None),
    ]
    df = spark.createDataFrame(bodies, "response_id long, http_status int, body string")
    got = {(r.response_id, r.position): r.record for r in payloads.split_payloads(df).collect()}
    assert {k[0] for k in got} == {1}
    elems = [strict_loads(got[(1, i)]) for i in range(8)]
    assert elems == [1, "a", None, {"x": 1, "b": [2]}, [1, 2], "12", True, '{"q":1}']
    assert got[(1, 2)] == "null"
    assert list(json.loads(got[(1, 3)]).keys()) == ["x", "b"]


def test_quarantine_reasons_made_up(spark):
    # Made-up responses, one per failure reason.
    rows = [
        (1, None, None), (2, 404, '{"status":404}'), (3, 200, "<html>"), (4, 200, '{"a":1}'),
        (5, 200, "[1,"), (6, 200, "[]"), (7, 200, None), (8, 200, " [1] "), (8, 200, " [1] "),
    ]
    df = spark.createDataFrame(rows, "response_id long, http_status int, body string").withColumn(
        "url_index", F.lit(1).cast("long")
    )
    got = {r.response_id: r.reason for r in payloads.quarantine(df).collect()}
    assert got == {1: "no_response", 2: "http_status", 3: "not_json", 4: "not_array", 5: "not_json",
                   7: "not_json"}


def test_parse_snapshot_lines_matches_python(spark, odd):
    lines = read_table(spark, odd, "snapshot_lines")
    got = {(r.file_name, r.line_no): r for r in S.parse_snapshot_lines(spark, odd).collect()}
    want = {}
    for r in lines.collect():
        if r.line.strip() == "":
            continue
        try:
            v = strict_loads(r.line)
        except ValueError:
            v = None
        if isinstance(v, dict):
            typed, bad = convert(v, COUNTRY_SCHEMA)
        else:
            typed, bad = {f.name: None for f in COUNTRY_SCHEMA.fields}, True
        want[(r.file_name, r.line_no)] = (typed, bad)
    assert set(got) == set(want)
    for k, (typed, bad) in want.items():
        assert got[k].corrupt == bad, k
        assert got[k].population == typed["population"]
        assert got[k].cca3 == typed["cca3"]
        assert got[k].continents == typed["continents"]


def test_failfast_typing_raises(spark):
    import pytest

    # A made-up record whose population does not fit an int.
    df = spark.createDataFrame([(1, '{"cca3":"AAA","population":"many"}')], "id int, text string")
    with pytest.raises(Exception):
        payloads.apply_schema(df, "text", mode="FAILFAST").collect()
    ok = spark.createDataFrame([(1, '{"cca3":"AAA","population":5}')], "id int, text string")
    assert payloads.apply_schema(ok, "text", mode="FAILFAST").first().population == 5


def test_flatten_responses_row_counts(spark, odd):
    raw = read_table(spark, odd, "responses")
    expected = _expected_records([r.asDict() for r in raw.collect()])
    want = {}
    for key, (typed, _) in expected.items():
        n = 1
        for arr in (typed["tld"], (typed["idd"] or {}).get("suffixes"), typed["capital"], typed["capital"],
                    typed["timezones"], typed["continents"]):
            n *= len(arr or [])
        if n:
            want[key] = n
    flat = R.flatten_responses(spark, odd)
    assert flat.columns[:2] == ["response_id", "position"] and len(flat.columns) == 37
    got = {(r.response_id, r.position): r["count"] for r in flat.groupBy("response_id", "position").count().collect()}
    assert got == want


def test_endpoint_latency_quantiles_rank_error(spark, sf001):
    import math

    raw = read_table(spark, sf001, "responses").select("response_id", "url_index", "elapsed_ms").collect()
    seen = {r.response_id: r for r in raw}
    by = {}
    for r in seen.values():
        by.setdefault(r.url_index, []).append(r.elapsed_ms)
    for r in R.endpoint_latency_quantiles(spark, sf001).collect():
        vals = sorted(by[r.url_index])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vals))
            tol = max(1, 0.01 * len(vals))
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(vals) if x == v)


def test_record_field_coverage_matches_python(spark, odd):
    from atlaspark.schema import COUNTRY_FIELDS

    raw = read_table(spark, odd, "responses")
    expected = _expected_records([r.asDict() for r in raw.collect()])
    n = len(expected)
    want = {f: sum(1 for typed, _ in expected.values() if typed[f] is not None) for f in COUNTRY_FIELDS}
    got = {r.field: r for r in R.record_field_coverage(spark, odd).collect()}
    assert set(got) == set(COUNTRY_FIELDS)
    for f in COUNTRY_FIELDS:
        assert got[f].n_records == n and got[f].n_present == want[f], f
        assert abs(got[f].present_share - want[f] / n) < 1e-12


def test_text_behind_an_array_is_not_one_value(spark):
    """Bodies damaged on purpose for this test."""
    from pyspark.sql import functions as F

    from atlaspark.functions.payload import one_value, strict_one_value

    bodies = {'[{"cca3":"BBB"}]': True, '[{"cca3":"BBB"}],0]': False, '[1]]': False, '[1][2]': False, '[1],[2]': False, "{}": True}
    rows = spark.createDataFrame([(body,) for body in bodies], "body string")
    got = rows.select("body", one_value(F.col("body")).alias("one"), strict_one_value(F.col("body")).alias("strict")).collect()
    assert {r.body: r.one for r in got} == {r.body: r.strict for r in got} == bodies


def test_strings_that_quote_objects_are_no_records(spark):
    """Made-up bodies: the text of a string element looks like a record."""
    bodies = [
        (1, 200, '["{\\"cca3\\":\\"AAA\\"}", {"cca3":"BBB"}]'),
        (2, 200, '["\\u007b\\"cca3\\":\\"AAA\\"}", {"cca3":"CCC"}]'),
        (3, 200, '[{"cca3":"DDD","status":"{"}]'),
    ]
    df = spark.createDataFrame(bodies, "response_id long, http_status int, body string")
    got = payloads.split_payloads(df, objects_only=True).collect()
    assert sorted((r.response_id, r.position, json.loads(r.record)["cca3"]) for r in got) == [
        (1, 1, "BBB"), (2, 1, "CCC"), (3, 0, "DDD"),
    ]


def test_floats_beyond_range_are_null_and_flagged(spark):
    """Made-up records with numbers that a float can't hold."""
    recs = ['{"area":1e39}', '{"latlng":[1.5,-1e39]}', '{"capitalInfo":{"latlng":[1e39,2]}}', '{"area":1e38}', "{}"]
    df = spark.createDataFrame(list(enumerate(recs)), "id int, text string")
    out = {r.id: r for r in payloads.apply_schema(df, "text").collect()}
    assert [out[i].corrupt for i in range(5)] == [True, True, True, False, False]
    assert out[0].area is None and out[1].latlng == [1.5, None] and out[2].capitalInfo == {"latlng": [None, 2.0]}
    assert out[3].area > 9e37


def test_strings_stay_strings_whatever_else_a_body_holds(spark):
    """Bodies made up for the test: objects that repeat a key beside strings that read like other values."""
    elements = [
        '{"cca3":"BBB","cca3":"CCC"}', '"{\\"cca3\\":\\"AAA\\"}"', '"\\u007b\\"cca3\\":\\"AAA\\"}"', '"12"', "12", "-1.5", '"-1.5"', '"true"', "true",
        "null", '"null"', '"[1]"', "[1]", '""', '" {"', '"text"', '"\ue000{"', '"\ue000"', '{"flag":"{x","status":"\ue000{","cca2":"12","ccn3":"a\\"{b"}',
    ]
    df = spark.createDataFrame([(1, 200, "[" + ", ".join(elements) + "]")], "response_id long, http_status int, body string")
    split = payloads.split_payloads(df).orderBy("position").collect()
    assert [json.loads(r["record"]) for r in split] == [json.loads(e) for e in elements]
    records = payloads.split_payloads(df, objects_only=True).orderBy("position").collect()
    assert [(r["position"], json.loads(r["record"])) for r in records] == [(0, json.loads(elements[0])), (18, json.loads(elements[18]))]
