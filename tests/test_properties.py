"""Properties over generated records (Hypothesis)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atlaspark.operators import analytics as A
from atlaspark.operators.countries import (
    flat_names,
    flat_names_by_continent,
    flat_row_count,
    flatten_countries,
)
from atlaspark.schema import COUNTRIES_TABLE_SCHEMA, COUNTRY_SCHEMA
from atlaspark.sources.payloads import apply_schema

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(st.none(), st.sampled_from(["Avel", " Avel ", "AVEL", "Bor", "Cénd", "Cénd", ""]))
arr = st.one_of(st.none(), st.lists(text, max_size=3))


@st.composite
def record(draw):
    # Made-up records with null and empty arrays and null elements.
    r = {
        "name": draw(st.one_of(st.none(), st.fixed_dictionaries({"common": text}))),
        "tld": draw(arr),
        "idd": draw(st.one_of(st.none(), st.fixed_dictionaries({"suffixes": arr}))),
        "capital": draw(arr),
        "timezones": draw(arr),
        "continents": draw(st.one_of(st.none(), st.lists(st.sampled_from(["Asia", "Europe", None]), max_size=2))),
        "population": draw(st.one_of(st.none(), st.integers(-5, 5), st.integers(-(2**31), 2**31 - 1))),
        "latlng": draw(st.one_of(st.none(), st.lists(st.floats(-90, 90, width=32), max_size=3))),
        "flags": draw(st.one_of(st.none(), st.dictionaries(st.sampled_from(["png", "svg", "alt"]), text))),
    }
    return r


def to_table(spark, records):
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    typed = apply_schema(spark.createDataFrame(rows, "record_id long, text string"), "text")
    return typed.withColumn("snapshot_at", F.lit(None).cast("timestamp_ntz")).select(
        *COUNTRIES_TABLE_SCHEMA.fieldNames()
    )


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(st.lists(record(), max_size=25))
def test_flat_rows_follow_the_product_formula(spark, records):
    df = to_table(spark, records)
    expected = 0
    for r in records:
        n = 1
        for a in (r["tld"], (r["idd"] or {}).get("suffixes"), r["capital"], r["capital"],
                  r["timezones"], r["continents"]):
            n *= len(a or [])
        expected += n
    assert flatten_countries(df).count() == expected
    assert (df.agg(F.sum(flat_row_count())).first()[0] or 0) == expected


@SETTINGS
@given(st.lists(record(), max_size=25))
def test_shortcut_equals_full_flatten(spark, records):
    df = to_table(spark, records)
    flat = flatten_countries(df)
    assert _bag(flat_names(df).select("common_name").distinct()) == _bag(
        flat.select("common_name").distinct()
    )
    assert _bag(flat_names_by_continent(df).select("common_name", "continents", "population").distinct()) == _bag(
        flat.select("common_name", "continents", "population").distinct()
    )


@SETTINGS
@given(st.lists(record(), max_size=25), st.integers(1, 9))
def test_results_do_not_depend_on_partitioning(spark, records, parts):
    df = to_table(spark, records)
    again = df.repartition(parts)
    for f in (
        lambda d: A.top_ranks(flat_names(d), ["common_name"], "population", k=3),
        lambda d: A.count_distinct_by(flat_names_by_continent(d), ["common_name"], ["continents"]),
        lambda d: A.dense_rank_desc(d.select("record_id", "population"), "population"),
    ):
        assert _bag(f(df)) == _bag(f(again))


@SETTINGS
@given(st.lists(record(), max_size=25))
def test_json_encoding_round_trips(spark, records):
    df = to_table(spark, records)
    fields = [(f.name, f.name) for f in COUNTRY_SCHEMA.fields]
    enc = A.json_encode(df, fields, out="json", keep=["record_id"])
    back = apply_schema(enc, "json").drop("corrupt")
    assert _bag(back) == _bag(df.select("record_id", *COUNTRY_SCHEMA.fieldNames()))
