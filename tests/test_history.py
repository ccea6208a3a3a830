"""Versions, daily totals, names and ranks of the snapshot history, against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from atlaspark.functions.text import normalise_text
from atlaspark.operators.ranking import dense_ranks
from atlaspark.operators.slices import as_of, linked_changes
from atlaspark.plans import history
from atlaspark.schema import COUNTRIES_TABLE_SCHEMA, COUNTRY_FIELDS
from atlaspark.sources import tables
from tests.content import plain
from tests.oracle import assert_same, duckdb_rows, reference_sql


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_versions_are_the_runs_of_equal_records(spark, tables_dir):
    latest = {}
    for row in tables.countries(spark, tables_dir).collect():
        key = (row.cca3, row.snapshot_at)
        if row.cca3 is not None and (key not in latest or latest[key].record_id < row.record_id):
            latest[key] = row
    want, current = {}, None
    for (code, at), row in sorted(latest.items()):
        content = tuple(plain(row[name]) for name in COUNTRY_FIELDS)
        if current and current[0] == code:
            if current[1] == content:
                continue
            want[current[2]] = (*want[current[2]][:2], at, False, want[current[2]][4])
        want[row.record_id] = (code, at, None, True, content)
        current = (code, content, row.record_id)
    got = history.country_version_history(spark, tables_dir)
    assert got.columns == ["record_id", "valid_from", "valid_to", "is_current", *COUNTRY_FIELDS]
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        assert (r.cca3, r.valid_from, r.valid_to, r.is_current, tuple(plain(r[name]) for name in COUNTRY_FIELDS)) == want[r.record_id]


def test_changes_are_linked_across_slices(spark):
    """Made-up timelines: one long one that many tasks share, one without a change."""
    rows = [("long", k, b"%d" % (k // 7 % 3)) for k in range(2000)] + [("same", k, b"x") for k in range(500)] + [("one", 5, b"y")]
    df = spark.createDataFrame(rows, "key string, at int, value binary").repartition(5)
    got = sorted((r.key, r.at, r.next) for r in linked_changes(df, "key", "at", "value").collect())
    starts = list(range(0, 2000, 7))
    assert got == [("long", a, b) for a, b in zip(starts, [*starts[1:], None])] + [("one", 5, None), ("same", 0, None)]


def test_as_of_finds_the_state_in_force(spark):
    """Made-up states and questions, with ties and questions before the first state."""
    states = [("a", k // 2 * 10, k) for k in range(400)] + [("b", 50, 1000)]
    asked = [("a", t) for t in range(-5, 2100, 3)] + [("b", 49), ("b", 50), ("b", 50), ("c", 1)]
    history_df = spark.createDataFrame(states, "key string, since int, id int")
    df = spark.createDataFrame(asked, "key string, at int")
    got = sorted(((r.key, r.at), r.state.id if r.state else -1) for r in as_of(df, history_df, "key", "at", "since", ["id"], "state").collect())
    found = lambda key, at: max(((since, k) for other, since, k in states if other == key and since <= at), default=(0, -1))[1]
    assert got == sorted((question, found(*question)) for question in asked)


def test_daily_totals_match_reference_sql(spark, tables_dir):
    cols, rows = duckdb_rows(reference_sql("continent_population_daily"), tables_dir)
    assert_same(history.continent_population_daily(spark, tables_dir), cols, rows)


def test_later_snapshots_leave_earlier_days_alone(spark, tables_dir):
    countries = tables.countries(spark, tables_dir)
    middle = dt.datetime(2026, 6, 1)
    whole = history.continent_population_daily_of(countries).where(F.col("day") < middle.date())
    part = history.continent_population_daily_of(countries.where(F.col("snapshot_at") < F.lit(middle).cast("timestamp_ntz")))
    last = part.agg(F.max("day")).first()[0]
    assert set(map(tuple, whole.where(F.col("day") <= last).collect())) == set(map(tuple, part.collect()))


def test_lookup_holds_every_spelling(spark, tables_dir):
    want = {}
    for r in tables.countries(spark, tables_dir).where("cca3 IS NOT NULL").collect():
        named = [r.name, *((r.name and r.name.nativeName) or {}).values(), *(r.translations or {}).values()]
        names = [n for both in named if both for n in (both.common, both.official)] + (r.altSpellings or [])
        for name in filter(None, (normalise_text(n) for n in names)):
            want.setdefault(name, set()).add(r.cca3)
    got = {r.name: r.codes for r in history.country_name_lookup(spark, tables_dir).collect()}
    assert got == {name: sorted(codes) for name, codes in want.items()}


def test_ranks_match_reference_sql(spark, tables_dir):
    cols, rows = duckdb_rows(reference_sql("rank_snapshots"), tables_dir)
    assert_same(history.rank_snapshots(spark, tables_dir), cols, rows)


@pytest.mark.parametrize("kind", ["string", "decimal(20,3)", "bigint", "double", "date", "binary"])
def test_dense_ranks_of_any_type(spark, kind):
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.pmod(F.hash("id"), F.lit(700))).alias("n"))
    value = F.date_add(F.lit("2026-01-01").cast("date"), F.col("n")) if kind == "date" else F.col("n").cast("string").cast(kind)
    df = df.select("id", value.alias("v")).persist()
    df.createOrReplaceTempView("ranked_values")
    want = spark.sql("SELECT id, v, dense_rank() OVER (ORDER BY v DESC NULLS LAST) AS r FROM ranked_values")
    assert sorted(map(tuple, dense_ranks(df, [("v", "r", True)]).select("id", "r").collect())) == sorted((r.id, r.r) for r in want.collect())


def test_no_snapshots(spark):
    none = spark.createDataFrame([], COUNTRIES_TABLE_SCHEMA)
    for job in (history.version_history_of, history.continent_population_daily_of, history.name_lookup_of, history.rank_snapshots_of):
        assert job(none).collect() == []
