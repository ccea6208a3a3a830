"""Physical plan shapes: pruning, no Python in hot paths, bounded ranking."""

from __future__ import annotations

from atlaspark.plans import countries as C
from atlaspark.plans import responses as R


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_flatten_has_no_python_and_no_shuffle(spark, sf001):
    p = plan(C.flatten_countries_job(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES)
    assert "Exchange" not in p
    assert "Generate" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(C.countries_above_50m(spark, sf001))
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line]
    assert read_schema, p
    assert all("translations" not in line and "demonyms" not in line for line in read_schema)
    assert "population" in read_schema[0]


def test_filter_pushed_to_scan(spark, sf001):
    p = plan(C.countries_above_50m(spark, sf001))
    assert "PushedFilters: [IsNotNull(population), GreaterThan(population,50000000)]" in p


def test_top_k_keeps_only_k_values(spark, sf001):
    p = plan(C.top_five_populous(spark, sf001))
    assert "TakeOrderedAndProject" in p and "BroadcastHashJoin" in p


def test_per_group_rank_is_limited_before_shuffle(spark, sf001):
    p = plan(C.top_five_per_continent(spark, sf001))
    assert "WindowGroupLimit" in p


def test_current_state_uses_aggregate_not_window(spark, sf001):
    p = plan(C.current_countries_of(C._countries(spark, sf001)))
    assert "Window" not in p
    assert "Aggregate" in p


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _exchange_inputs(text: str) -> list[str]:
    """The detail blocks of every Exchange node of a formatted plan."""
    blocks = [b.strip() for b in text.split("\n\n") if b.strip()]
    return [b for b in blocks if ") Exchange" in b.splitlines()[0]]


def test_aggregates_of_fetch_log_do_not_shuffle_bodies(spark, sf001):
    for job in (R.records_per_endpoint_day, R.payload_record_counts, R.fetch_outcomes_by_endpoint,
                R.endpoint_latency_quantiles):
        text = formatted(job(spark, sf001))
        exchanges = _exchange_inputs(text)
        assert exchanges, text
        assert all("body" not in block for block in exchanges), job.__name__


def test_bodies_and_records_are_parsed_once(spark, sf001):
    from atlaspark.sources import payloads, tables

    raw = tables.responses(spark, sf001)
    for df, want in ((payloads.ingest(raw), 2), (payloads.quarantine(raw), 2),
                     (R.latest_response_per_endpoint_of(raw), 1)):
        p = df._jdf.queryExecution().executedPlan().toString()
        assert p.count("from_json(") == want, p
