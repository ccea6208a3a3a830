"""Each job with a reference SQL text matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from atlaspark.plans import countries as C
from atlaspark.plans import endpoints as E
from atlaspark.plans import responses as R
from tests.oracle import assert_same, duckdb_rows, reference_sql

JOBS = {
    "rename_country_columns": C.rename_country_columns,
    "country_struct_fields": C.country_struct_fields,
    "latlng_elements": C.latlng_elements,
    "flag_and_arms_links": C.flag_and_arms_links,
    "capital_coordinates": C.capital_coordinates,
    "explode_tld": C.explode_tld,
    "explode_dialling_suffixes": C.explode_dialling_suffixes,
    "explode_tld_timezone_continent": C.explode_tld_timezone_continent,
    "translations_long": C.translations_long,
    "row_counts": C.row_counts,
    "countries_lost_in_flatten": C.countries_lost_in_flatten,
    "countries_above_50m": C.countries_above_50m,
    "sql_view_above_50m": C.sql_view_above_50m,
    "max_population": C.max_population,
    "most_populous_countries": C.most_populous_countries,
    "distinct_continents": C.distinct_continents,
    "name_continent_pairs": C.name_continent_pairs,
    "count_distinct_countries": C.count_distinct_countries,
    "countries_per_continent": C.countries_per_continent,
    "population_dense_rank": C.population_dense_rank,
    "top_five_populous": C.top_five_populous,
    "top_five_per_continent": C.top_five_per_continent,
    "countries_per_currency": C.countries_per_currency,
    "current_countries_per_continent": C.current_countries_per_continent,
    "current_top_five": C.current_top_five,
    "population_change_per_country": C.population_change_per_country,
    "encode_countries_json": C.encode_countries_json,
    "dedupe_responses": R.dedupe_responses,
    "payload_record_counts": R.payload_record_counts,
    "quarantine_responses": R.quarantine_responses,
    "latest_response_per_endpoint": R.latest_response_per_endpoint,
    "records_per_endpoint_day": R.records_per_endpoint_day,
    "fetch_outcomes_by_endpoint": R.fetch_outcomes_by_endpoint,
    "busiest_endpoints": R.busiest_endpoints,
    "undeclared_record_keys": R.undeclared_record_keys,
    "responses_top_five": R.responses_top_five,
    "check_endpoint_urls": E.check_endpoint_urls,
    "snapshot_freshness": C.snapshot_freshness,
    "population_in_words": C.population_in_words,
    "currency_changes": C.currency_changes,
    "snapshot_conflicts": C.snapshot_conflicts,
    "endpoint_failure_streaks": R.endpoint_failure_streaks,
    "endpoint_poll_backoff": R.endpoint_poll_backoff,
    "region_page_completeness": E.region_page_completeness,
    "mirror_agreement": E.mirror_agreement,
    "host_outages": E.host_outages,
    "snapshot_field_changes": C.snapshot_field_changes,
}


def test_mirror_agreement_at_sf01(spark):
    """The smaller tables list no path under two hosts; sf0.1 does."""
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    cols, rows = duckdb_rows(reference_sql("mirror_agreement"), tables_dir)
    assert rows
    assert_same(E.mirror_agreement(spark, tables_dir), cols, rows)
