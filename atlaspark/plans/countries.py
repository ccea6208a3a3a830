"""Jobs over the country snapshot history (table ``countries``).

Each job has a DataFrame-level function (``..._of``) that does the work and a
``(spark, tables_dir)`` entry point that reads the table and calls it.
Questions about distinct names, continents and populations of the flat table
are answered from :func:`eligible_records` without paying for the flat
table's row multiplication; only the arrays a question reads are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.functions.text import normalise_name
from atlaspark.functions.time import micros_between
from atlaspark.functions.words import number_to_words
from atlaspark.operators import analytics as A
from atlaspark.operators.columns import sorted_maps
from atlaspark.operators.countries import (
    eligible_records,
    first_missing_array,
    flat_names,
    flat_names_by_continent,
    flat_row_count,
    flatten_countries,
)
from atlaspark.operators.current import latest_per_key, upsert_latest
from atlaspark.operators.flatten import (
    array_element,
    explode_product,
    flatten_any,
    map_lookup,
    nested_path,
    struct_field,
)
from atlaspark.schema import COUNTRIES_TABLE_SCHEMA, COUNTRY_FIELDS, COUNTRY_SCHEMA
from atlaspark.session import new_work_dir
from atlaspark.sources import tables
from atlaspark.sources.snapshots import (
    read_json_snapshot,
    read_partitioned,
    write_json_snapshot,
    write_partitioned,
)

FIFTY_MILLION = 50_000_000
TOP_K = 5


def _countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.countries(spark, tables_dir)


# ---------------------------------------------------------------- flat table


def flatten_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 35-column flat table (plus ``record_id``), inner expansion."""
    return flatten_countries(_countries(spark, tables_dir), compat=True)


def flatten_countries_outer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat table that keeps every record: empty arrays give one NULL row,
    capital is expanded once."""
    return flatten_countries(_countries(spark, tables_dir), compat=False)


def flat_table_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], COUNTRIES_TABLE_SCHEMA)
    return flatten_countries(empty).schema


def write_flat_table_of(spark: SparkSession, countries: DataFrame, path: str) -> DataFrame:
    """Write the flat table to ``path``, one folder per continent, and read
    the written rows back."""
    flat = flatten_countries(countries)
    write_partitioned(flat, path, by="continents", folder_col="continent")
    return read_partitioned(spark, path, flat.schema, by="continents", folder_col="continent")


def write_flat_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "flat_table")
    return write_flat_table_of(spark, _countries(spark, tables_dir), path)


def write_json_snapshot_of(spark: SparkSession, countries: DataFrame, path: str) -> DataFrame:
    """Save every row as one JSON object in a new folder, read it back typed."""
    write_json_snapshot(countries, path)
    return read_json_snapshot(spark, path, COUNTRIES_TABLE_SCHEMA)


def write_json_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "json_snapshot")
    return write_json_snapshot_of(spark, _countries(spark, tables_dir), path)


def flatten_any_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaf of the country record as its own column (generic flatten)."""
    return flatten_any(_countries(spark, tables_dir))


# ----------------------------------------------------------- projections


# Output name and source column of the renamed projection, in order.
RENAMED_COLUMNS = [
    ("record_id", "record_id"),
    ("snapshot_at", "snapshot_at"),
    ("code3", "cca3"),
    ("code2", "cca2"),
    ("numeric_code", "ccn3"),
    ("un_member", "unMember"),
    ("start_of_week", "startOfWeek"),
    ("population", "population"),
]


def rename_country_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level columns picked, ordered and renamed; values unchanged."""
    return A.select_rename(_countries(spark, tables_dir), RENAMED_COLUMNS)


def country_struct_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Struct members lifted to columns; a NULL struct gives NULL members."""
    df = _countries(spark, tables_dir)
    return df.select(
        "record_id",
        struct_field(F.col("name"), "common").alias("common_name"),
        struct_field(F.col("name"), "official").alias("official_name"),
        struct_field(F.col("idd"), "root").alias("root_idd"),
        struct_field(F.col("car"), "side").alias("side_of_driving"),
        struct_field(F.col("maps"), "googlemaps").alias("googlemaps"),
    )


def latlng_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude by zero-based position; past the end is NULL."""
    df = _countries(spark, tables_dir)
    return df.select(
        "record_id",
        array_element(F.col("latlng"), 0).alias("latitude"),
        array_element(F.col("latlng"), 1).alias("longitude"),
    )


def flag_and_arms_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image links by case-sensitive map key; a missing key is NULL."""
    df = _countries(spark, tables_dir)
    return df.select(
        "record_id",
        map_lookup(F.col("flags"), "png").alias("flag_in_png"),
        map_lookup(F.col("flags"), "svg").alias("flag_in_svg"),
        map_lookup(F.col("coatOfArms"), "png").alias("coatOfArms_png"),
        map_lookup(F.col("coatOfArms"), "svg").alias("coatOfArms_svg"),
    )


def capital_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital coordinates: map key ``latlng``, then array position."""
    df = _countries(spark, tables_dir)
    return df.select(
        "record_id",
        nested_path(("capitalInfo", "latlng", 0)).alias("capital_lat"),
        nested_path(("capitalInfo", "latlng", 1)).alias("capital_long"),
    )


def explode_tld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per top-level domain; null or empty arrays give no rows."""
    df = _countries(spark, tables_dir).select("record_id", "cca3", "tld")
    return explode_product(df.withColumnRenamed("tld", "__tld"), {"tld": ("__tld",)}).select(
        "record_id", "cca3", "tld"
    )


def explode_dialling_suffixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dialling suffix inside the ``idd`` struct."""
    df = _countries(spark, tables_dir).select(
        "record_id", "cca3", F.col("idd.root").alias("root_idd"), F.col("idd.suffixes").alias("__s")
    )
    return explode_product(df, {"suffix": ("__s",)}).select("record_id", "cca3", "root_idd", "suffix")


def explode_tld_timezone_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cartesian product of three arrays per record (not a zip)."""
    df = _countries(spark, tables_dir).select(
        "record_id",
        F.col("tld").alias("__t"),
        F.col("timezones").alias("__z"),
        F.col("continents").alias("__c"),
    )
    out = explode_product(df, {"tld": ("__t",), "timezone": ("__z",), "continent": ("__c",)})
    return out.select("record_id", "tld", "timezone", "continent")


def translations_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and translation language."""
    df = _countries(spark, tables_dir).select("record_id", "translations")
    return df.select("record_id", F.explode("translations").alias("lang", "__t")).select(
        "record_id", "lang", F.col("__t.official").alias("official"), F.col("__t.common").alias("common")
    )


def encode_countries_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact JSON text of chosen fields; nulls written as ``null``."""
    fields = [("cca3", "cca3"), ("common_name", F.col("name.common")), ("tld", "tld"),
              ("population", "population")]
    return A.json_encode(_countries(spark, tables_dir), fields, out="json", keep=["record_id"])


def preview_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable two-row preview: the smallest record ids."""
    return A.preview(_countries(spark, tables_dir), 2, order_by=["record_id"])


def population_in_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's population spelled in English words."""
    df = _countries(spark, tables_dir)
    return df.select("record_id", "population", number_to_words(F.col("population")).alias("words"))


# ------------------------------------------------------------- row counts


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the nested table and of its flat form, in one pass.

    The flat count is the sum of each record's expansion product, which is
    exactly the number of rows the flat table has, without building it.
    """
    df = _countries(spark, tables_dir)
    return df.agg(
        F.count(F.lit(1)).alias("nested_rows"),
        F.coalesce(F.sum(flat_row_count()), F.lit(0)).cast("bigint").alias("flat_rows"),
    )


def countries_lost_in_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the flat table drops, with the first null or empty array."""
    df = _countries(spark, tables_dir)
    return (
        df.select("record_id", "cca3", first_missing_array().alias("missing"))
        .where(F.col("missing").isNotNull())
    )


# ------------------------------------------------- questions on the flat table


def countries_above_50m_of(countries: DataFrame) -> DataFrame:
    return A.filter_above(flat_names(countries), ["common_name"], "population", FIFTY_MILLION)


def countries_above_50m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names of flat rows with population above fifty million."""
    return countries_above_50m_of(_countries(spark, tables_dir))


# The fifty-million question as SQL text over a named view of the flat table.
ABOVE_50M_SQL = "SELECT DISTINCT common_name FROM {view} WHERE population > 50000000"


def sql_view_above_50m(spark: SparkSession, tables_dir: str, view: str = "rest_countries") -> DataFrame:
    """Register the flat rows under ``view`` (replacing any earlier view of
    that name) and ask the question in SQL."""
    return A.sql_over_view(flat_names(_countries(spark, tables_dir)), view, ABOVE_50M_SQL)


def max_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest population among flat rows (NULL if none)."""
    return A.max_value(flat_names(_countries(spark, tables_dir)), "population", "max_population")


def most_populous_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (name, population) tied at the maximum population."""
    return A.rows_at_max(flat_names(_countries(spark, tables_dir)), ["common_name"], "population")


def distinct_continents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct continents of the flat table (NULL once if present)."""
    return A.distinct_values(flat_names_by_continent(_countries(spark, tables_dir)), "continents")


def name_continent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (name, continent) pairs, undoing the row multiplication."""
    return A.distinct_rows(
        flat_names_by_continent(_countries(spark, tables_dir)), ["common_name", "continents"]
    )


def count_distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct names among flat rows, NULL counting as one."""
    return A.count_distinct(flat_names(_countries(spark, tables_dir)), ["common_name"], out="n")


def countries_per_continent_of(countries: DataFrame) -> DataFrame:
    return A.count_distinct_by(
        flat_names_by_continent(countries), ["common_name"], ["continents"], out="count"
    )


def countries_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names per continent, in a column named ``count``."""
    return countries_per_continent_of(_countries(spark, tables_dir))


def population_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of every record that has flat rows, by population."""
    df = eligible_records(_countries(spark, tables_dir)).select("record_id", "population")
    return A.dense_rank_desc(df, "population", out="rank").select("record_id", "population", "rank")


def top_five_of(countries: DataFrame) -> DataFrame:
    return A.top_ranks(flat_names(countries), ["common_name"], "population", k=TOP_K, out="rank")


def top_five_populous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names holding the five highest distinct populations, dense-ranked."""
    return top_five_of(_countries(spark, tables_dir))


def top_five_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent, names holding its five highest distinct populations."""
    return A.top_ranks_by(
        flat_names_by_continent(_countries(spark, tables_dir)),
        ["continents"],
        ["common_name"],
        "population",
        k=TOP_K,
        out="rank",
    )


def distinct_countries_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names ignoring case, padding and Unicode composition.

    Raw names are de-duplicated first (map-side), so the Python normaliser
    only sees distinct spellings.
    """
    names = (
        flat_names(_countries(spark, tables_dir))
        .select("common_name")
        .where(F.col("common_name").isNotNull())
        .distinct()
    )
    norm = names.select(normalise_name(F.col("common_name")).alias("k")).where(F.col("k") != "")
    return A.count_distinct(norm, ["k"], out="n")


def approx_distinct_countries(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names (relative std. error ``rsd``)."""
    df = flat_names(_countries(spark, tables_dir))
    return df.agg(F.approx_count_distinct("common_name", rsd).cast("double").alias("n_estimate"))


def approx_countries_per_continent(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per continent."""
    df = flat_names_by_continent(_countries(spark, tables_dir))
    return df.groupBy("continents").agg(
        F.approx_count_distinct("common_name", rsd).cast("double").alias("n_estimate")
    )


def approx_population_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of population per continent.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    continent costs one sketch per task; the rank error is at most
    ``n / accuracy``.
    """
    df = _countries(spark, tables_dir).where(F.col("population").isNotNull())
    rows = df.select(F.explode("continents").alias("continent"), "population").where(
        F.col("continent").isNotNull()
    )
    q = F.percentile_approx("population", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("continent").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "continent",
        "n",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def countries_per_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null cca3 per currency code (map key)."""
    df = _countries(spark, tables_dir).select("cca3", F.explode(F.map_keys("currencies")).alias("currency"))
    return df.groupBy("currency").agg(F.count_distinct("cca3").alias("n_countries"))


# ------------------------------------------------------- current state


def current_countries_of(countries: DataFrame) -> DataFrame:
    """Latest snapshot per non-null cca3 (ties: greatest record_id)."""
    return latest_per_key(countries, ["cca3"], ["snapshot_at", "record_id"])


def current_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the snapshot history into a current table keyed by cca3 and
    return the table."""
    table_dir = new_work_dir(spark, "current_countries")
    return upsert_latest(
        spark, table_dir, _countries(spark, tables_dir), ["cca3"], ["snapshot_at", "record_id"]
    )


def _current_for_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows with only the fields the flat-table questions read, so
    the latest-per-key aggregate buffers a few small values per key."""
    df = _countries(spark, tables_dir).select(
        "record_id", "snapshot_at", "cca3",
        F.struct(F.col("name.common").alias("common")).alias("name"),
        "population", "tld",
        F.struct(F.col("idd.suffixes").alias("suffixes")).alias("idd"),
        "capital", "timezones", "continents",
    )
    return current_countries_of(df)


def current_countries_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names per continent over each code's latest snapshot."""
    return countries_per_continent_of(_current_for_questions(spark, tables_dir))


def current_top_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five population ranks over each code's latest snapshot."""
    return top_five_of(_current_for_questions(spark, tables_dir))


def population_change_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last population of each cca3, one map-side aggregate."""
    df = _countries(spark, tables_dir).where(
        F.col("cca3").isNotNull() & F.col("population").isNotNull()
    )
    first = F.min(F.struct("snapshot_at", "record_id", "population"))
    last = F.max(F.struct("snapshot_at", "record_id", "population"))
    agg = df.groupBy("cca3").agg(first.alias("f"), last.alias("l"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "cca3",
        F.col("f.snapshot_at").alias("first_snapshot_at"),
        F.col("f.population").alias("first_population"),
        F.col("l.snapshot_at").alias("last_snapshot_at"),
        F.col("l.population").alias("last_population"),
        (F.col("l.population").cast("bigint") - F.col("f.population").cast("bigint")).alias("change"),
        F.col("n").alias("n_snapshots"),
    )


# ------------------------------------------------------- data quality


def snapshot_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each country code's newest snapshot lags the newest snapshot
    of the whole table, to spot territories the polls stopped refreshing.

    One row per non-null cca3: ``last_snapshot_at``, ``n_snapshots`` and
    ``hours_behind`` (hours from its last snapshot to the table's newest).
    Per-code values are a map-side aggregate; the table's newest snapshot is
    a scalar subquery evaluated once.
    """
    df = _countries(spark, tables_dir)
    per = df.where(F.col("cca3").isNotNull()).groupBy("cca3").agg(
        F.max("snapshot_at").alias("last_snapshot_at"), F.count(F.lit(1)).alias("n_snapshots")
    )
    newest = df.agg(F.max("snapshot_at")).scalar()
    # Wall-clock difference, independent of the session time zone.
    lag = micros_between(F.col("last_snapshot_at"), newest) / F.lit(3_600_000_000.0)
    return per.select("cca3", "last_snapshot_at", "n_snapshots", lag.alias("hours_behind"))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each country code's name: ``n_spellings`` distinct raw
    ``name.common`` values and ``n_normalised`` distinct values after
    normalisation (case, padding, Unicode composition ignored).  A code with
    more spellings than normalised names carries dirty variants.

    Distinct (cca3, name) pairs are formed first, so the normaliser only
    sees distinct spellings.
    """
    pairs = (
        _countries(spark, tables_dir)
        .select("cca3", F.col("name.common").alias("name"))
        .where(F.col("cca3").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )
    normed = pairs.select("cca3", "name", normalise_name(F.col("name")).alias("norm"))
    return normed.groupBy("cca3").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.count_distinct("norm").alias("n_normalised"),
    )


def population_outliers_of(countries: DataFrame, factor: float = 2.0, accuracy: int = 10000) -> DataFrame:
    """Snapshots whose population is more than ``factor`` times above or
    below the median population of the same cca3.

    The per-code median is a mergeable ``percentile_approx`` sketch (rank
    error at most ``n / accuracy``), so a code holding a large share of the
    history costs one sketch per task; the medians (one row per code) are
    joined back on cca3.
    """
    df = countries.where(F.col("cca3").isNotNull() & F.col("population").isNotNull()).select(
        "record_id", "cca3", "snapshot_at", "population"
    )
    medians = df.groupBy("cca3").agg(
        F.percentile_approx("population", 0.5, accuracy).alias("median_population")
    )
    value, median = F.col("population").cast("double"), F.col("median_population").cast("double")
    return df.join(medians, "cca3").where((value > median * factor) | (value * factor < median)).select(
        "record_id", "cca3", "snapshot_at", "population", "median_population",
        F.try_divide(value, median).alias("ratio"),
    )


def population_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose population is more than twice or less than half the
    median of their cca3: a population does not double between polls, so
    these are conflicting or mis-typed values.  Output: record_id, cca3,
    snapshot_at, population, median_population, ratio (NULL if the median is 0)."""
    return population_outliers_of(_countries(spark, tables_dir))


def currency_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose set of currency codes differs from the previous
    snapshot of the same cca3 (by snapshot_at, then record_id).

    Output: cca3, record_id, snapshot_at, previous_currencies and currencies,
    each the sorted codes joined by commas (empty text for an empty map, NULL
    for a missing one).  A code's first snapshot is not reported.
    """
    from atlaspark.operators.sequences import changed_rows

    df = _countries(spark, tables_dir).where(F.col("cca3").isNotNull()).select(
        "cca3", "snapshot_at", "record_id",
        F.array_join(F.array_sort(F.map_keys("currencies")), ",").alias("codes"),
    )
    changes = changed_rows(df, "cca3", ["snapshot_at", "record_id"], "codes")
    return changes.select(
        "cca3", "record_id", "snapshot_at",
        F.col("previous").alias("previous_currencies"), F.col("value").alias("currencies"),
    )


def snapshot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots loaded more than once: one row per (cca3, snapshot_at) with
    several rows, with ``n_rows``, ``n_contents`` (distinct record contents,
    the 27 fields, map entries in any order) and ``n_populations`` (distinct
    non-null populations).  ``n_contents`` of 1 is a plain double load;
    ``n_populations`` above 1 is a conflict to resolve.

    Grouping by code *and* time spreads a hot code over many groups.
    """
    df = _countries(spark, tables_dir).where(F.col("cca3").isNotNull())
    record = F.struct(*[sorted_maps(F.col(f.name), f.dataType).alias(f.name) for f in COUNTRY_SCHEMA.fields])
    content = F.sha2(F.to_json(record, {"ignoreNullFields": "false"}), 256)
    # The content fixes the population, so one map-side pre-aggregation per
    # (code, time, content) gives all three counts without expanding rows
    # once per distinct count.
    per_content = df.groupBy("cca3", "snapshot_at", content.alias("__content"), "population").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return (
        per_content.groupBy("cca3", "snapshot_at")
        .agg(
            F.sum("__n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_contents"),
            F.count_distinct("population").alias("n_populations"),
        )
        .where(F.col("n_rows") > 1)
    )


def name_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised country names used by more than one cca3 across the
    snapshot history: name, n_codes, and the smallest and largest code."""
    return name_code_conflicts_of(_countries(spark, tables_dir))


def name_code_conflicts_of(countries: DataFrame) -> DataFrame:
    """Distinct (cca3, name) pairs are formed first, so the normaliser sees
    distinct spellings only; both aggregates are map-side."""
    pairs = (
        countries
        .select("cca3", F.col("name.common").alias("raw"))
        .where(F.col("cca3").isNotNull() & F.col("raw").isNotNull())
        .distinct()
    )
    normed = pairs.select("cca3", normalise_name(F.col("raw")).alias("name")).where(F.col("name") != "")
    return (
        normed.groupBy("name")
        .agg(
            F.count_distinct("cca3").alias("n_codes"),
            F.min("cca3").alias("first_code"),
            F.max("cca3").alias("last_code"),
        )
        .where(F.col("n_codes") > 1)
    )


def snapshot_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each declared field of a country changed between
    consecutive snapshots of its cca3 (by snapshot_at, then record_id).

    A field's value is compared as JSON text with map entries in key order,
    so maps compare by content (NULL differs from every value).  A 64-bit
    hash stands for each text, and the hashes of a snapshot travel together through :func:`changed_rows`, which range-partitions by
    (code, time) so a hot code spans many tasks; the snapshots it reports as
    changed are compared field by field.  Every code gets one row per field
    from a generator, without a join to a field table.

    Output: cca3, field, n_snapshots, n_changes.
    """
    from atlaspark.operators.sequences import changed_rows

    fields = list(COUNTRY_FIELDS)
    df = _countries(spark, tables_dir).where(F.col("cca3").isNotNull())
    schema = df.schema
    hashes = F.to_json(F.array(*[
        F.xxhash64(F.to_json(F.struct(sorted_maps(F.col(f), schema[f].dataType).alias("v")))) for f in fields
    ]))
    changes = changed_rows(df.select("cca3", "snapshot_at", "record_id", hashes.alias("__t")),
                           "cca3", ["snapshot_at", "record_id"], "__t")
    prev = F.from_json("previous", "array<bigint>")
    cur = F.from_json("value", "array<bigint>")
    names = F.array(*[F.lit(f) for f in fields])
    per_field = changes.select(
        "cca3",
        F.arrays_zip(names.alias("field"), prev.alias("p"), cur.alias("c")).alias("__z"),
    ).select("cca3", F.inline("__z")).where(~F.col("p").eqNullSafe(F.col("c")))
    counts = per_field.groupBy("cca3", "field").agg(F.count(F.lit(1)).alias("n_changes"))
    codes = df.groupBy("cca3").agg(F.count(F.lit(1)).alias("n_snapshots"))
    every = codes.select("cca3", F.explode(names).alias("field"), "n_snapshots")
    return every.join(counts, ["cca3", "field"], "left").select(
        "cca3", "field", "n_snapshots", F.coalesce(F.col("n_changes"), F.lit(0)).alias("n_changes")
    )
