"""Jobs over the snapshot history as a whole: versions, daily totals, names and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlaspark.functions.text import normalise_name
from atlaspark.operators.comparison import content_key
from atlaspark.operators.ranking import dense_ranks
from atlaspark.operators.slices import linked_changes
from atlaspark.schema import COUNTRY_FIELDS, COUNTRY_SCHEMA
from atlaspark.session import new_work_dir
from atlaspark.sources import tables


def version_history_of(countries: DataFrame) -> DataFrame:
    """One row for each period in which a country's record stayed the same.

    Of snapshots with the same code and time, the one loaded last counts.  Only
    fingerprints of the records are put in order and compared; the full record is
    fetched for the first snapshot of each version.
    """
    known = countries.where("cca3 IS NOT NULL")
    prints = known.select("cca3", "snapshot_at", F.struct("record_id", content_key(COUNTRY_SCHEMA, COUNTRY_FIELDS).alias("content")).alias("row"))
    latest = prints.groupBy("cca3", "snapshot_at").agg(F.max_by("row", "row.record_id").alias("row")).select("cca3", "snapshot_at", "row.*")
    versions = linked_changes(latest, "cca3", "snapshot_at", "content").select(
        "record_id", F.col("snapshot_at").alias("valid_from"), F.col("next").alias("valid_to"), F.col("next").isNull().alias("is_current")
    )
    return versions.join(known.select("record_id", *COUNTRY_FIELDS), "record_id")


def country_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version table, written to a new folder."""
    path = new_work_dir(spark, "versions")
    version_history_of(tables.countries(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def continent_population_daily_of(countries: DataFrame) -> DataFrame:
    """(day, continent, n_countries, population) for every day of the history.

    A country keeps its last known population and continents until newer ones are
    known.  Each day on which these change adds to or takes from the totals of its
    continents; the totals are the running sums of such changes.  Only the result
    has a row for each day.
    """
    known = countries.where("cca3 IS NOT NULL").select(
        "cca3", F.to_date("snapshot_at").alias("day"), F.struct("snapshot_at", "record_id").alias("order"),
        F.col("population").cast("long").alias("population"), F.array_compact(F.array_distinct("continents")).alias("continents"),
    )
    newest = lambda name, given: F.max_by(name, F.when(given, F.col("order"))).alias(name)
    daily = known.groupBy("cca3", "day").agg(newest("population", F.col("population").isNotNull()), newest("continents", F.size("continents") > 0))
    # at most one row for each day
    days = Window.partitionBy("cca3").orderBy("day")
    state = daily.select("cca3", "day", F.last("population", True).over(days).alias("population"), F.last("continents", True).over(days).alias("continents"))
    both = F.when(F.col("population").isNotNull() & F.col("continents").isNotNull(), F.struct("population", "continents"))
    states = state.select("day", both.alias("now"), F.lag(both).over(days).alias("before")).where(~F.col("now").eqNullSafe(F.col("before")))

    def change(side: str, sign: int) -> DataFrame:
        return states.select("day", F.explode(f"{side}.continents").alias("continent"), F.lit(sign).alias("n"), (F.col(f"{side}.population") * sign).alias("p"))

    changes = change("now", 1).unionByName(change("before", -1)).groupBy("day", "continent").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    along = Window.partitionBy("continent").orderBy("day")
    totals = changes.select(
        "day", "continent", F.sum("n").over(along).alias("n_countries"), F.sum("p").over(along).alias("population"), F.lead("day").over(along).alias("next")
    )
    last = known.agg(F.max("day").alias("last"))
    until = F.coalesce(F.date_sub("next", 1), "last")
    lasting = totals.where("n_countries > 0").join(F.broadcast(last), F.col("day") <= F.col("last"))
    return lasting.select(F.explode(F.sequence("day", until)).alias("day"), "continent", "n_countries", "population")


def continent_population_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continent_population_daily_of(tables.countries(spark, tables_dir))


def name_lookup_of(countries: DataFrame) -> DataFrame:
    """(name, codes): every spelling and translation of a name with the codes it stands for.

    Names are normalised (composition, case, white space) after repeats are gone,
    so the work outside the JVM grows with the number of spellings.
    """
    empty = F.array().cast("array<string>")
    both = lambda names: F.concat(*(F.coalesce(F.transform(F.map_values(names), lambda v: v[part]), empty) for part in ("official", "common")))
    names = F.concat(F.array("name.common", "name.official"), both(F.col("name.nativeName")), both(F.col("translations")), F.coalesce("altSpellings", empty))
    spellings = countries.where("cca3 IS NOT NULL").select("cca3", F.explode(F.array_distinct(names)).alias("spelling")).where("spelling IS NOT NULL").distinct()
    codes = spellings.groupBy("spelling").agg(F.collect_set("cca3").alias("codes"))
    named = codes.select(normalise_name(F.col("spelling")).alias("name"), F.explode("codes").alias("cca3")).where("name <> ''")
    return named.groupBy("name").agg(F.array_sort(F.collect_set("cca3")).alias("codes"))


def country_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_lookup_of(tables.countries(spark, tables_dir))


def rank_snapshots_of(countries: DataFrame) -> DataFrame:
    """Ranks of every snapshot by age (latest first), area (largest first) and official name."""
    values = countries.select("record_id", "snapshot_at", "area", F.col("name.official").alias("official"))
    ranked = dense_ranks(values, [("snapshot_at", "time_rank", True), ("area", "area_rank", True), ("official", "name_rank", False)])
    return ranked.select("record_id", "time_rank", "area_rank", "name_rank")


def rank_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_snapshots_of(tables.countries(spark, tables_dir))
