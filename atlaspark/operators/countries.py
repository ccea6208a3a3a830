"""Country-specific operators: the flat table and its shortcuts.

The flat table expands ``tld``, ``idd.suffixes``, ``capital`` (twice),
``timezones`` and ``continents`` of every record into their Cartesian
product, so a record yields

    len(tld) x len(idd.suffixes) x len(capital)^2 x len(timezones) x len(continents)

rows, and a record with any of those arrays null or empty yields none.
Questions that only need distinct values (names, continents, populations)
never have to pay for that multiplication: :func:`eligible_records` keeps
exactly the records that have at least one flat row, and only the arrays a
question reads are expanded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlaspark.operators.flatten import FlatColumn, flatten, non_empty, path_col
from atlaspark.schema import EXPANDED_ARRAYS

# Output columns of the flat country table, in order, with their source paths.
FLAT_COUNTRY_SPEC = (
    FlatColumn("common_name", ("name", "common")),
    FlatColumn("official_name", ("name", "official")),
    FlatColumn("Native_name", ("name", "nativeName")),
    FlatColumn("tld", ("tld",), expand=True),
    FlatColumn("cca2", ("cca2",)),
    FlatColumn("ccn3", ("ccn3",)),
    FlatColumn("cca3", ("cca3",)),
    FlatColumn("independent", ("independent",)),
    FlatColumn("status", ("status",)),
    FlatColumn("currencies", ("currencies",)),
    FlatColumn("root_idd", ("idd", "root")),
    FlatColumn("suffixes_idd", ("idd", "suffixes"), expand=True),
    FlatColumn("captial", ("capital",), expand=True),
    FlatColumn("capital", ("capital",), expand=True),
    FlatColumn("altSpellings", ("altSpellings",)),
    FlatColumn("translations", ("translations",)),
    FlatColumn("latitude", ("latlng", 0)),
    FlatColumn("longitude", ("latlng", 1)),
    FlatColumn("landlocked", ("landlocked",)),
    FlatColumn("area", ("area",)),
    FlatColumn("demonyms", ("demonyms",)),
    FlatColumn("flag", ("flag",)),
    FlatColumn("maps", ("maps",)),
    FlatColumn("population", ("population",)),
    FlatColumn("sighn", ("car", "signs")),
    FlatColumn("side_of_driving", ("car", "side")),
    FlatColumn("timeZones", ("timezones",), expand=True),
    FlatColumn("continents", ("continents",), expand=True),
    FlatColumn("flag_in_png", ("flags", "png")),
    FlatColumn("flag_in_svg", ("flags", "svg")),
    FlatColumn("coatOfArms_png", ("coatOfArms", "png")),
    FlatColumn("coatOfArms_svg", ("coatOfArms", "svg")),
    FlatColumn("startOfWeek", ("startOfWeek",)),
    FlatColumn("capital_lat", ("capitalInfo", "latlng", 0)),
    FlatColumn("capital_long", ("capitalInfo", "latlng", 1)),
)

# The record-preserving variant expands capital once and drops ``captial``.
OUTER_COUNTRY_SPEC = tuple(c for c in FLAT_COUNTRY_SPEC if c.name != "captial")

FLAT_COLUMNS = [c.name for c in FLAT_COUNTRY_SPEC]


def flatten_countries(df: DataFrame, keep=("record_id",), compat: bool = True) -> DataFrame:
    """The flat country table.

    ``compat=True`` (default) expands with inner semantics and expands
    ``capital`` twice, so a record with an empty array disappears and three
    capitals give nine rows.  ``compat=False`` keeps every record (an empty
    array contributes one NULL) and expands ``capital`` once.
    """
    spec = FLAT_COUNTRY_SPEC if compat else OUTER_COUNTRY_SPEC
    return flatten(df, spec, keep=keep, outer=not compat)


def has_flat_rows() -> Column:
    """True for records that yield at least one flat row."""
    return reduce(lambda a, b: a & b, [non_empty(path) for _, path in EXPANDED_ARRAYS])


def eligible_records(df: DataFrame) -> DataFrame:
    """Records with every expanded array non-empty: those the flat table keeps."""
    return df.where(has_flat_rows())


def flat_names(df: DataFrame, *extra: str) -> DataFrame:
    """``common_name`` and ``population`` (plus extra top-level columns) of
    the records that have flat rows; the same distinct values as the full
    flat table, without the row multiplication."""
    return eligible_records(df).select(
        F.col("name.common").alias("common_name"), F.col("population"), *[F.col(e) for e in extra]
    )


def flat_names_by_continent(df: DataFrame) -> DataFrame:
    """``common_name``, ``population`` and one row per continent element of
    records that have flat rows; exactly the distinct
    ``(common_name, population, continents)`` of the flat table."""
    return eligible_records(df).select(
        F.col("name.common").alias("common_name"),
        F.col("population"),
        F.explode(F.col("continents")).alias("continents"),
    )


def flat_row_count() -> Column:
    """Number of flat rows a record yields (a null array has length 0)."""
    sizes = [F.coalesce(F.size(path_col(path)), F.lit(0)).cast("bigint") for _, path in EXPANDED_ARRAYS]
    tld, suffixes, capital, zones, continents = sizes
    return tld * suffixes * capital * capital * zones * continents


def first_missing_array() -> Column:
    """Name of the first expanded array that is null or empty, else NULL."""
    expr = None
    for label, path in reversed(EXPANDED_ARRAYS):
        cond = ~non_empty(path)
        expr = F.when(cond, F.lit(label)) if expr is None else F.when(cond, F.lit(label)).otherwise(expr)
    return expr
