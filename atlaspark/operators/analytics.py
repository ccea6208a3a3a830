"""Entity-level analytics over flat tables.

All operators are lazy.  Distinct and grouped counts aggregate map-side before
their shuffle, so a single hot key costs one partial row per task.  Global
rankings avoid a single-partition window over the whole table: top-k work
keeps only the k best distinct values (``TakeOrderedAndProject``), and a full
dense rank ranks distinct values inside bounded value ranges and adds each
range's offset.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _cols(names: Sequence[str]) -> list[Column]:
    return [_c(n) for n in names]


def row_count(df: DataFrame, out: str = "n") -> DataFrame:
    """Number of rows, duplicates included, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(out))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column; NULL is one value."""
    return df.select(_c(col)).distinct()


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of several columns; NULL equals NULL."""
    return df.select(*_cols(cols)).distinct()


def count_distinct(df: DataFrame, cols: Sequence[str], out: str = "n") -> DataFrame:
    """Exact number of distinct combinations, counting NULL as a value.

    ``count(DISTINCT c)`` would skip NULL; counting rows of ``DISTINCT``
    keeps it.  An empty input gives 0.
    """
    return distinct_rows(df, cols).agg(F.count(F.lit(1)).alias(out))


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], out: str = "count"
) -> DataFrame:
    """Distinct ``keys`` per group ``by``; a key in two groups counts in both."""
    by = list(by)
    return (
        df.select(*_cols(by), *_cols(keys))
        .distinct()
        .groupBy(*_cols(by))
        .agg(F.count(F.lit(1)).alias(out))
    )


def filter_above(df: DataFrame, keys: Sequence[str], value: str, threshold) -> DataFrame:
    """Distinct ``keys`` of rows whose ``value`` is strictly above ``threshold``.

    NULL never qualifies.  The filter is pushed below any generator and into
    the scan where the source allows it.
    """
    return df.where(_c(value) > F.lit(threshold)).select(*_cols(keys)).distinct()


def max_value(df: DataFrame, value: str, out: str | None = None) -> DataFrame:
    """Global maximum ignoring NULL; NULL for empty or all-NULL input."""
    return df.agg(F.max(_c(value)).alias(out or f"max_{value}"))


def rows_at_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct ``(keys, value)`` rows tied at the maximum of ``value``.

    The input is de-duplicated once; the maximum (a one-row aggregate) and
    the matching rows both read that single shuffle, and the maximum is
    joined back by value equality as a broadcast of one row.  Empty or
    all-NULL input gives no rows.
    """
    pairs = _counted_pairs(df, [*keys, value])
    top = pairs.agg(F.max(F.when(F.col("__n") > 0, _c(value))).alias("__max"))
    # A plain equality would filter NULLs in one branch only, and the input be read twice.
    hit = pairs.join(F.broadcast(top.where("__max IS NOT NULL")), _c(value).eqNullSafe(F.col("__max")), "inner")
    return hit.where(F.col("__n") > 0).select(*_cols(keys), _c(value))


def preview(df: DataFrame, n: int = 2, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (repeatable), or any ``n`` rows."""
    if order_by:
        return df.orderBy(*_cols(order_by)).limit(n)
    return df.limit(n)


def _counted_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct ``cols`` with their row count ``__n``.

    Later steps reference ``__n``, which keeps the optimizer from dropping
    this aggregate as redundant, so the ranking branches reuse its shuffle
    instead of scanning and de-duplicating the input again.  (Reuse needs
    identical input plans; when an input's nested fields are pruned
    differently per branch, write the pairs out first.)
    """
    return df.groupBy(*_cols(cols)).agg(F.count(F.lit(1)).alias("__n"))


def _top_value_ranks(pairs: DataFrame, value: str, k: int, out: str) -> DataFrame:
    """Dense ranks of the ``k`` greatest distinct values of counted pairs,
    plus NULL if it ranks within ``k``.  At most ``k + 1`` rows."""
    # NULL is filtered only after a limit, so no filter is pushed into the
    # shared pairs and both branches keep reading the same shuffle.
    top = (
        pairs.groupBy(_c(value))
        .agg(F.sum("__n").alias("__n"))
        .where(F.col("__n") > 0)
        .orderBy(_c(value).desc_nulls_last())
        .limit(k + 1)
        .where(_c(value).isNotNull())
        .orderBy(_c(value).desc())
        .limit(k)
        .select(_c(value))
    )
    ranked = top.withColumn(out, F.dense_rank().over(Window.orderBy(_c(value).desc())))
    null_rank = (
        top.agg((F.count(F.lit(1)) + 1).alias(out))
        .where(F.col(out) <= k)
        .select(F.lit(None).cast(pairs.schema[value].dataType).alias(value), F.col(out))
    )
    return ranked.unionByName(null_rank).withColumn(out, F.col(out).cast(T.IntegerType()))


def top_ranks(
    df: DataFrame, keys: Sequence[str], value: str, k: int = 5, out: str = "rank"
) -> DataFrame:
    """Distinct ``(keys, value, rank)`` for the ``k`` highest distinct values.

    Dense rank, descending, NULL last; ties can give more than ``k`` rows.
    The input is de-duplicated once (map-side); the ``k`` best distinct
    values are taken from those pairs (``TakeOrderedAndProject``) and
    broadcast back (at most ``k + 1`` rows), so an expensive input is
    computed only once.
    """
    pairs = _counted_pairs(df, [*keys, value])
    ranks = _top_value_ranks(pairs, value, k, out)
    hit = pairs.join(F.broadcast(ranks.withColumnRenamed(value, "__v")),
                     _c(value).eqNullSafe(F.col("__v")), "inner")
    return hit.where(F.col("__n") > 0).select(*_cols(keys), _c(value), F.col(out))


def top_ranks_by(
    df: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    value: str,
    k: int = 5,
    out: str = "rank",
) -> DataFrame:
    """Per group, distinct ``(group, keys, value, rank)`` for the ``k`` highest
    distinct values of the group (dense rank, descending, NULL last).

    The input is de-duplicated once; distinct ``(group, value)`` pairs are
    derived from that and ranked with a window whose rank filter Spark turns
    into a ``WindowGroupLimit`` applied before the shuffle, so each task
    ships at most ``k`` values per group.
    """
    group = list(group)
    rows = _counted_pairs(df, [*group, *keys, value])
    pairs = rows.groupBy(*_cols(group), _c(value)).agg(F.sum("__n").alias("__n")).where(F.col("__n") > 0)
    w = Window.partitionBy(*_cols(group)).orderBy(_c(value).desc_nulls_last())
    ranked = (
        pairs.withColumn(out, F.dense_rank().over(w))
        .where(F.col(out) <= k)
        .withColumn(out, F.col(out).cast(T.IntegerType()))
    )
    renamed = ranked.select(
        *[_c(g).alias(f"__g{i}") for i, g in enumerate(group)],
        _c(value).alias("__v"),
        F.col(out),
    )
    cond = [_c(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(group)]
    cond.append(_c(value).eqNullSafe(F.col("__v")))
    hit = rows.join(renamed, cond, "inner").where(F.col("__n") > 0)
    return hit.select(*_cols(group), *_cols(keys), _c(value), F.col(out))


def dense_rank_desc(df: DataFrame, value: str, out: str = "rank", bucket_bits: int = 16) -> DataFrame:
    """Add a dense rank of a 32-bit integer column, descending, NULL last.

    Equal values share a rank and ranks have no gaps; NULL ranks after every
    non-null value.  Instead of one window over the whole table, the distinct
    values are split into ranges of ``2**bucket_bits`` consecutive integers:
    the per-range counts (at most ``2**(32 - bucket_bits)`` rows) give each
    range's offset, and values are ranked within their range (at most
    ``2**bucket_bits`` values each).  Both bounds follow from the 32-bit type,
    so no task holds more than a bounded slice however large the table.
    """
    dtype = df.schema[value].dataType
    if not isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        raise TypeError(f"dense_rank_desc needs a 32-bit integer column, got {dtype}")
    v = _c(value)
    vals = df.select(v.alias("__v")).where(F.col("__v").isNotNull()).distinct()
    vals = vals.withColumn("__b", F.shiftright(F.col("__v"), bucket_bits))
    per_bucket = vals.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off")
    )
    local = vals.withColumn(
        "__lr", F.dense_rank().over(Window.partitionBy("__b").orderBy(F.col("__v").desc()))
    )
    ranks = local.join(F.broadcast(offsets), "__b").select(
        "__v", (F.col("__off") + F.col("__lr")).cast(T.IntegerType()).alias(out)
    )
    null_rank = per_bucket.agg(
        (F.coalesce(F.sum("__n"), F.lit(0)) + 1).cast(T.IntegerType()).alias(out)
    ).select(F.lit(None).cast(dtype).alias("__v"), F.col(out))
    all_ranks = ranks.unionByName(null_rank)
    return df.join(all_ranks, v.eqNullSafe(F.col("__v")), "inner").drop("__v")


def sql_over_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` (replacing any earlier
    view of that name) and run ``sql``, which may name ``{view}``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql.format(view=view))


def select_rename(df: DataFrame, mapping) -> DataFrame:
    """Pick, order and rename columns: ``mapping`` is a sequence of
    ``(output name, input column or Column)`` pairs, or a dict of them."""
    items = mapping.items() if isinstance(mapping, dict) else mapping
    cols = []
    for out, src in items:
        col = src if isinstance(src, Column) else _c(src)
        cols.append(col.alias(out))
    return df.select(*cols)


def json_encode(df: DataFrame, cols, out: str = "json", keep: Sequence[str] = ()) -> DataFrame:
    """Serialise chosen columns of each row to one compact JSON text column.

    ``cols`` is a sequence of ``(key, column)`` pairs (or column names); keys
    keep their order and NULL values are written as ``null``.
    """
    pairs = [(c, c) if isinstance(c, str) else c for c in cols]
    doc = F.struct(*[(src if isinstance(src, Column) else _c(src)).alias(key) for key, src in pairs])
    return df.select(*_cols(keep), F.to_json(doc, {"ignoreNullFields": "false"}).alias(out))
