"""Dense ranks over a whole table, for any sortable type."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlaspark.session import new_work_dir

_ROW_BITS = (1 << 33) - 1  # monotonically_increasing_id numbers the rows of a task in these bits
FREQUENT = 1000  # a value is frequent if more than one in so many rows has it


def value_ranks(df: DataFrame, value: str, descending: bool = False) -> DataFrame:
    """(__value, __rank, __frequent) for each distinct value, null included.

    The distinct values are sorted in ranges, one for each task, and the sizes of the
    ranges are summed up, so no task sees all values.
    """
    folder = new_work_dir(df.sparkSession, "ranks")
    values = df.groupBy(F.col(f"`{value}`").alias("__value")).agg(F.count("*").alias("n"))
    order = F.col("__value").desc_nulls_last() if descending else F.col("__value").asc_nulls_last()
    ranged = values.repartitionByRange(order).sortWithinPartitions(order)
    ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(_ROW_BITS).alias("row")).write.parquet(folder)
    saved = df.sparkSession.read.parquet(folder)
    parts = saved.groupBy("part").agg(F.count("*").alias("size"), F.sum("n").alias("rows"))
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # one row for each task of the write
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"), F.sum("rows").over(everything).alias("total"))
    rank, frequent = F.col("before") + F.col("row") + 1, F.col("n") * FREQUENT > F.col("total")
    return saved.join(F.broadcast(parts), "part").select("__value", rank.alias("__rank"), frequent.alias("__frequent"))


def dense_ranks(df: DataFrame, ranks: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Add a rank for each (column, output column, descending) of ``ranks``.

    A rank is 1 plus the number of distinct non-null values before the row's own;
    nulls come last.  Ranks of frequent values, at most ``FREQUENT`` of them, are broadcast
    to the rows.  Other rows meet theirs in a shuffle, in which those already ranked
    are dealt out evenly, so that no task gets all rows of one value.
    """
    tables = [value_ranks(df, value, descending) for value, _, descending in ranks]
    ranked = df
    for (value, out, _), table in zip(ranks, tables):
        frequent = table.where("__frequent").select("__value", F.col("__rank").alias("__known"))
        rare = table.where("NOT __frequent").select("__value", "__rank", F.lit(-1).cast("long").alias("__dealt"))
        ranked = ranked.join(F.broadcast(frequent), F.col(f"`{value}`").eqNullSafe(F.col("__value")), "left").drop("__value")
        dealt = F.when(F.col("__known").isNull(), -1).otherwise(F.monotonically_increasing_id())
        own = F.when(F.col("__known").isNull(), F.col(f"`{value}`"))
        ranked = ranked.withColumns({"__own": own, "__deal": dealt})
        same = F.col("__own").eqNullSafe(F.col("__value")) & (F.col("__deal") == F.col("__dealt"))
        ranked = ranked.join(rare, same, "left").withColumn(out, F.coalesce("__known", "__rank"))
        ranked = ranked.drop("__known", "__own", "__deal", "__dealt", "__value", "__rank")
    return ranked
