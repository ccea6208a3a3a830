"""Neighbours in long timelines, without a window over all rows of a key.

The rows of a key are cut into slices along their order, so that a key with a
large share of all rows is spread over many tasks.  Windows then run inside a
slice, and what a slice needs from its neighbours is taken from one row for
each slice and key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlaspark.session import new_work_dir


def sliced(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``slice``, which numbers ranges of ``(key, order)``.

    Range bounds come from a sample, so the rows are written to the shared folder
    once: whoever reads them sees the same slices.
    """
    path = new_work_dir(df.sparkSession, "slices")
    df.repartitionByRange(key, *order).withColumn("slice", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def linked_changes(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Rows at which ``value`` changes, with the place of the key's next change.

    ``order`` must be unique within a key, and ``value`` never null.  A key's first
    row counts as a change.  The column ``next`` holds the ``order`` of the next
    change, null for the last one.
    """
    rows = sliced(df, key, [order])
    inside = Window.partitionBy(key, "slice").orderBy(order)
    before = F.lag(value).over(inside)
    # the first row of a slice is kept here whether it is a change or not
    changes = rows.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col(value)))
    changes = changes.drop("before").withColumn("next", F.lead(order).over(inside))
    slices = changes.groupBy(key, "slice").agg(
        F.min(order).alias("opens"),
        F.min_by(value, order).alias("first_value"),
        F.max_by(value, order).alias("last_value"),
        F.min_by("next", order).alias("second"),
    )
    along = Window.partitionBy(key).orderBy("slice")
    slices = slices.withColumn("continues", F.coalesce(F.lag("last_value").over(along) == F.col("first_value"), F.lit(False)))
    change = F.when(F.col("continues"), F.col("second")).otherwise(F.col("opens"))
    later = F.first(change, ignorenulls=True).over(along.rowsBetween(1, Window.unboundedFollowing))
    slices = slices.select(key, "slice", "opens", "continues", later.alias("later"))
    linked = changes.join(slices, [key, "slice"]).where(~F.col("continues") | (F.col(order) != F.col("opens")))
    return linked.withColumn("next", F.coalesce("next", "later")).select(*df.columns, "next")


def as_of(df: DataFrame, history: DataFrame, key: str, at: str, since: str, ties: Sequence[str], found: str) -> DataFrame:
    """Add to each row the row of ``history`` in force at its time, as struct ``found``.

    That is the row with the same ``key`` and the greatest ``since`` not later than
    ``at``; ties go to the greatest ``ties``.  ``found`` is null if there is none.
    Neither table may have a null key.  Both are laid along one timeline, so that no
    pair of rows is formed.
    """
    state = F.struct(*(F.col(name) for name in history.columns if name != key))
    tie_names = [f"tie{k}" for k in range(len(ties))]
    states = history.select(
        F.col(key), F.col(since).alias("time"), F.lit(0).alias("asks"), *(F.col(t).alias(n) for t, n in zip(ties, tie_names)), state.alias(found)
    )
    asked = df.select(F.col(key), F.col(at).alias("time"), F.lit(1).alias("asks"), F.struct(*df.columns).alias("row"))
    order = ["time", "asks", *tie_names]
    rows = sliced(states.unionByName(asked, allowMissingColumns=True), key, order)
    inside = Window.partitionBy(key, "slice").orderBy(*order)
    here = F.last(found, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    last = rows.groupBy(key, "slice").agg(F.max_by(found, F.when(F.col("asks") == 0, F.struct(*order))).alias("last"))
    along = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last.select(key, "slice", F.last("last", ignorenulls=True).over(along).alias("earlier"))
    answered = rows.withColumn("here", here).where("asks = 1").join(earlier, [key, "slice"])
    return answered.select("row.*", F.coalesce("here", "earlier").alias(found))
