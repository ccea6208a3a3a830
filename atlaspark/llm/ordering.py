"""Numbers along a global order, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = (1 << 33) - 1  # monotonically_increasing_id numbers the rows of a task in these bits


def numbered(rows: DataFrame, order: list[str], folder: str, name: str, size: str | None = None) -> DataFrame:
    """Add to each row, as ``name``, how many rows come before it in ``order``.

    With ``size`` the sizes of those rows are summed instead.  Rows are dealt
    out by ranges of ``order`` and written to the new ``folder``, so that their
    tasks stay the same; then only one total for each task has to be summed up.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().bitwiseAND(_ROW_BITS).alias("_row")).write.parquet(folder)
    saved = rows.sparkSession.read.parquet(folder)
    each = F.count("*") if size is None else F.sum(size)
    totals = saved.groupBy("_task").agg(each.alias("_total"))
    before = totals.select("_task", (F.sum("_total").over(Window.orderBy("_task")) - F.col("_total")).alias("_before"))
    within = F.col("_row")
    if size is not None:
        within = F.sum(size).over(Window.partitionBy("_task").orderBy("_row")) - F.col(size)
    # one row for each task of the write: a few thousand at most
    return saved.join(F.broadcast(before), "_task").withColumn(name, F.col("_before") + within).drop("_task", "_row", "_before")
