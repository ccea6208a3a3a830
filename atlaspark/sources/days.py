"""A streaming source with one row for each day, to run daily work as a stream.

    spark.dataSource.register(DaySource)
    days = spark.readStream.format("days").option("first", "2026-01-01").load()

The offset is the next day to hand out.  The stream's checkpoint keeps it, so a
restarted stream goes on with the day after the last finished one.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class DayReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.first = date.fromisoformat(options["first"])
        self.last = date.fromisoformat(options["last"]) if "last" in options else date.max

    def initialOffset(self) -> dict:
        return {"next": self.first.isoformat()}

    def latestOffset(self) -> dict:
        last = min(self.last, datetime.now(timezone.utc).date()) if self.last == date.max else self.last
        return {"next": max(self.first, last + timedelta(1)).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["next"], end["next"]))]

    def read(self, partition: InputPartition):
        start, end = map(date.fromisoformat, partition.value)
        for k in range((end - start).days):
            yield (start + timedelta(k),)


class DaySource(DataSource):
    """``format("days")``: every day from ``first`` to today in UTC, or to ``last``."""

    @classmethod
    def name(cls) -> str:
        return "days"

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField("day", T.DateType())])

    def streamReader(self, schema: T.StructType) -> DayReader:
        return DayReader(self.options)


def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
