"""Jobs over JSON-lines snapshot files (table ``snapshot_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atlaspark.session import new_work_dir
from atlaspark.sources import tables
from atlaspark.sources.payloads import parse_json_lines


def parse_snapshot_lines_of(lines: DataFrame) -> DataFrame:
    """Typed rows of JSON lines: ``file_name, line_no``, 27 fields, corrupt.

    Blank lines give no row; a line that is not exactly one JSON object gives
    all fields NULL and ``corrupt`` true, so damaged lines are kept and
    flagged, never dropped.
    """
    return parse_json_lines(lines.select("file_name", "line_no", "line"), "line")


def parse_snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the snapshot lines and write the typed table; return it."""
    typed = parse_snapshot_lines_of(tables.snapshot_lines(spark, tables_dir))
    path = new_work_dir(spark, "snapshot_records")
    typed.write.mode("errorifexists").parquet(path)
    return spark.read.schema(typed.schema).parquet(path)
