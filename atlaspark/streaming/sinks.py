"""Idempotent per-batch outputs for ``foreachBatch`` and their readers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.sources.tables import committed, list_children

_BATCH = re.compile(r"^batch=(\d+)$")


def batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any
    unfinished output of an earlier attempt at the same batch."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def committed_batches(spark: SparkSession, out_dir: str) -> list[str]:
    paths = []
    for name in sorted(list_children(spark, out_dir)):
        if _BATCH.match(name) and committed(spark, f"{out_dir.rstrip('/')}/{name}"):
            paths.append(f"{out_dir.rstrip('/')}/{name}")
    return paths


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All committed batch folders of ``out_dir`` (empty if none)."""
    paths = committed_batches(spark, out_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def sum_increments(spark: SparkSession, out_dir: str, schema: T.StructType, keys, counts) -> DataFrame:
    """Running totals: the per-batch increments summed per key."""
    inc = read_batches(spark, out_dir, schema)
    return inc.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
