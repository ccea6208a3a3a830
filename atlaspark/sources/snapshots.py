"""JSON snapshots and partitioned flat-table writes.

Snapshots are written with Spark's JSON writer (one object per line) to a
folder that must not exist yet, and read back through the declared schema;
nothing is inferred.  Flat tables are written as parquet split into one
folder per value of a routing column, while the exact values stay in the
data files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Full microsecond precision; Spark's default JSON timestamp format stops
# at milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines to a new folder; fail if it exists."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT + "XXX")
        .json(path)
    )
    return path


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON snapshot folder with an explicit schema."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT + "XXX")
        .json(path)
    )


def write_partitioned(df: DataFrame, path: str, by: str, folder_col: str | None = None) -> str:
    """Write ``df`` as parquet to a new folder, one sub-folder per ``by`` value.

    Folder names are a routing key only: the column ``folder_col`` (default
    ``{by}_part``) holds a copy of ``by`` used for the folders, and ``by``
    itself stays in the data files, so values that folder names cannot carry
    exactly (NULL versus empty text, ``/``, non-ASCII) are read back
    unchanged.  Readers can still prune folders by ``folder_col``.
    """
    folder_col = folder_col or f"{by}_part"
    (
        df.withColumn(folder_col, F.col(f"`{by}`"))
        .write.mode("errorifexists")
        .partitionBy(folder_col)
        .parquet(path)
    )
    return path


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, by: str, folder_col: str | None = None
) -> DataFrame:
    """Read a folder written by :func:`write_partitioned`, columns in order."""
    folder_col = folder_col or f"{by}_part"
    full = T.StructType(list(schema.fields) + [T.StructField(folder_col, T.StringType())])
    return spark.read.schema(full).parquet(path).select(*[F.col(f"`{f.name}`") for f in schema.fields])
