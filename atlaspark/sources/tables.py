"""Reading the parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet``.

    Filters and projections applied later are pushed into the parquet scan by
    Catalyst, so callers select only the columns they need.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "countries")


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "responses")


def endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "endpoints")


def snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "snapshot_lines")


def served_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "served_pages")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
