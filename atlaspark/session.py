"""Session helpers: a tuned session builder and shared scratch folders.

Jobs that cut lineage or write intermediate tables place them under the
folder the cluster names in ``spark.checkpoint.dir`` so that every executor
can reach them.  Only when a session has no such folder (a local test run)
is one created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for large clusters (hundreds of executors, tens of TB).  Shuffle
# partitions start high and adaptive execution coalesces them to about
# 256 MB each; file splits of 256 MB keep scan tasks few but small enough to
# parse in memory (one response body is at most a few MB); skewed join
# partitions are split at run time, also when an aggregate on the join key
# follows the join (the split then costs one extra shuffle, cheaper than one
# task holding a hot key); broadcasts stay at Spark's default threshold,
# checked against measured stage sizes.  Streams keep their state on the
# executors' disks, as it holds an id for every response seen.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_conf(spark: SparkSession) -> SparkSession:
    """Apply :data:`CLUSTER_CONF` to a running session (runtime SQL settings)."""
    for key, value in CLUSTER_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC timestamps."""
    builder = SparkSession.builder.master(master).appName("atlaspark")
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only when missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="atlaspark-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder.

    The folder itself is created by whatever first writes to it, so writers
    that refuse to overwrite (mode ``error``) can use it directly.
    """
    root = checkpoint_root(spark)
    path = f"{root}/atlaspark/{job}/{uuid.uuid4().hex}"
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> str:
    """Create a local folder (used only for local file-system paths)."""
    os.makedirs(local_path(path), exist_ok=True)
    return path
