"""Runs in ordered event sequences without a per-key window.

A window partitioned by key would put every row of a hot key into one task.
Instead the rows are range-partitioned by ``(key, order...)``, so a hot key's
timeline is split across many tasks; each task summarises its slice of every
key (prefix run, suffix run, best inner run), and the slices of each key,
at most one per task, are folded in order.  The per-slice work is vectorised
with numpy inside ``mapInPandas``; the fold sees a bounded number of rows
per key.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.session import new_work_dir

_SLICE_FIELDS = [
    ("pid", T.IntegerType()),
    ("n", T.LongType()),
    ("n_flag", T.LongType()),
    ("prefix_len", T.LongType()),
    ("prefix_end", T.TimestampNTZType()),
    ("suffix_len", T.LongType()),
    ("suffix_end", T.TimestampNTZType()),
    ("best_len", T.LongType()),
    ("best_end", T.TimestampNTZType()),
]


def _default_partitions(spark) -> int:
    """The session's shuffle partition count, or its default parallelism
    when the setting is not a number (some platforms use ``auto``)."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def _summarise(flags: np.ndarray, times: pd.Series) -> tuple:
    """Prefix, suffix and best run of True in one key's ordered slice."""
    n = len(flags)
    n_flag = int(flags.sum())
    if n_flag == 0:
        return n, 0, 0, None, 0, None, 0, None
    false_idx = np.flatnonzero(~flags)
    prefix = int(false_idx[0]) if len(false_idx) else n
    suffix = int(n - 1 - false_idx[-1]) if len(false_idx) else n
    prefix_end = times.iloc[prefix - 1] if prefix else None
    suffix_end = times.iloc[n - 1] if suffix else None
    run_id = np.cumsum(~flags)
    ids = run_id[flags]
    positions = np.flatnonzero(flags)
    # runs are contiguous: last position and length of each run id
    change = np.r_[ids[1:] != ids[:-1], True]
    ends = positions[change]
    starts_mask = np.r_[True, ids[1:] != ids[:-1]]
    starts = positions[starts_mask]
    lengths = ends - starts + 1
    best = int(lengths.max())
    # among equally long runs, the one that ended last
    last_best = ends[np.flatnonzero(lengths == best)[-1]]
    return n, n_flag, prefix, prefix_end, suffix, suffix_end, best, times.iloc[last_best]


def longest_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    flag: str,
    time_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Per ``key``: the longest run of consecutive rows with ``flag`` true in
    ``order``, and the ``time_col`` value of the run's last row (the latest
    such run on ties).

    Output: ``key, n_rows, n_flagged, longest_run, run_ended_at`` (NULL end
    when no row is flagged).
    """
    spark = df.sparkSession
    n_parts = partitions or _default_partitions(spark)
    key_type = df.schema[key].dataType
    ordered = (
        df.select(key, *order, F.col(flag).cast("boolean").alias("__flag"), F.col(time_col).alias("__t"))
        .repartitionByRange(n_parts, key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("__pid", F.spark_partition_id())
    )
    slice_schema = T.StructType([T.StructField(key, key_type)] + [T.StructField(n, t) for n, t in _SLICE_FIELDS])

    def scan(batches):
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        rows = []
        for k, g in pdf.groupby(key, sort=False, dropna=False):
            flags = g["__flag"].fillna(False).to_numpy(dtype=bool)
            summary = _summarise(flags, g["__t"].reset_index(drop=True))
            rows.append((k, int(g["__pid"].iloc[0]), *summary))
        yield pd.DataFrame(rows, columns=[f.name for f in slice_schema.fields])

    slices = ordered.mapInPandas(scan, slice_schema)
    out_schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("n_rows", T.LongType()),
            T.StructField("n_flagged", T.LongType()),
            T.StructField("longest_run", T.LongType()),
            T.StructField("run_ended_at", T.TimestampNTZType()),
        ]
    )

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pid")
        best_len, best_end = 0, None
        cur_len, cur_end = 0, None

        def better(length, end, b_len, b_end):
            if length > b_len:
                return True
            return length == b_len and length > 0 and (b_end is None or end >= b_end)

        for r in pdf.itertuples(index=False):
            if r.n_flag == r.n:
                cur_len += r.n
                cur_end = r.suffix_end
                continue
            if r.prefix_len:
                cur_len += r.prefix_len
                cur_end = r.prefix_end
            if better(cur_len, cur_end, best_len, best_end):
                best_len, best_end = cur_len, cur_end
            if better(r.best_len, r.best_end, best_len, best_end):
                best_len, best_end = r.best_len, r.best_end
            cur_len, cur_end = r.suffix_len, r.suffix_end
        if better(cur_len, cur_end, best_len, best_end):
            best_len, best_end = cur_len, cur_end
        return pd.DataFrame(
            [(pdf[key].iloc[0], int(pdf["n"].sum()), int(pdf["n_flag"].sum()), best_len,
              best_end if best_len else None)],
            columns=[f.name for f in out_schema.fields],
        )

    return slices.groupBy(key).applyInPandas(fold, out_schema)




def changed_rows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    keep: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Rows whose ``value`` (compared as text, NULL-safe) differs from the
    previous row of the same ``key`` in ``order``; a key's first row is never
    reported.  Output: ``key``, ``order``, ``keep`` columns, ``previous`` and
    ``value`` (both text).

    Each task compares consecutive rows of its range slice and emits, besides
    the changes, the first and last row of every key slice; only a slice's
    first row needs the previous slice's last value, found with a window over
edge rows (at most two per task and key).  The marked rows are written to the
    shared folder once: slices are dealt out by sampling, so both uses of them
    must see the same ones.
    """
    spark = df.sparkSession
    n_parts = partitions or _default_partitions(spark)
    keep = list(keep)
    cols = [key, *order, *keep]
    ordered = (
        df.select(*cols, F.col(value).cast("string").alias("__v"))
        .repartitionByRange(n_parts, key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("__pid", F.spark_partition_id())
    )
    out_fields = [f for f in ordered.schema.fields] + [
        T.StructField("__prev", T.StringType()),
        T.StructField("__kind", T.StringType()),
    ]
    out_schema = T.StructType(out_fields)
    names = [f.name for f in out_schema.fields]

    def scan(batches):
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        out = []
        for _, g in pdf.groupby(key, sort=False, dropna=False):
            g = g.reset_index(drop=True)
            v = g["__v"].astype(object).where(g["__v"].notna(), None).tolist()
            first = g.iloc[[0]].assign(__prev=None, __kind="first")
            last = g.iloc[[len(g) - 1]].assign(__prev=None, __kind="last")
            changed = [i for i in range(1, len(v)) if v[i] != v[i - 1]]
            inner = g.iloc[changed].assign(__prev=[v[i - 1] for i in changed], __kind="change")
            out.extend([first, last, inner])
        yield pd.concat(out, ignore_index=True)[names]

    path = new_work_dir(spark, "changed_rows")
    ordered.mapInPandas(scan, out_schema).write.parquet(path)
    marked = spark.read.parquet(path)
    inner = marked.where(F.col("__kind") == "change")
    edges = marked.where(F.col("__kind") != "change")
    w = (
        Window.partitionBy(key)
        .orderBy("__pid", F.when(F.col("__kind") == "first", 0).otherwise(1))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_last = F.last(F.when(F.col("__kind") == "last", F.struct(F.col("__v").alias("v"))), ignorenulls=True).over(w)
    firsts = edges.withColumn("__pl", prev_last).where(
        (F.col("__kind") == "first") & F.col("__pl").isNotNull() & ~F.col("__v").eqNullSafe(F.col("__pl.v"))
    ).withColumn("__prev", F.col("__pl.v"))
    result = inner.unionByName(firsts.drop("__pl"))
    return result.select(*cols, F.col("__prev").alias("previous"), F.col("__v").alias("value"))


def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
