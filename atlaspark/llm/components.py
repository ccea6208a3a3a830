"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.session import new_work_dir


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of edges (a, b): the smallest node that each can reach.

    Every round links all neighbours of a node that are larger to the smallest
    one, then the rest likewise, until the edges are stars around their
    smallest node.  Rounds grow with the logarithm of the nodes, and each is
    written to the shared folder, so no executor is needed for an earlier one.
    """
    spark, folder = edges.sparkSession, new_work_dir(edges.sparkSession, "components")
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    done, k = None, 0
    while True:
        links.write.parquet(f"{folder}/{k}")
        links = spark.read.parquet(f"{folder}/{k}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == done:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        done, k = now, k + 1
        # every larger neighbour of a node goes to the smallest neighbour or to the node itself
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
        links = larger.select(F.col("larger").alias("a"), F.col("least").alias("b")).distinct()
        # the smaller neighbours of a node, and the node, go to the smallest of them
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a")
        links = (
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", "least"))
            .filter("a <> b")
            .distinct()
        )
