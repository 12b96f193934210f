"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) of every node in the edges (a, b).

    Each round links a node's larger neighbours, then its smaller ones, to the smallest node around it, until the
    edges are stars. The number of rounds grows with the logarithm of the longest path. Each round is written to the
    session's shared folder, so a lost executor repeats at most one round. Edges with a null end are left out.
    """
    spark, root = edges.sparkSession, new_run_dir(edges.sparkSession, "components")
    kept, done, k = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None, 0
    while True:
        kept.distinct().write.parquet(f"{root}/{k}")
        now = spark.read.parquet(f"{root}/{k}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == done:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        done, k = state, k + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        kept = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b"))
