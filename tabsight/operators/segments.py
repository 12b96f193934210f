"""Segments of alike rows by k-means, with reproducible numbering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators.reshape import qcol

# k-means finds a local optimum: the best of several starts is kept
SEEDS = range(1, 9)


def segment_rows(df: DataFrame, cols: list, k: int, order: str) -> DataFrame:
    """``df`` with ``segment``, 1 to k by ascending mean of ``order``; fewer where there are fewer distinct rows.

    ``cols`` (without gaps) should have comparable scales. ``df`` is read many times: give a stored table.
    """
    if df.isEmpty():
        return df.withColumn("segment", F.lit(None).cast("int"))
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(df)
    fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="_v", predictionCol="_c").fit(vectors) for seed in SEEDS]
    found = min(fits, key=lambda fit: fit.summary.trainingCost).transform(vectors).drop("_v")
    means = found.groupBy("_c").agg(F.avg(qcol(order)).alias("m")).collect()  # at most k rows
    places = {r["_c"]: i for i, r in enumerate(sorted(means, key=lambda r: (r["m"], r["_c"])), 1)}
    number = F.create_map(*[F.lit(x) for pair in places.items() for x in pair])
    return found.withColumn("segment", number[F.col("_c")]).drop("_c")
