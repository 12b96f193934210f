"""Row positions without a global sort or a single-partition window.

``rows_at`` takes positions of an ordering as a top-k (``TakeOrderedAndProject``), so
only ``max(position) + 1`` rows leave the tasks. ``with_successor`` pairs each row
with the next one in key order: the key range is cut into blocks at approximate
quantiles, each block is ordered on its own, and the last row of a block meets the
first row of the next non-empty block through a small table with one row per block.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.operators.joins import join_null_safe

ROWS_PER_BLOCK = 1_000_000


def rows_at(df: DataFrame, order: list, positions: list) -> DataFrame:
    """Rows at 0-based ``positions`` of ``order``, with a ``position`` column."""
    top = df.orderBy(*order).limit(max(positions) + 1)
    ranked = top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    return ranked.where(F.col("position").isin(list(positions)))


def with_successor(df: DataFrame, key: str, cols: list, suffix: str = "_next") -> DataFrame:
    """Each row with the columns of the row that follows it in ``key`` order (keys unique).

    The last row gets no successor and is dropped, so n rows give n - 1 pairs.
    """
    n = df.count()
    blocks = max(1, -(-n // ROWS_PER_BLOCK))
    base = df.select(key, *[c for c in cols if c != key])
    if blocks > 1:
        probs = [i / blocks for i in range(1, blocks)]
        cuts = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10_000)).collect()[0][0]
        splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
        base = base.withColumn("_kd", F.col(key).cast("double"))
        base = Bucketizer(splits=splits, inputCol="_kd", outputCol="_blk").transform(base).drop("_kd")
        base = base.withColumn("_blk", F.col("_blk").cast("int"))
    else:
        base = base.withColumn("_blk", F.lit(0))
    other = [c for c in cols if c != key]
    w = Window.partitionBy("_blk").orderBy(key)
    inner = base.select("*", *[F.lead(F.col(c)).over(w).alias(c + suffix) for c in [key] + other])
    # one row per block: the first row of the following non-empty block
    firsts = base.groupBy("_blk").agg(F.min(F.struct(key, *other)).alias("_first"))
    following = firsts.select(F.col("_blk").alias("_b0"), F.lead("_first").over(Window.orderBy("_blk")).alias("_nf"))
    small = F.broadcast(following) if blocks <= 100_000 else following
    tail = inner.where(F.col(key + suffix).isNull()).join(small, F.col("_blk") == F.col("_b0"))
    tail = tail.select(key, *other, F.col("_nf")[key].alias(key + suffix),
                       *[F.col("_nf")[c].alias(c + suffix) for c in other]).where(F.col(key + suffix).isNotNull())
    head = inner.where(F.col(key + suffix).isNotNull()).drop("_blk")
    return head.unionByName(tail)


def with_previous(df: DataFrame, by: list, order: str, cols: list, block: Column, suffix: str = "_before") -> DataFrame:
    """Each row with ``cols`` of the row before it in its group; NULL for a group's first row.

    ``block`` cuts every group into runs: an expression of ``order`` that never falls as ``order`` rises. A run is
    handled by one task and hands its last row to the next one, so a group may be longer than a task can
    hold. ``order`` must be unique within a group.
    """
    rows = df.withColumn("_run", block)
    run = Window.partitionBy(*by, "_run").orderBy(order)
    inner = rows.select("*", F.row_number().over(run).alias("_place"), *[F.lag(c).over(run).alias(c + suffix) for c in cols])
    lasts = rows.groupBy(*by, "_run").agg(F.max(F.struct(order, *[F.col(c).alias(c + suffix) for c in cols])).alias("_last"))
    handed = lasts.select(*by, "_run", F.lag("_last").over(Window.partitionBy(*by).orderBy("_run")).alias("_handed"))
    joined = join_null_safe(inner, handed, [*by, "_run"], "left")
    before = [F.when(F.col("_place") == 1, F.col("_handed")[c + suffix]).otherwise(F.col(c + suffix)).alias(c + suffix) for c in cols]
    return joined.select(*df.columns, *before)
