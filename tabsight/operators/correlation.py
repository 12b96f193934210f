"""For every series the others that move most alike, over the dates both have.

Every two series must be compared, so they are dealt to blocks and each pair of blocks is one
task: matrix products give the sums that all its pairs need, each over their common dates only. A
task hands on its k best per series, not its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# series of one block
BLOCK = 256
# correlations that are equal to this many decimals are ranked as equal
DECIMALS = 9
# share of a sum of squares below which a variance may be rounding error
UNSURE = 1e-9


def _grid(rows: pa.Table, dates: np.ndarray) -> tuple:
    """(names, values, present) of a block: one row per series in code-point order, one column per date; gaps hold 0."""
    names, series = np.unique(rows["name"].to_numpy().astype(object), return_inverse=True)
    values, present = np.zeros((2, len(names), len(dates)))
    at = series, np.searchsorted(dates, rows["at"].to_numpy())
    values[at], present[at] = rows["value"].to_numpy(), 1.0
    # Correlation ignores a constant; without the series' mean less is lost to rounding.
    return names, (values - (values.sum(axis=1) / present.sum(axis=1))[:, None]) * present, present


def _correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray) -> tuple:
    """(Pearson correlation, number of common dates) of each row of x with each row of y; NaN where one is constant."""
    n = in_x @ in_y.T
    sx, sy, xx, yy = x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T
    some = np.maximum(n, 1)
    vx, vy = xx - sx * sx / some, yy - sy * sy / some
    for i, j in np.argwhere((n > 0) & ((vx <= UNSURE * xx) | (vy <= UNSURE * yy))):
        common = (in_x[i] * in_y[j]) > 0
        a, b = x[i, common], y[j, common]
        vx[i, j], vy[i, j] = (0.0 if (v == v[0]).all() else ((v - v.mean()) ** 2).sum() for v in (a, b))
    product = np.sqrt(np.maximum(vx, 0) * np.maximum(vy, 0))
    return np.divide(x @ y.T - sx * sy / some, product, out=np.full_like(n, np.nan), where=product > 0), n.astype(np.int64)


def most_correlated(df: DataFrame, name: str, at: str, value: str, k: int = 5, min_common: int = 30) -> DataFrame:
    """(name, rank, other, n_dates, correlation): each series' k others of highest correlation, ties by smaller name.

    ``df`` has at most one row per (name, at); rows without value count as absent. Pairs with fewer than
    ``min_common`` common dates, or of which one is constant on them, don't count.
    """
    rows = df.select(F.col(name).alias("name"), F.unix_date(F.col(at)).alias("at"), F.col(value).cast("double").alias("value")).dropna()
    blocks = rows.agg(F.approx_count_distinct("name").alias("n")).first()["n"] // BLOCK + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # columns of the second side are named anew, since both sides come from one table
    left = dealt.select("name", "at", "value", F.col("block").alias("a"), every.alias("b"))
    right = dealt.select(*[F.col(c).alias(c) for c in ("name", "at", "value")], F.col("block").alias("b"), every.alias("a"))

    def compare(these: pa.Table, those: pa.Table) -> pa.Table:
        found = {c: [] for c in ("name", "other", "n_dates", "correlation")}
        if these.num_rows and those.num_rows:
            dates = np.unique(np.concatenate([these["at"].to_numpy(), those["at"].to_numpy()]))
            (names, *x), (others, *y) = _grid(these, dates), _grid(those, dates)
            r, n = _correlations(*x, *y)
            r[(n < min_common) | (names[:, None] == others[None, :])] = np.nan
            best = np.argsort(-np.round(r, DECIMALS), axis=1, kind="stable")[:, :k]  # NaN comes last
            i, j = np.repeat(np.arange(len(names)), best.shape[1]), best.ravel()
            i, j = i[~np.isnan(r[i, j])], j[~np.isnan(r[i, j])]
            found = {"name": names[i], "other": others[j], "n_dates": n[i, j], "correlation": r[i, j]}
        return pa.table({"name": pa.array(found["name"], pa.string()), "other": pa.array(found["other"], pa.string()),
                         "n_dates": pa.array(found["n_dates"], pa.int64()), "correlation": pa.array(found["correlation"], pa.float64())})

    pairs = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        compare, "name string, other string, n_dates long, correlation double")
    best = Window.partitionBy("name").orderBy(F.round("correlation", DECIMALS).desc(), "other")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("name").alias(name), "rank", "other", "n_dates", "correlation"))
