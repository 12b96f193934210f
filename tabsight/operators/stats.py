"""Descriptive statistics as grouped aggregations.

Every operator takes ``by`` (a list of grouping columns, possibly empty): the Spark form
of filtering the table once per class. All statistics of one call are computed in a
single ``agg`` so that the table is scanned once, partially aggregated per task, and
shuffled only as per-group partial states. Variances are population variances
(divide by n) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cleaning import all_present
from tabsight.operators.joins import join_null_safe
from tabsight.operators.quantiles import exact_quantile_table
from tabsight.operators.reshape import qcol, stat_name, to_long


def _x(c):
    col = qcol(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col.cast("double"))


def moments(df: DataFrame, cols: list, by: list = (), name_col: str = "column_name") -> DataFrame:
    """Per group and column: n_values, mean, variance and stddev (population); NaN skipped.

    With one column the result has no ``name_col`` column.
    """
    by = list(by)
    aggs = []
    for c in cols:
        x = _x(c)
        aggs += [F.count(x).alias(stat_name(c, "n")), F.avg(x).alias(stat_name(c, "mean")),
                 F.var_pop(x).alias(stat_name(c, "var")), F.stddev_pop(x).alias(stat_name(c, "std"))]
    wide = df.groupBy(*by).agg(*aggs)
    out = to_long(wide, by, cols, {"n_values": "n", "mean": "mean", "variance": "var", "stddev": "std"},
                  name_col=name_col)
    return out.drop(name_col) if len(cols) == 1 and name_col == "column_name" else out


def complete_rows(df: DataFrame, cols: list) -> DataFrame:
    """Rows whose every column in ``cols`` is present and not NaN."""
    return df.where(all_present(*cols))


def feature_stats(df: DataFrame, cols: list) -> DataFrame:
    """Per dimension (0-based, in ``cols`` order) of the complete rows: n, mean, variance, stddev."""
    rows = complete_rows(df, cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        x = qcol(c).cast("double")
        aggs += [F.avg(x).alias(stat_name(str(i), "mean")), F.var_pop(x).alias(stat_name(str(i), "var")),
                 F.stddev_pop(x).alias(stat_name(str(i), "std"))]
    wide = rows.agg(*aggs)
    names = [str(i) for i in range(len(cols))]
    out = to_long(wide, ["n"], names, {"mean": "mean", "variance": "var", "stddev": "std"}, name_col="dim")
    return out.select(F.col("dim").cast("int"), "n", "mean", "variance", "stddev")


def class_profile(df: DataFrame, cols: list, label: str, label_name: str | None = None) -> DataFrame:
    """Centroid (mean) and spread (population stddev) of each class in each dimension.

    Rows with a missing or NaN feature are left out. One row per (label, dim) with the
    class size ``n``.
    """
    label_name = label_name or label
    rows = complete_rows(df, cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        x = qcol(c).cast("double")
        aggs += [F.avg(x).alias(stat_name(str(i), "mean")), F.stddev_pop(x).alias(stat_name(str(i), "std"))]
    wide = rows.groupBy(qcol(label).alias(label_name)).agg(*aggs)
    names = [str(i) for i in range(len(cols))]
    out = to_long(wide, [label_name, "n"], names, {"centroid": "mean", "spread": "std"}, name_col="dim")
    return out.select(label_name, F.col("dim").cast("int"), "n", "centroid", "spread")


def centroid_distance(profile: DataFrame, label: str = "label") -> DataFrame:
    """Euclidean distance between the centroids of every unordered pair of classes.

    ``label_a < label_b`` by code point, with a NULL class placed first. The join is on
    the dimension only, so its size is (classes^2 x dims), independent of the rows.
    """
    a = profile.select(F.col(label).alias("label_a"), "dim", F.col("centroid").alias("ca"))
    b = profile.select(F.col(label).alias("label_b"), F.col("dim").alias("dim_b"), F.col("centroid").alias("cb"))
    ordered = (F.col("label_a").isNull() & F.col("label_b").isNotNull()) | (F.col("label_a") < F.col("label_b"))
    pairs = a.join(b, (F.col("dim") == F.col("dim_b")) & ordered)
    return (pairs.groupBy("label_a", "label_b")
            .agg(F.sqrt(F.sum((F.col("ca") - F.col("cb")) * (F.col("ca") - F.col("cb")))).alias("distance")))


def histogram(df: DataFrame, col: str, bins: int = 10, by: list = (), with_moments: bool = False) -> DataFrame:
    """Equal-width histogram with edges, empty bins included.

    ``lo``/``hi`` are the minimum and maximum (widened by 0.5 each way for constant data);
    edge i is ``lo + i * step`` with ``step = (hi - lo) / bins`` and the last edge is ``hi``.
    Bins are half-open except the last, which also holds ``hi``. The bin index is
    computed by division and then corrected against the floating-point edges, so a value
    always lands in the bin whose reported edges contain it.
    """
    by = list(by)
    vals = df.select(*[qcol(b) for b in by], _x(col).alias("_x")).where(F.col("_x").isNotNull())
    aggs = [F.min("_x").alias("_mn"), F.max("_x").alias("_mx")]
    if with_moments:
        aggs += [F.avg("_x").alias("mean"), F.var_pop("_x").alias("variance")]
    stats = (vals.groupBy(*by).agg(*aggs)
             .withColumn("_lo", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")))
             .withColumn("_hi", F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")))
             .withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
             .drop("_mn", "_mx"))
    edges = stats.select(*by, "_lo", "_hi", "_step")
    if by:
        joined = join_null_safe(vals, edges, by)
    else:
        joined = vals.crossJoin(F.broadcast(edges))  # one row: the global minimum and maximum
    i0 = F.least(F.greatest(F.floor((F.col("_x") - F.col("_lo")) / F.col("_step")), F.lit(0)), F.lit(bins - 1))

    def edge(i):
        return F.col("_lo") + i * F.col("_step")

    binned = joined.select(*by, F.when(F.col("_x") < edge(i0), i0 - 1)
                           .when((i0 < bins - 1) & (F.col("_x") >= edge(i0 + 1)), i0 + 1)
                           .otherwise(i0).cast("int").alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = join_null_safe(all_bins, counts, by + ["bin"], "left")
    out = out.select(
        *by, F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lo_edge"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(edge(F.col("bin") + 1)).alias("hi_edge"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *(["mean", "variance"] if with_moments else []))
    return out


def value_range(df: DataFrame, col: str, by: list = (), min_count: int = 3) -> DataFrame:
    """max - min per group, refused (NULL, status 'too_few') below ``min_count`` values."""
    x = _x(col)
    out = df.groupBy(*by).agg(F.count(x).alias("n_values"), (F.max(x) - F.min(x)).alias("_r"))
    ok = F.col("n_values") >= min_count
    return out.select(*by, "n_values", F.when(ok, F.col("_r")).alias("value_range"),
                      F.when(ok, F.lit("ok")).otherwise(F.lit("too_few")).alias("status"))


def central_tendency(df: DataFrame, col: str, by: list, order_key: str) -> DataFrame:
    """Per group: n_values, mean, exact median and mode of ``col``.

    A mode tie goes to the value seen first, i.e. the value whose smallest
    ``order_key`` is smallest. Missing and NaN values are skipped; a group without any
    value has a row with n_values 0 and NULL elsewhere. The median comes
    from ``exact_quantile_table`` and the mode from per-value counts, so a hot group
    is never gathered in one task.
    """
    by = list(by)
    rows = df.select(*by, _x(col).alias("_x"), F.col(order_key).alias("_k"))
    vals = rows.where(F.col("_x").isNotNull())
    stats = rows.groupBy(*by).agg(F.count("_x").alias("n_values"), F.avg("_x").alias("mean"))
    medians = exact_quantile_table(vals, ["_x"], [0.5], by=by).select(*by, F.col("q")[0].alias("median"))
    stats = join_null_safe(stats, medians, by, "left")
    per_value = vals.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"), F.min("_k").alias("_first"))
    modes = per_value.groupBy(*by).agg(
        F.min(F.struct((-F.col("_c")).alias("c"), F.col("_first").alias("f"), F.col("_x").alias("x"))).alias("_m"))
    modes = modes.select(*by, F.col("_m.x").alias("mode"))
    return join_null_safe(stats, modes, by, "left").select(*by, "n_values", "mean", "median", "mode")
