"""Table profiling: column kinds, ranges, missing values, quartiles, outliers, summaries.

Statistics for all columns come from one wide aggregation and are reshaped into one row
per column. Outlier counting needs the quartiles first, so it is a second pass in which
the one-row table of fences is broadcast to every task (its size is fixed by the number
of columns, not by the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.operators.quantiles import approx_quantiles, exact_quantile_table
from tabsight.operators.reshape import qcol, stat_name, to_long

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    return "other"


def numeric_columns(df: DataFrame, exclude=()) -> list:
    return [f.name for f in df.schema.fields if column_kind(f.dataType) == "numeric" and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list:
    return [f.name for f in df.schema.fields if column_kind(f.dataType) == "categorical" and f.name not in exclude]


def _x(c: str):
    col = qcol(c)
    return F.when(~F.isnan(col), col.cast("double"))


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, kind and a one-hot hint for text columns."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        kind = column_kind(f.dataType)
        rows.append((i, f.name, f.dataType.simpleString(), kind, "one-hot" if kind == "categorical" else None))
    schema = "position int, column_name string, spark_type string, kind string, encoding string"
    return df.sparkSession.createDataFrame(rows, schema)


def column_ranges(df: DataFrame, cols: list) -> DataFrame:
    """Minimum and maximum of each column as doubles; NaN skipped."""
    aggs = []
    for c in cols:
        aggs += [F.min(_x(c)).alias(stat_name(c, "min")), F.max(_x(c)).alias(stat_name(c, "max"))]
    return to_long(df.agg(*aggs), [], cols, {"min": "min", "max": "max"})


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, and NaN in floating columns) and the row count."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in df.schema.fields:
        missing = qcol(f.name).isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(qcol(f.name))
        aggs.append(F.count_if(missing).alias(stat_name(f.name, "miss")))
    out = to_long(df.agg(*aggs), ["n_rows"], cols, {"n_missing": "miss"})
    return out.select("column_name", "n_missing", "n_rows")


def quantile_table(df: DataFrame, cols: list, probs: list, exact: bool = True, tolerance: float = 0.001,
                   by: list | tuple = ()) -> DataFrame:
    """One row per (group, column): n_values and the quantiles ``q0..`` at ``probs`` (NULL when empty)."""
    by = list(by)
    if exact:
        long = exact_quantile_table(df, cols, probs, by=by).withColumnRenamed("q", "_q")
    else:
        aggs = []
        for c in cols:
            aggs += [F.count(_x(c)).alias(stat_name(c, "n")), approx_quantiles(_x(c), probs, tolerance).alias(stat_name(c, "q"))]
        long = to_long(df.groupBy(*[qcol(b) for b in by]).agg(*aggs), by, cols, {"n_values": "n", "_q": "q"})
    return long.select(*by, "column_name", "n_values", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def quartiles(df: DataFrame, cols: list, by: list | tuple = ()) -> DataFrame:
    """Exact interpolated Q1, median, Q3 and IQR per column (and group)."""
    q = quantile_table(df, cols, [0.25, 0.5, 0.75], by=by)
    return q.select(*by, "column_name", "n_values", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                    F.col("q2").alias("q3"), (F.col("q2") - F.col("q0")).alias("iqr"))


def approx_quartiles(df: DataFrame, cols: list, tolerance: float = 0.001) -> DataFrame:
    """Q1, median, Q3 per column, each a column value within ``tolerance * m`` ranks of its target."""
    q = quantile_table(df, cols, [0.25, 0.5, 0.75], exact=False, tolerance=tolerance)
    return q.select("column_name", "n_values", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                    F.col("q2").alias("q3"))


def count_outside(df: DataFrame, fences: DataFrame, cols: list) -> DataFrame:
    """Per column, values strictly below ``lower_fence`` or above ``upper_fence``.

    ``fences`` has one row per column (column_name, lower_fence, upper_fence); it is
    pivoted into a single row and broadcast.
    """
    wide_fences = fences.agg(*[
        F.max(F.when(F.col("column_name") == c, F.struct("lower_fence", "upper_fence"))).alias(stat_name(c, "f"))
        for c in cols])
    joined = df.select(*[qcol(c) for c in cols]).crossJoin(F.broadcast(wide_fences))  # one row
    aggs = []
    for c in cols:
        f = F.col(f"`{stat_name(c, 'f')}`")
        x = _x(c)
        aggs.append(F.count_if((x < f["lower_fence"]) | (x > f["upper_fence"])).alias(stat_name(c, "out")))
    counts = to_long(joined.agg(*aggs), [], cols, {"n_outliers": "out"})
    return fences.join(counts, "column_name")


def iqr_fences(q: DataFrame, factor: float = 1.5) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select("column_name", "q1", "q3", (F.col("q1") - F.lit(factor) * iqr).alias("lower_fence"),
                    (F.col("q3") + F.lit(factor) * iqr).alias("upper_fence"))


def fences_by_group(df: DataFrame, cols: list, by: list | tuple = (), factor: float = 1.5) -> DataFrame:
    """One row per group with ``<column>_low`` and ``<column>_high``: the IQR fences around the exact quartiles."""
    q = quartiles(df, cols, by=by)
    ends = {"low": F.col("q1") - F.lit(factor) * F.col("iqr"), "high": F.col("q3") + F.lit(factor) * F.col("iqr")}
    return q.groupBy(*by).agg(*[F.max(F.when(F.col("column_name") == c, value)).alias(f"{c}_{end}")
                                for c in cols for end, value in ends.items()])


def within_fences(df: DataFrame, cols: list, factor: float = 1.5) -> DataFrame:
    """The rows whose every column lies within the IQR fences that all rows give."""
    joined = df.crossJoin(F.broadcast(fences_by_group(df, cols, factor=factor)))  # one row of fences
    for c in cols:
        joined = joined.where(qcol(c).between(qcol(f"{c}_low"), qcol(f"{c}_high")))
    return joined.select(*[qcol(c) for c in df.columns])


def iqr_outliers(df: DataFrame, cols: list, factor: float = 1.5, exact: bool = True,
                 tolerance: float = 0.001) -> DataFrame:
    """Per column: Q1, Q3, the IQR fences and the count of values strictly outside them."""
    q = quartiles(df, cols) if exact else approx_quartiles(df, cols, tolerance)
    # one row per column, computed once: values are counted against the very fences that are reported
    q = df.sparkSession.createDataFrame(q.collect(), q.schema)
    out = count_outside(df, iqr_fences(q, factor), cols)
    return out.select("column_name", "q1", "q3", "lower_fence", "upper_fence",
                      F.col("n_outliers").cast("long").alias("n_outliers"))


def binary_columns(df: DataFrame, cols: list) -> DataFrame:
    """Per column: whether every row holds 0 or 1 (a NULL or NaN makes it false)."""
    aggs = [F.bool_and(F.coalesce(_x(c).isin(0.0, 1.0), F.lit(False))).alias(stat_name(c, "b")) for c in cols]
    out = to_long(df.agg(*aggs), [], cols, {"is_binary": "b"})
    return out.select("column_name", F.coalesce(F.col("is_binary"), F.lit(True)).alias("is_binary"))


def binary_column_names(df: DataFrame, cols: list) -> list:
    """Names of the binary columns (a one-row aggregate brought to the driver)."""
    return [r["column_name"] for r in binary_columns(df, cols).collect() if r["is_binary"]]


def describe_numeric(df: DataFrame, cols: list) -> DataFrame:
    """count, mean, sample std, min, exact q25/q50/q75 and max per column."""
    aggs = []
    for c in cols:
        x = _x(c)
        aggs += [F.count(x).alias(stat_name(c, "count")), F.avg(x).alias(stat_name(c, "mean")),
                 F.stddev_samp(x).alias(stat_name(c, "std")), F.min(x).alias(stat_name(c, "min")),
                 F.max(x).alias(stat_name(c, "max"))]
    long = to_long(df.agg(*aggs), [], cols, {"count": "count", "mean": "mean", "std": "std", "min": "min", "max": "max"})
    q = exact_quantile_table(df, cols, [0.25, 0.5, 0.75]).select("column_name", F.col("q").alias("_q"))
    long = long.join(q, "column_name")
    return long.select("column_name", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                       F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def profile_table(df: DataFrame, factor: float = 1.5) -> DataFrame:
    """One row per column: type, kind, one-hot hint, missing count, range, moments, quartiles, outliers.

    One wide aggregation for the moments and ranges, the exact quartiles (counting
    passes and a bounded ranking, see ``exact_quantile_table``), then the outlier
    count against broadcast fences.
    """
    nums = numeric_columns(df)
    missing = null_counts(df).select("column_name", "n_missing")
    aggs = []
    for c in nums:
        x = _x(c)
        aggs += [F.min(x).alias(stat_name(c, "min")), F.max(x).alias(stat_name(c, "max")),
                 F.avg(x).alias(stat_name(c, "mean")), F.var_pop(x).alias(stat_name(c, "var"))]
    schema = schema_profile(df).select("position", "column_name", "spark_type", "kind", "encoding")
    out = schema.join(missing, "column_name")
    if nums:
        num = to_long(df.agg(*aggs), [], nums, {"min": "min", "max": "max", "mean": "mean", "variance": "var"})
        num = num.join(exact_quantile_table(df, nums, [0.25, 0.75]).select("column_name", F.col("q").alias("_q")),
                       "column_name")
        num = num.select("column_name", "min", "max", "mean", "variance", F.col("_q")[0].alias("q1"),
                         F.col("_q")[1].alias("q3"))
        outl = count_outside(df, iqr_fences(num.select("column_name", "q1", "q3"), factor), nums)
        num = num.join(outl.select("column_name", "n_outliers"), "column_name")
        out = out.join(num, "column_name", "left")
    else:
        for c in ["min", "max", "mean", "variance", "q1", "q3", "n_outliers"]:
            out = out.withColumn(c, F.lit(None).cast("double" if c != "n_outliers" else "long"))
    out = out.withColumn("n_outliers", F.when(F.col("kind") == "numeric",
                                              F.coalesce(F.col("n_outliers"), F.lit(0))).cast("long"))
    return out.orderBy("position").select("column_name", "spark_type", "kind", "encoding", "n_missing", "min", "max",
                                          "mean", "variance", "q1", "q3", "n_outliers")
