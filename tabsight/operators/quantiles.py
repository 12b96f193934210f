"""Exact and approximate quantiles.

Exact quantiles interpolate linearly at position ``p * (m - 1)`` of the ``m`` sorted
values, as NumPy and pandas do by default. ``exact_quantile_table`` finds them without
ever sorting a column or a group in one task:

1. One aggregation counts every (group, column) and builds Greenwald-Khanna summaries
   (``percentile_approx``, partial per task and merged with bounded memory), giving a
   value bracket ``[lo, hi]`` around each needed rank.
2. One scan counts, per bracket, the values below it and inside it. The counts prove
   that the bracket holds the needed ranks; a bracket still holding too many values is
   narrowed again from a summary of only its own values.
3. Only the values inside the brackets (a bounded number per bracket) are counted per
   distinct value and ranked, which picks the exact neighbours of ``p * (m - 1)``.

Small groups need no summaries: their bracket is their whole range, and when every
group is small one ``percentile`` aggregation (at most ``accuracy`` values held per
group) gives the same numbers. The bracket
tables are written to the shared work folder between passes, so each pass reads the
data once and the lineage stays short.

``exact_quantiles`` is the single-expression form (Spark's ``percentile``); its
final merge holds every distinct value of a group in one task, so it suits only
groups with few distinct values.

Approximate quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``):
the returned value is present in the data and its rank error is at most
``m / accuracy``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.operators.joins import join_null_safe
from tabsight.operators.reshape import qcol
from tabsight.session import new_run_dir

# summary accuracy of the bracketing passes: a summary's rank error is at most m / ACCURACY
ACCURACY = 100_000
# values a bracket may hand to the final ranking (one task sorts them)
MAX_INSIDE = 2_000_000
# brackets that are sent to all tasks; more are joined by a shuffle
MAX_SENT = 100_000
# evenly spaced probes of the summary that narrows an oversized bracket
GRID = 1_000


def exact_quantiles(c, probs) -> Column:
    """Array of exact interpolated quantiles of ``c`` (NULL values skipped)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile(c.cast("double"), F.array(*[F.lit(float(p)) for p in probs]))


def accuracy_for(tolerance: float) -> int:
    """Summary accuracy whose rank error stays well inside ``tolerance * m``.

    The summary's guarantee is ``m / accuracy``; a factor of ten leaves room for the
    rounding of the target rank.
    """
    accuracy = int(max(10.0 / tolerance, 100.0))
    if accuracy > 2**31 - 1:
        raise ValueError(f"approximate quantiles cannot keep a tolerance of {tolerance}; use exact ones")
    return accuracy


def approx_quantiles(c, probs, tolerance: float = 0.001) -> Column:
    """Array of values of ``c`` whose ranks are within ``tolerance * m`` of ``ceil(p * m)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(c.cast("double"), [float(p) for p in probs], accuracy_for(tolerance))



def _value(c: str) -> Column:
    """The column as double, NaN read as missing."""
    col = qcol(c)
    return F.when(~F.isnan(col), col.cast("double"))


def _long_values(df: DataFrame, cols: list, by: list) -> DataFrame:
    """(by..., _ci, _x): one row per row and column, missing values kept as NULL."""
    pairs = F.array(*[F.struct(F.lit(i).alias("_ci"), _value(c).alias("_x")) for i, c in enumerate(cols)])
    return df.select(*[qcol(b).alias(b) for b in by], F.inline(pairs))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_brackets(values: DataFrame, brackets: DataFrame, keys: list) -> DataFrame:
    """Every value with each bracket of its group and column.

    There are few columns, so a shuffle would gather and sort a whole column in one task: brackets are sent to
    the values instead, unless very many groups make them numerous.
    """
    bounds = brackets.select(*keys, "_j", "_lo", "_hi")
    few = bounds.limit(MAX_SENT + 1).count() <= MAX_SENT
    return join_null_safe(values, F.broadcast(bounds) if few else bounds, keys)


def _count_brackets(values: DataFrame, brackets: DataFrame, keys: list) -> DataFrame:
    """Per bracket (keys + _j): values below ``_lo`` and values within [``_lo``, ``_hi``]."""
    joined = _with_brackets(values, brackets, keys)
    x = F.col("_x")
    return joined.groupBy(*keys, "_j").agg(
        F.count_if(x < F.col("_lo")).alias("_nb"),
        F.count_if((x >= F.col("_lo")) & (x <= F.col("_hi"))).alias("_nc"))


def _accept(brackets: DataFrame, proposed: DataFrame, counts: DataFrame, keys: list) -> DataFrame:
    """Take a proposed bracket where its counts prove it holds both target ranks.

    A bracket that fails the proof, or does not shrink, keeps its old bounds and is
    marked settled so that it is ranked as it is.
    """
    new = join_null_safe(proposed.select(*keys, "_j", F.col("_lo").alias("_lo2"), F.col("_hi").alias("_hi2")),
                         counts, keys + ["_j"])
    out = join_null_safe(brackets, new, keys + ["_j"], "left")
    good = ((F.col("_nb") <= F.col("_r0")) & (F.col("_nb") + F.col("_nc") > F.col("_r1"))
            & (F.col("_nc") < F.coalesce(F.col("_c"), F.col("_m") + 1)))
    took = F.col("_lo2").isNotNull() & good
    return out.select(
        *keys, "_j", "_m", "_r0", "_r1", "_frac",
        F.when(took, F.col("_lo2")).otherwise(F.col("_lo")).alias("_lo"),
        F.when(took, F.col("_hi2")).otherwise(F.col("_hi")).alias("_hi"),
        F.when(took, F.col("_nb")).otherwise(F.col("_b")).alias("_b"),
        F.when(took, F.col("_nc")).otherwise(F.col("_c")).alias("_c"),
        (F.col("_settled") | (F.col("_lo2").isNotNull() & ~good)).alias("_settled"))


def exact_quantile_table(df: DataFrame, cols: list, probs: list, by: list | tuple = (),
                         work_dir: str | None = None, accuracy: int = ACCURACY,
                         max_inside: int = MAX_INSIDE) -> DataFrame:
    """Exact interpolated quantiles of many columns, optionally per group.

    Missing and NaN values are skipped. Returns (by..., column_name, n_values, q) with
    ``q`` the quantiles in ``probs`` order (NULL when a column has no value in the
    group). Groups holding at most ``accuracy`` values are ranked whole; larger ones
    hand only their bracket values (about ``6 m / accuracy``, narrowed further down to
    ``max_inside``) to the ranking step. Writes small bracket tables below
    ``work_dir`` (the session's shared work folder by default).
    """
    spark = df.sparkSession
    by = list(by)
    keys = by + ["_ci"]
    root = new_run_dir(spark, "quantiles", work_dir)
    values = _long_values(df, cols, by)
    present = values.where(F.col("_x").isNotNull())

    # pass 1: counts and summaries; brackets from probes just outside each target rank
    eps = 3.0 / accuracy
    probe = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-eps, eps)})
    summary = values.groupBy(*keys).agg(F.count("_x").alias("_m"),
                                        F.percentile_approx("_x", probe, accuracy).alias("_a"))
    if by:
        first = _write(summary, f"{root}/summary")
        all_small = first.where(F.col("_m") > accuracy).limit(1).count() == 0
    else:
        # without groups the summary has one row per column: keep it on the driver
        rows = summary.collect()
        all_small = all(r["_m"] <= accuracy for r in rows)
        if not all_small:
            first = spark.createDataFrame(rows, summary.schema)
    names = F.array(*[F.lit(c) for c in cols])
    if all_small:
        # every group is small: Spark's percentile holds at most `accuracy` values per group
        out = values.groupBy(*keys).agg(F.count("_x").alias("_m"), exact_quantiles("_x", probs).alias("_qs"))
        return out.select(*by, F.element_at(names, F.col("_ci") + 1).alias("column_name"),
                          F.col("_m").alias("n_values"), F.when(F.col("_m") > 0, F.col("_qs")).alias("q"))
    small = F.col("_m") <= F.lit(accuracy)
    per_prob = []
    for j, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_m") - 1).cast("double")
        lo_at = probe.index(min(1.0, max(0.0, p - eps)))
        hi_at = probe.index(min(1.0, max(0.0, p + eps)))
        per_prob.append(F.struct(
            F.lit(j).alias("_j"), F.floor(pos).alias("_r0"), F.ceil(pos).alias("_r1"),
            (pos - F.floor(pos)).alias("_frac"),
            F.when(small, F.lit(float("-inf"))).otherwise(F.col("_a")[lo_at]).alias("_lo"),
            F.when(small, F.lit(float("inf"))).otherwise(F.col("_a")[hi_at]).alias("_hi")))
    base = first.where(F.col("_m") > 0).select(*keys, "_m", F.inline(F.array(*per_prob)))
    # a whole-range bracket is proven: nothing below it, all values inside
    brackets = base.select(*keys, "_j", "_m", "_r0", "_r1", "_frac",
                           F.when(small, F.col("_lo")).otherwise(F.lit(float("-inf"))).alias("_lo"),
                           F.when(small, F.col("_hi")).otherwise(F.lit(float("inf"))).alias("_hi"),
                           F.lit(0).cast("long").alias("_b"), F.col("_m").alias("_c"),
                           F.lit(False).alias("_settled"))
    brackets = _write(brackets, f"{root}/brackets-0")
    proposed = base.where(~small).select(*keys, "_j", "_lo", "_hi")
    step = 0
    while proposed.limit(1).count() > 0:
        counts = _count_brackets(present, proposed, keys)
        step += 1
        brackets = _write(_accept(brackets, proposed, counts, keys), f"{root}/brackets-{step}")
        # narrow the brackets that still hold too many values with a summary of their own values
        wide = brackets.where(~F.col("_settled") & (F.col("_c") > max_inside))
        if wide.limit(1).count() == 0:
            break
        grid = [i / GRID for i in range(GRID + 1)]
        inside = _with_brackets(present, wide, keys).where(
            (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
        summary = inside.groupBy(*keys, "_j").agg(F.percentile_approx("_x", grid, accuracy).alias("_g"))
        # probes a summary error (c / accuracy ranks) and a rounding step away from the targets
        margin = 2 + 2 * math.ceil(GRID / accuracy)
        lo_i = F.greatest(F.floor((F.col("_r0") - F.col("_b")) / F.col("_c") * GRID) - margin, F.lit(0))
        hi_i = F.least(F.ceil((F.col("_r1") - F.col("_b")) / F.col("_c") * GRID) + margin, F.lit(GRID))
        proposed = _write(join_null_safe(wide.select(*keys, "_j", "_r0", "_r1", "_b", "_c"), summary, keys + ["_j"])
                          .select(*keys, "_j", F.col("_g")[lo_i.cast("int")].alias("_lo"),
                                  F.col("_g")[hi_i.cast("int")].alias("_hi")), f"{root}/proposed-{step}")

    # rank the values inside each bracket; the value at 0-based rank r is the first
    # distinct value whose running count exceeds r
    inside = _with_brackets(present, brackets, keys).where(
        (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
    per_value = inside.groupBy(*keys, "_j", "_x").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys, "_j").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumn("_upto", F.sum("_n").over(running))
    ranked = join_null_safe(ranked, brackets.select(*keys, "_j", "_r0", "_r1", "_b", "_frac"), keys + ["_j"])
    picked = ranked.groupBy(*keys, "_j").agg(
        F.min(F.when(F.col("_upto") > F.col("_r0") - F.col("_b"), F.col("_x"))).alias("_v0"),
        F.min(F.when(F.col("_upto") > F.col("_r1") - F.col("_b"), F.col("_x"))).alias("_v1"),
        F.first("_frac").alias("_frac"))
    picked = picked.select(*keys, "_j", (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias("_q"))
    per_col = picked.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_j", "_q"))).alias("_qs"))
    out = join_null_safe(first.select(*keys, "_m"), per_col, keys, "left")
    return out.select(*by, F.element_at(names, F.col("_ci") + 1).alias("column_name"),
                      F.col("_m").alias("n_values"),
                      F.when(F.col("_m") > 0, F.array(*[F.col("_qs")[j] for j in range(len(probs))])).alias("q"))
