"""Reproducible, exactly sized train/test splits without a global sort.

Every row gets the hash ``md5('<seed>:' || key)`` (lower-case hex). The test set is
the ``ceil(fraction * n)`` rows with the smallest hashes, ties by key. Instead of
sorting the table, rows are counted per 16-bit hash prefix (65,536 buckets, a
constant-size table whatever n is); the running count locates the one bucket that
holds the cut. A cut bucket of at most a million rows is ranked whole; a larger one is
counted again by the next 16 bits, and only the rows of the one sub-bucket holding the
cut (about n / 2^32 rows) are ranked.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX_HEX_DIGITS = 4
# a cut bucket with at most this many rows is ranked whole, without the second level
MAX_RANKED = 1_000_000


def split_hash(key_col, seed) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))


def exact_split(df: DataFrame, key: str, test_fraction: float | str = 0.3, seed="42",
                split_col: str = "split", work_dir: str | None = None) -> DataFrame:
    """``df`` with ``split`` = 'test' for exactly ``ceil(test_fraction * n)`` rows, else 'train'.

    The fraction is taken as the decimal it is written as (0.3 is 3/10), so 10 rows give
    3 test rows, never 4. The hashed input is read five times (bucket counts, the cut bucket's
    counts and three parts); with ``work_dir`` it is written there once first, so an expensive input
    (such as a de-duplication) is computed only once.
    """
    frac = Fraction(str(test_fraction))
    hashed = (df.withColumn("_h", split_hash(F.col(key), seed))
              .withColumn("_b", _prefix(0)))
    if work_dir:
        hashed.write.mode("errorifexists").parquet(f"{work_dir}/hashed")
        hashed = df.sparkSession.read.parquet(f"{work_dir}/hashed")
    n_test = F.expr(f"(_n * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
    # each cut is one row (the boundary bucket and how many of its rows are test rows)
    cut1 = _cut(hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c")), n_test).collect()
    if not cut1 or cut1[0]["_cut"] is None:
        return hashed.select(*df.columns, F.lit("test").alias(split_col))  # no rows
    b1, need1, rows1 = cut1[0]["_cut"], cut1[0]["_need"], cut1[0]["_rows"]
    b2 = _prefix(PREFIX_HEX_DIGITS)
    if rows1 <= MAX_RANKED:
        # the cut bucket is small enough to rank whole: all of it is the one "sub-bucket"
        b2 = F.lit(0)
        c2, need2 = 0, need1
    else:
        in_bucket = hashed.where(F.col("_b") == b1)
        cut2 = _cut(in_bucket.groupBy(b2.alias("_b")).agg(F.count(F.lit(1)).alias("_c")), F.lit(need1)).collect()[0]
        c2, need2 = cut2["_cut"], cut2["_need"]
    first_part = (F.col("_b") < b1) | ((F.col("_b") == b1) & (b2 < c2))
    last_part = (F.col("_b") > b1) | ((F.col("_b") == b1) & (b2 > c2))
    below = hashed.where(first_part).withColumn(split_col, F.lit("test"))
    above = hashed.where(last_part).withColumn(split_col, F.lit("train"))
    inside = hashed.where((F.col("_b") == b1) & (b2 == c2))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    inside = inside.withColumn(split_col, F.when(rank <= need2, F.lit("test")).otherwise(F.lit("train")))
    out_cols = df.columns + [split_col]
    return below.select(*out_cols).unionByName(above.select(*out_cols)).unionByName(inside.select(*out_cols))


def _prefix(skip: int) -> F.Column:
    """The 16 bits of the hash after its first ``skip`` hex digits, as an int."""
    return F.conv(F.substring("_h", skip + 1, PREFIX_HEX_DIGITS), 16, 10).cast("int")


def _cut(counts: DataFrame, target: F.Column) -> DataFrame:
    """From per-bucket counts ``_c`` (at most 65,536 rows), the bucket holding rank ``target``.

    ``target`` may use ``_n``, the total count. Returns one row: ``_cut`` (the bucket),
    ``_need`` (how many of its rows fall before the cut) and ``_rows`` (its size); none when there are no
    rows. The counts table is bounded, so its window runs in one task.
    """
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (counts.withColumn("_cum", F.sum("_c").over(running))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy()))
           .withColumn("_t", target))
    best = cum.where(F.col("_cum") >= F.col("_t")).agg(
        F.min(F.struct("_b", (F.col("_t") - (F.col("_cum") - F.col("_c"))).alias("need"), F.col("_c").alias("rows")))
        .alias("_m"))
    return best.select(F.col("_m._b").alias("_cut"), F.col("_m.need").alias("_need"), F.col("_m.rows").alias("_rows"))
