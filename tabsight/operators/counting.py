"""Counting operators: value pairs with a given sum, and most frequent letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTER_PATTERN = r"\p{L}"


def pair_sum_count(df: DataFrame, col: str, target: int = 10) -> DataFrame:
    """Number of unordered pairs of rows whose values add up to ``target``.

    Rows are counted per distinct value first; pairs come from an equi-join of the counts
    on ``b = target - a`` (a < b), plus ``c(c-1)/2`` for a value that is half the target.
    The join is over distinct values, never over rows. One row: n_values, pairs.
    """
    vals = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    b = vals.select(F.col("_v").alias("_w"), F.col("_c").alias("_d"))
    cross = (vals.join(b, (F.col("_w") == F.lit(target) - F.col("_v")) & (F.col("_v") < F.col("_w")))
             .agg(F.sum(F.col("_c") * F.col("_d")).alias("_p1")))
    same = vals.where(F.col("_v") * 2 == F.lit(target)).agg(F.sum(F.expr("_c * (_c - 1) div 2")).alias("_p2"))
    total = vals.agg(F.sum("_c").alias("_n"))
    out = total.crossJoin(cross).crossJoin(same)  # three one-row aggregates
    return out.select(F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_values"),
                      (F.coalesce(F.col("_p1"), F.lit(0)) + F.coalesce(F.col("_p2"), F.lit(0))).cast("long")
                      .alias("pairs"))


def letter_counts(df: DataFrame, key: list, text: str, extra_order: list = ()) -> DataFrame:
    """Per (key, letter): count and the position of the letter's last occurrence.

    A letter is one code point of Unicode category L. ``extra_order`` columns (e.g. a
    timestamp and id of the document) lead the position so positions compare across
    documents. Only these partial counts are shuffled, never the text.
    """
    letters = df.select(*key, *extra_order,
                        F.posexplode(F.regexp_extract_all(F.col(text), F.lit(LETTER_PATTERN), 0)).alias("_pos", "_ch"))
    return letters.groupBy(*key, *extra_order, "_ch").agg(F.count(F.lit(1)).alias("_n"), F.max("_pos").alias("_last"))


def top_letter(df: DataFrame, key: str, text: str) -> DataFrame:
    """Most frequent letter of each row's text and its count.

    Case matters and there is no normalisation. Among letters with the top count n, the
    one whose n-th (that is, last) occurrence comes first wins. A NULL, empty or
    letter-free text gives a NULL letter and n = 0.
    """
    counts = letter_counts(df, [key], text)
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_last").alias("p"),
                                                   F.col("_ch").alias("ch"))).alias("_b"))
    best = best.select(key, F.col("_b.ch").alias("letter"), (-F.col("_b.n")).alias("n"))
    keys = df.select(key)
    return (keys.join(best, key, "left")
            .select(key, "letter", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def top_letter_by_group(df: DataFrame, group: str, doc_order: list, text: str) -> DataFrame:
    """Most frequent letter over all texts of each group, read in ``doc_order`` order.

    The position of an occurrence is (doc_order..., position in the document), so the
    group's texts never need to be concatenated: per (document, letter) counts and last
    positions are summed and maxed per (group, letter).
    """
    per_doc = letter_counts(df, [group], text, extra_order=doc_order)
    last = F.struct(*[F.col(c) for c in doc_order], F.col("_last"))
    per_group = per_doc.groupBy(group, "_ch").agg(F.sum("_n").alias("_n"), F.max(last).alias("_last"))
    best = per_group.groupBy(group).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_last").alias("p"),
                                                       F.col("_ch").alias("ch"))).alias("_b"))
    return best.select(group, F.col("_b.ch").alias("letter"), (-F.col("_b.n")).alias("n"))



def letter_histogram(df: DataFrame, key: str, text: str, texts_col: str = "n_texts") -> DataFrame:
    """Every letter over all texts: occurrences ``n``, texts holding it, and its share.

    ``key`` identifies a text. Per-(text, letter) counts are combined in the tasks, so a
    common letter is a hot key only for partial counts. The share divides by all letters
    of all texts (one row per distinct letter meets in the final window).
    """
    per_text = letter_counts(df, [key], text)
    hist = per_text.groupBy(F.col("_ch").alias("letter")).agg(
        F.sum("_n").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias(texts_col))
    return hist.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
