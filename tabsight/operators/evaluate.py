"""Classifier evaluation: accuracy, confusion counts and binary metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def d(name: str):
    return F.col(name).cast("double")


def accuracy(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: n_test, n_correct and their ratio (NULL when there is no row)."""
    out = df.agg(F.count(F.lit(1)).alias("n_test"),
                 F.count_if(F.col(actual) == F.col(predicted)).alias("n_correct"))
    return out.select("n_test", "n_correct",
                      F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"))


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts for every (actual, predicted) pair over the union of observed labels, zeros included."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    labels = df.select(F.col(actual).alias("l")).union(df.select(F.col(predicted).alias("l"))).distinct()
    grid = labels.select(F.col("l").alias("actual")).crossJoin(labels.select(F.col("l").alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def binary_metrics(df: DataFrame, positive: str, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """tp, tn, fp, fn with ``positive`` as the positive class, and accuracy, precision, recall, F1.

    Every ratio is NULL on a zero denominator; F1 is 2PR / (P + R), so NULL when tp = 0.
    """
    a_pos = F.col(actual) == F.lit(positive)
    p_pos = F.col(predicted) == F.lit(positive)
    c = df.agg(F.count(F.lit(1)).alias("n_test"),
               F.count_if(a_pos & p_pos).alias("tp"), F.count_if(~a_pos & ~p_pos).alias("tn"),
               F.count_if(~a_pos & p_pos).alias("fp"), F.count_if(a_pos & ~p_pos).alias("fn"))
    precision = F.try_divide(d("tp"), d("tp") + d("fp"))
    recall = F.try_divide(d("tp"), d("tp") + d("fn"))
    c = c.select("n_test", "tp", "tn", "fp", "fn",
                 F.try_divide(d("tp") + d("tn"), d("n_test")).alias("accuracy"),
                 precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("tp") > 0, F.try_divide(2 * F.col("precision") * F.col("recall"),
                                              F.col("precision") + F.col("recall")))
    return c.withColumn("f1", f1)
