"""Means and probabilities under conditions, each from one aggregation.

An event or condition is a boolean column; NULL means that it is not known for a row. Conditions may overlap:
each is an aggregate of its own, so that many of them share one scan and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.operators.reshape import stat_name, to_long


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def conditional_mean(value, condition: Column) -> Column:
    """Aggregate: mean of ``value`` over the rows where the condition holds."""
    return F.avg(F.when(condition, F.col(value) if isinstance(value, str) else value))


def event_probability(event: Column) -> Column:
    """Aggregate: share of all rows with the event; rows where it is unknown count as without it."""
    return _ratio(F.count_if(event), F.count(F.lit(1)))


def conditional_probability(event: Column, condition: Column) -> Column:
    """Aggregate: share of the rows meeting the condition that also have the event; NULL without such rows."""
    return _ratio(F.count_if(event & condition), F.count_if(condition))


def class_odds_by_flag(df: DataFrame, flags: dict, label: str) -> DataFrame:
    """How often each class occurs with and without each flag.

    ``flags`` maps names to boolean columns; a row where a flag is NULL is left out for that flag. One row per
    (flag, class): the numbers of rows with and without the flag, whatever their class, the class's share of each, and
    the ratio of these shares. NULL on a zero denominator. Only one row per class is shuffled per task.
    """
    counts = [F.count_if(c if holds else ~c).alias(stat_name(name, str(holds)))
              for name, c in flags.items() for holds in (True, False)]
    wide = df.groupBy(label).agg(*counts)
    long = to_long(wide, [label], list(flags), {"n_both": "True", "n_other": "False"}, name_col="flag")
    totals = to_long(df.agg(*counts), [], list(flags), {"n_with": "True", "n_without": "False"}, name_col="flag")
    shares = long.join(totals, "flag").select(
        "flag", label, "n_with", "n_without", _ratio(F.col("n_both"), F.col("n_with")).alias("p_with"),
        _ratio(F.col("n_other"), F.col("n_without")).alias("p_without"))
    return shares.withColumn("ratio", _ratio(F.col("p_with"), F.col("p_without")))
