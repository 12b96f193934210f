"""Keeping one row per key.

``latest_per_key`` is an aggregation, not a window: ``max`` of a struct whose first
fields are the ordering is combined map-side, so a key with many copies never reaches
a single task as a group. NULL compares lowest inside a struct, which is the rule the
jobs need ("null and NaN lowest") once NaN has been turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators.reshape import qcol


def latest_per_key(df: DataFrame, keys: list, order: list, cols: list | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (compared left to right).

    NULL is lowest in every ordering field; NaN must already be NULL. Remaining ties are
    broken by the whole row, so exact repeats collapse and the choice is deterministic.
    """
    cols = list(cols or df.columns)
    compared = list(dict.fromkeys(c for c in [*order, *cols] if c not in keys))
    best = df.groupBy(*[qcol(k) for k in keys]).agg(
        F.max(F.struct(*[qcol(c).alias(f"c{i}") for i, c in enumerate(compared)])).alias("_best"))
    return best.select(*[qcol(c) if c in keys else F.col(f"_best.c{compared.index(c)}").alias(c) for c in cols])
