"""Threshold labels and their 0/1 encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_label(c, threshold: float = 200, above: str = "RICH", below: str = "POOR") -> Column:
    """``above`` when the value is strictly greater than ``threshold``, else ``below``.

    Exactly the threshold, NULL and NaN all give ``below``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (c > F.lit(threshold)), F.lit(above)).otherwise(F.lit(below))


def encode_label(c, positive: str = "RICH") -> Column:
    """1 for the positive label, 0 for anything else (NULL included)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit(positive)).cast("int")
