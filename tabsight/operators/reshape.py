"""Reshaping wide one-row-per-group aggregates into long one-row-per-column tables.

Statistics over many columns are computed in one wide ``agg`` (one scan, one partial
and one final aggregation) and turned into rows afterwards with ``inline``; this keeps
NULL statistics, unlike SQL UNPIVOT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stat_name(column: str, stat: str) -> str:
    return f"{column}\u0001{stat}"


def to_long(wide: DataFrame, by: list, columns: list, stats: dict, name_col: str = "column_name",
            extra: dict | None = None) -> DataFrame:
    """One row per (group, column) from a wide aggregate.

    ``stats`` maps each output field to the wide-column suffix holding it; ``extra``
    maps output fields to expressions of the column name (e.g. a position).
    """
    extra = extra or {}
    structs = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias(name_col)]
        for out, spec in extra.items():
            fields.append((spec(c, i) if callable(spec) else spec).alias(out))
        for out, suffix in stats.items():
            fields.append(F.col(f"`{stat_name(c, suffix)}`").alias(out))
        structs.append(F.struct(*fields))
    return wide.select(*[F.col(b) for b in by], F.inline(F.array(*structs)))


def qcol(name: str) -> Column:
    """A column reference that tolerates any character in the name."""
    return F.col("`" + name.replace("`", "``") + "`")
