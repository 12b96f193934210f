"""Model-ready vectors: a fitted encoder is a stored table, one row per position of the vector.

Fitting finds what each column needs (median and bounds, or values and most frequent
value); applying reads only that table, so rows that arrive later get vectors that mean
the same. The encoder has as many rows as a vector has entries, so it fits
wherever a row does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.operators.clean import _x, median_values
from tabsight.operators.profile import column_kind
from tabsight.operators.reshape import qcol, stat_name, to_long


def fit_encoder(df: DataFrame, cols: list) -> DataFrame:
    """(position, column_name, value, fill, low, high), positions from 0 in the order of ``cols``.

    A numeric column has one row: the median that fills its gaps, and its bounds. A text column has one row per distinct
    value in code-point order; ``fill`` is 1 for the most frequent value (ties to the smallest), else 0. A column without
    any value has no row.
    """
    kinds = {f.name: column_kind(f.dataType) for f in df.schema.fields}
    numbers = [c for c in cols if kinds[c] == "numeric"]
    texts = [c for c in cols if kinds[c] == "categorical"]
    parts = []
    if numbers:
        bounds = df.agg(*[f(_x(c)).alias(stat_name(c, name)) for c in numbers for f, name in ((F.min, "low"), (F.max, "high"))])
        bounds = to_long(bounds, [], numbers, {"low": "low", "high": "high"})
        medians = median_values(df, numbers)
        medians = to_long(medians.select(*[qcol(c).alias(stat_name(c, "fill")) for c in numbers]), [], numbers, {"fill": "fill"})
        parts.append(bounds.join(medians, "column_name").where("low IS NOT NULL")
                     .select("column_name", F.lit(None).cast("string").alias("value"), "fill", "low", "high"))
    if texts:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).alias("value")) for c in texts])
        counts = df.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("column_name", "value").count()
        common = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("count")).alias("n"), "value"))["value"].alias("_common"))
        parts.append(counts.join(common, "column_name").select(
            "column_name", "value", (F.col("value") == F.col("_common")).cast("double").alias("fill"),
            F.lit(0.0).alias("low"), F.lit(1.0).alias("high")))
    found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    place = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    rows = found.agg(F.sort_array(F.collect_list(F.struct(place.alias("_place"), "value", "column_name", "fill", "low", "high"))).alias("_rows"))
    return rows.select(F.posexplode("_rows").alias("position", "_r")).select(
        "position", *[F.col("_r")[c].alias(c) for c in ("column_name", "value", "fill", "low", "high")])


def _one_hot(state: Column, value: Column) -> Column:
    return F.transform(state, lambda e: (e["value"] == value).cast("double"))


def encode_rows(df: DataFrame, encoder: DataFrame, out: str = "features") -> DataFrame:
    """``df`` with ``out``, the vector of each row: numbers scaled to [0, 1] (0 for a constant column), text one-hot.

    Numbers outside the fitted bounds fall outside [0, 1]; text that the encoder has not seen gives no 1.
    """
    found = encoder.select("position", "column_name", F.col("value").isNotNull().alias("text")).groupBy("column_name", "text").agg(
        F.min("position").alias("first")).orderBy("first").collect()  # one row per column
    entry = lambda c: F.when(F.col("column_name") == c, F.struct("position", "value", "fill", "low", "high"))
    state = encoder.agg(*[F.sort_array(F.collect_list(entry(r.column_name))).alias(stat_name(r.column_name, "e")) for r in found])
    parts = []
    for r in found:
        state_of, column = qcol(stat_name(r.column_name, "e")), qcol(r.column_name)
        if r.text:
            common = F.filter(state_of, lambda e: e["fill"] == 1)[0]["value"]
            parts.append(_one_hot(state_of, F.coalesce(column, common)))
        else:
            e = state_of[0]
            x = F.coalesce(_x(r.column_name), e["fill"])
            parts.append(F.array(F.when(e["high"] == e["low"], F.lit(0.0)).otherwise((x - e["low"]) / (e["high"] - e["low"]))))
    features = F.concat(*parts) if parts else F.array().cast("array<double>")
    return df.crossJoin(F.broadcast(state)).select(*[qcol(c) for c in df.columns if c != out], features.alias(out))  # one row of state
