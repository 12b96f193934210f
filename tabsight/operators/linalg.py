"""Linear algebra over tables.

Least squares and numerical rank use a tall-skinny QR (TSQR; Demmel, Grigori, Hoemmen
and Langou, 2012): every task reduces its rows of ``[X | y]`` to a small triangular
factor per group, the factors of a group are merged, and only its final
``(d+1) x (d+1)`` factor is decomposed. X^T X is never formed, so rank
deficiency is detected as reliably as by an SVD of X itself. Thousands of groups are
factored and solved by one NumPy call each, and a task holds one batch and a bounded number of
factors. The driver never sees a row, and a large group's rows are reduced before they are shuffled.

Matrix powers use a coordinate (i, j, value) table and joins on the inner index, with
repeated squaring; 64-bit overflow raises under ANSI mode instead of wrapping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions.cleaning import all_present
from tabsight.operators.reshape import qcol

EPS = float(np.finfo(np.float64).eps)
# rows of one group that a single small factorisation takes
BLOCK_ROWS = 32
# factor rows that a task holds for its groups before it hands them on
HELD_ROWS = 100_000


def _factors(groups: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple:
    """Per group (0, 1, ... in any order) an upper triangular factor of its rows, as many rows as columns, and its count.

    Groups are cut into blocks of equal height, filled up with zero rows, and all blocks are factored by one call; this
    repeats on the factors until each group has one.
    """
    width, n_groups = rows.shape[1], int(groups.max()) + 1
    totals = np.bincount(groups, weights=counts, minlength=n_groups).astype(np.int64)
    while True:
        order = np.argsort(groups, kind="stable")
        groups, rows = groups[order], rows[order]
        sizes = np.bincount(groups, minlength=n_groups)
        blocks = -(-sizes // BLOCK_ROWS)
        place = np.arange(len(groups)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        stacked = np.zeros((int(blocks.sum()), max(BLOCK_ROWS, width), width))
        stacked[(np.cumsum(blocks) - blocks)[groups] + place // BLOCK_ROWS, place % BLOCK_ROWS] = rows
        small = np.linalg.qr(stacked, mode="r")
        if len(small) == n_groups:
            return small, totals
        rows, groups = small.reshape(-1, width), np.repeat(np.repeat(np.arange(n_groups), blocks), width)


def _reduced(pdf: pd.DataFrame, by: list, names: list) -> pd.DataFrame:
    """The rows of every group replaced by its factor; the group's row count sits on the factor's first row."""
    groups = pdf.groupby(by, dropna=False, sort=False).ngroup().to_numpy() if by else np.zeros(len(pdf), dtype=np.int64)
    small, totals = _factors(groups, pdf[names].to_numpy(dtype=np.float64), pdf["n"].to_numpy())
    width = len(names)
    out = pd.DataFrame(small.reshape(-1, width), columns=names)
    out["n"] = np.where(np.arange(len(out)) % width == 0, np.repeat(totals, width), 0)
    first = np.unique(groups, return_index=True)[1]
    for c in by:
        out[c] = pdf[c].take(np.repeat(first, width)).array
    return out[pdf.columns]


def _fold(batches: Iterator[pd.DataFrame], by: list, names: list) -> Iterator[pd.DataFrame]:
    """One factor per group for a task's rows, or several when the task has very many groups."""
    held = None
    for pdf in batches:
        if len(pdf):
            held = _reduced(pdf if held is None else pd.concat([held, pdf], ignore_index=True), by, names)
            if len(held) > HELD_ROWS:
                yield held
                held = None
    if held is not None:
        yield held


def _whole_groups(batches: Iterator[pd.DataFrame], by: list, names: list) -> Iterator[pd.DataFrame]:
    """One factor per group of rows that come sorted by group; holds a batch and the last group's factor."""
    held = None
    for pdf in batches:
        if len(pdf):
            held = _reduced(pdf if held is None else pd.concat([held, pdf], ignore_index=True), by, names)
            if len(held) > len(names):
                yield held.iloc[:-len(names)]
                held = held.iloc[-len(names):]
    if held is not None:
        yield held


def _solved(factors: pd.DataFrame, by: list, names: list, features: list, with_target: bool) -> pd.DataFrame:
    """Weights, rank and row count of each group, one row per feature, all groups at once."""
    width, d = len(names), len(features)
    r = factors[names].to_numpy(dtype=np.float64).reshape(-1, width, width)
    n = factors["n"].to_numpy().reshape(-1, width).sum(axis=1)
    u, s, vt = np.linalg.svd(r[:, :d, :d])
    kept = s > (np.maximum(n, d) * EPS * s.max(axis=1))[:, None]
    if with_target:
        inverse = np.divide(1.0, s, out=np.zeros_like(s), where=kept)
        turned = inverse[:, :, None] * (u.transpose(0, 2, 1) @ r[:, :d, d:])
        weights = np.where(n[:, None] > 0, (vt.transpose(0, 2, 1) @ turned)[:, :, 0], np.nan)
    else:
        weights = np.full((len(n), d), np.nan)
    out = pd.DataFrame({"feature": np.tile(np.array(features, dtype=object), len(n)), "weight": weights.ravel(),
                        "rank": np.repeat(kept.sum(axis=1), d).astype(np.int32), "n_rows": np.repeat(n, d)})
    for c in by:
        out[c] = factors[c].iloc[::width].take(np.repeat(np.arange(len(n)), d)).array
    return out


def least_squares(df: DataFrame, cols: list, target: str, by: list = (), names: list | None = None) -> DataFrame:
    """Minimum-norm least-squares weights of ``target`` on ``cols`` without intercept, per group.

    Rows with any missing or NaN value are left out. Singular values at or below
    ``max(n, d) * eps * largest`` count as zero, as in NumPy's ``lstsq``/``pinv``
    defaults. One row per (group, feature): weight, rank and n_rows.
    """
    return _fit(df, cols, target, by, names)


def matrix_rank(df: DataFrame, cols: list, by: list = ()) -> DataFrame:
    """Numerical rank of the matrix of complete rows of ``cols`` (per group), with its row count."""
    out = _fit(df, cols, None, by, None)
    return out.groupBy(*by).agg(F.first("n_rows").alias("n_rows"), F.first("rank").alias("rank"))


def _fit(df, cols, target, by, names):
    by, features = list(by), list(names or cols)
    value_cols = list(cols) + ([target] if target else [])
    vnames = [f"v{j}" for j in range(len(value_cols))]
    rows = df.where(all_present(*value_cols)).select(
        *[qcol(b) for b in by], *[qcol(c).cast("double").alias(v) for c, v in zip(value_cols, vnames)],
        F.lit(1).cast("long").alias("n"))
    keys = [rows.schema[b] for b in by]
    schema = T.StructType(keys + [T.StructField("feature", T.StringType()), T.StructField("weight", T.DoubleType()),
                                  T.StructField("rank", T.IntegerType()), T.StructField("n_rows", T.LongType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _fold(batches, by, vnames)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for factors in _whole_groups(batches, by, vnames):
            yield _solved(factors, by, vnames, features, target is not None)[schema.fieldNames()]

    factors = rows.mapInPandas(fold, rows.schema)
    if by:
        return factors.repartition(*[qcol(b) for b in by]).sortWithinPartitions(*[qcol(b) for b in by]).mapInPandas(solve, schema)
    # a table without rows has no factor, so add a zero row that counts nothing
    zero = df.sparkSession.createDataFrame([tuple([0.0] * len(vnames) + [0])], rows.schema)
    return factors.unionByName(zero).repartition(1).mapInPandas(solve, schema)


def clean_cells(cells: DataFrame, matrix: str = "matrix_id", row: str = "row_idx", col: str = "col_idx",
                value: str = "value") -> DataFrame:
    """Coordinate entries with exact repeats removed and remaining entries of one cell added up."""
    return (cells.select(matrix, row, col, value).distinct()
            .groupBy(matrix, row, col).agg(F.sum(value).alias(value)))


def matmul(a: DataFrame, b: DataFrame, matrix: str = "matrix_id", row: str = "row_idx",
           col: str = "col_idx", value: str = "value") -> DataFrame:
    """Product of sparse coordinate matrices per ``matrix`` id; zero entries are dropped."""
    left = a.select(F.col(matrix).alias("_m"), F.col(row).alias("_i"), F.col(col).alias("_k"),
                    F.col(value).alias("_a"))
    right = b.select(F.col(matrix).alias("_m"), F.col(row).alias("_k"), F.col(col).alias("_j"),
                     F.col(value).alias("_b"))
    prod = left.join(right, ["_m", "_k"]).groupBy("_m", "_i", "_j").agg(F.sum(F.col("_a") * F.col("_b")).alias("_v"))
    return prod.where(F.col("_v") != 0).select(F.col("_m").alias(matrix), F.col("_i").alias(row),
                                               F.col("_j").alias(col), F.col("_v").alias(value))


def identity(sizes: DataFrame, matrix: str = "matrix_id", size: str = "size", row: str = "row_idx",
             col: str = "col_idx", value: str = "value") -> DataFrame:
    diag = sizes.select(matrix, F.explode(F.sequence(F.lit(0).cast("long"), F.col(size) - 1)).alias("_d"))
    return diag.select(matrix, F.col("_d").alias(row), F.col("_d").alias(col), F.lit(1).cast("long").alias(value))


def matrix_power(cells: DataFrame, exponent: int, matrix: str = "matrix_id", size: str = "size",
                 row: str = "row_idx", col: str = "col_idx", value: str = "value") -> DataFrame:
    """A^exponent of every matrix (exponent >= 0) by repeated squaring; nonzero entries only."""
    if exponent < 0:
        raise ValueError("exponent must be >= 0")
    base = clean_cells(cells, matrix, row, col, value).where(F.col(value) != 0)
    if exponent == 0:
        sizes = cells.groupBy(matrix).agg(F.max(size).alias(size))
        return identity(sizes, matrix, size, row, col, value)
    result = None
    e = exponent
    while e:
        if e & 1:
            result = base if result is None else matmul(result, base, matrix, row, col, value)
        e >>= 1
        if e:
            base = matmul(base, base, matrix, row, col, value)
    return result


def matrix_power_sweep(cells: DataFrame, max_exponent: int, matrix: str = "matrix_id", row: str = "row_idx",
                       col: str = "col_idx", value: str = "value") -> DataFrame:
    """A^1 .. A^max_exponent, each the product of the one before with A; adds ``exponent``."""
    a = clean_cells(cells, matrix, row, col, value).where(F.col(value) != 0)
    powers = [a]
    for _ in range(2, max_exponent + 1):
        powers.append(matmul(powers[-1], a, matrix, row, col, value))
    out = None
    for e, p in enumerate(powers, start=1):
        p = p.select(matrix, F.lit(e).alias("exponent"), row, col, value)
        out = p if out is None else out.unionByName(p)
    return out
