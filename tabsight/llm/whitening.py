"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Tasks sum their vectors and the scatter around their own mean, and Spark adds these up in a tree, so
that only one matrix of dimensions x dimensions reaches the driver. There a pivoted Cholesky
factor of the covariance is turned by one-sided Jacobi rotations until its columns are orthogonal: their
squared lengths are the eigenvalues and their directions the components, exact also for small eigenvalues.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

COMPONENTS = 8
MAX_SWEEPS = 60
#: Embeddings are compared on a grid of this many steps per unit, moved up so that all usual entries are positive.
GRID, OFFSET = 1024, 100_000
#: Entries from here on have no place on the grid and count like infinite ones.
LARGEST = 2.0 ** 40

_EPS = float(np.finfo(np.float64).eps)


#: Number, sums and scatter around the mean of some vectors; None for no vectors.
Moments = tuple[int, np.ndarray, np.ndarray] | None


@dataclass(frozen=True)
class Whitening:
    """``components`` has one unit column per component, ``variances`` the eigenvalues, ``total`` their sum over all."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def _add(a: Moments, b: Moments) -> Moments:
    if a is None or b is None:
        return b if a is None else a
    n, apart = a[0] + b[0], a[1] / a[0] - b[1] / b[0]
    return n, a[1] + b[1], a[2] + b[2] + np.outer(apart, apart) * (a[0] / n * b[0])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def vector_moments(vectors: DataFrame, column: str) -> Moments:
    """Moments of all vectors, which must have one length and no missing entries."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                sums = x.sum(axis=0)
                x -= sums / len(x)
                found = _add(found, (len(x), sums, x.T @ x))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)])], ["moments"])

    parts = vectors.select(column).mapInArrow(measure, "moments binary").rdd
    return parts.map(lambda row: pickle.loads(row.moments)).treeAggregate(None, _add, _add)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L L' = matrix (symmetric, no negative eigenvalue), one column per pivot, the largest rest first.

    Ends where the rest is rounding error, so the number of columns is the numerical rank.
    """
    rest, columns = matrix.copy(), []
    least = len(matrix) * _EPS * max(matrix.diagonal(), default=0.0)
    while len(columns) < len(matrix):
        k = int(np.argmax(rest.diagonal()))
        if rest[k, k] <= least:
            break
        columns.append(rest[:, k] / np.sqrt(rest[k, k]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[k, :] = rest[:, k] = 0.0
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor turned by plane rotations from the right until its columns are orthogonal, longest first."""
    rows, n = factor.shape
    turned = np.hstack([factor, np.zeros((rows, n % 2))])
    # A round turns disjoint pairs of columns at once; all pairs meet once a sweep, as players in a tournament.
    order, half = np.arange(n + n % 2), (n + 1) // 2
    for _ in range(MAX_SWEEPS):
        moved = False
        for _ in range(max(len(order) - 1, 0)):
            p, q = order[:half], order[half:][::-1]
            a, b = turned[:, p], turned[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            far = np.abs(ab) > _EPS * np.sqrt(rows) * np.sqrt(aa * bb)
            if far.any():
                moved = True
                slope = (bb - aa)[far] / (2 * ab[far])
                tan = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                cos = 1 / np.hypot(1.0, tan)
                sin = cos * tan
                turned[:, p[far]], turned[:, q[far]] = cos * a[:, far] - sin * b[:, far], sin * a[:, far] + cos * b[:, far]
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not moved:
            break
    return turned[:, np.argsort(-(turned * turned).sum(axis=0), kind="stable")][:, :n]


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """The strongest components of all vectors; fewer where the vectors span fewer dimensions, None without vectors."""
    found = vector_moments(vectors, column)
    if found is None:
        return None
    n, sums, scatter = found
    covariance = scatter / n
    turned = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    variances = (turned * turned).sum(axis=0)
    return Whitening(n, sums, turned / np.sqrt(variances), variances, float(covariance.trace()))


def whiten(vectors: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """The rows with ``whitened``, their components divided by the components' standard deviations."""
    mean, turn = fit.sums / fit.n, fit.components / np.sqrt(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch.column(column)) - mean) @ turn if batch.num_rows else np.zeros((0, turn.shape[1]))
            ends = pa.array(np.arange(len(found) + 1) * turn.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                                             [*batch.schema.names, "whitened"])

    kept = vectors.drop("whitened")
    return kept.mapInArrow(project, StructType([*kept.schema, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity; 0 without components."""
    found = vector_moments(whitened, "whitened")
    return 0.0 if found is None else float(np.abs(found[2] / found[0] - np.eye(len(found[1]))).max(initial=0.0))


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries below ``LARGEST`` and the most frequent length (the longer at a tie)."""
    finite = vectors.where(F.forall(column, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
                           & (F.size(column) > 0))  # NaN counts as above all numbers
    usual = finite.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(F.size(column) == (usual["size"] if usual else 0))


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per embedding and component; the embedding's entries are first set on the integer grid.

    ``deviation`` is exact in 64 bits and null beyond them. Rows with equal or null vec_id each stand for themselves.
    """
    table = finite_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    grid = table.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID) + OFFSET).alias("x"))
    fit = fit_whitening(grid, "x")
    if fit is None:
        fit = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = F.array(*[F.lit(int(s)).cast("long") for s in fit.sums]).cast("array<long>")
    n = F.lit(fit.n).cast("long")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = grid.withColumn("deviation", deviation)  # before the rows become one per component
    whitened = whiten(rows, "x", fit) if fit.n else rows.withColumn("whitened", F.array().cast("array<double>"))
    error = identity_error(whiten(grid, "x", fit)) if len(fit.variances) else 0.0
    shares = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances]).cast("array<double>")
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
