"""Whitening of embeddings by shifted CholeskyQR over distributed rows.

The centred rows are a tall matrix A that stays on the executors.  Each pass
sums the Gram matrix of its rows, whose Cholesky factor R makes them nearly
orthonormal: the next pass solves the rows against all factors found so far
and sums again.  The first factor belongs to a slightly shifted Gram matrix, so
that it exists however alike the columns are.  The product of the factors has
the singular values and right singular vectors of A, and those are the standard
deviations and principal directions of the data.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.staging import keep, read_table

SCALE = 256
COMPONENTS = 4
#: Passes after the first, shifted one.
REFINEMENTS = 2
#: Components with a smaller share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """Centre and principal components of a list of vectors."""

    n: int
    sums: np.ndarray
    #: One column for each component, of unit length.
    components: np.ndarray
    variances: np.ndarray
    #: Sum of the variances of all dimensions.
    total: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of variance 1 along the components."""
        return _centred(vectors, self.n, self.sums) @ self.components / np.sqrt(self.variances)


def whole_numbers(embedding: Column) -> Column:
    """Components times 256, rounded down; null if the vector or a component is missing or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; missing trailing components are 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width)
    table = np.zeros((len(vectors), width), flat.dtype)
    table[np.arange(width) < lengths[:, None]] = flat
    return table


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return vectors - sums / n


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Rows times the inverse of an upper triangular factor."""
    solved = np.empty_like(rows)
    for j in range(len(factor)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """Sum of ``part(rows)``, an array of fixed size, over all blocks of rows.

    Each task adds up its own blocks, and groups of tasks are added up before
    the driver adds what is left.
    """

    def added(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in parts:
            total = x if total is None else total + x
        if total is not None:
            data = np.ascontiguousarray(total, dtype).tobytes()
            yield pa.record_batch({"task": [zlib.crc32(data)], "part": pa.array([data], pa.binary())})

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(part(_matrix(batch.column("x"), width)) for batch in batches if batch.num_rows)

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(np.frombuffer(x.as_buffer(), dtype) for batch in batches for x in batch.column("part"))

    schema = "task long, part binary"
    parts = vectors.select("x").mapInArrow(of_rows, schema).repartition("task").mapInArrow(of_parts, schema)
    return sum(np.frombuffer(row["part"], dtype) for row in parts.collect())


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of the rows of ``vectors``, whose column ``x`` is an array of long.

    ``vectors`` is read several times, so it should be a stored table.  Missing
    trailing components count as 0.  Directions without variance are left out, so
    equal vectors have no component.  The result is None if there is no row.

    The driver holds a few matrices of dimension x dimension, never rows.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    counted = _summed(vectors, width, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
    sums, n = counted[:-1], int(counted[-1])

    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = _centred(x, n, sums)
        for factor in factors:
            rows = _solve(rows, factor)
        return (rows.T @ rows).ravel()

    total = 0.0
    for nth in range(1 + REFINEMENTS):
        square = _summed(vectors, width, gram, np.float64).reshape(width, width)
        if nth == 0:
            total = float(np.trace(square)) / n
            if total == 0:
                return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        factors.append(_cholesky(square, shifted=nth == 0))
    product = np.eye(width)
    for factor in factors:
        product = factor @ product
    _, deviations, directions = np.linalg.svd(product)
    variances = deviations**2 / n
    kept = variances[:components] > LEAST_VARIANCE * variances[0]
    return Whitening(n, sums, directions[:components][kept].T, variances[:components][kept], total)


def _cholesky(square: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R equal to a Gram matrix, shifted if need be."""
    shift = len(square) * np.finfo(float).eps * np.trace(square)
    added = shift if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(square + added * np.eye(len(square))).T
        except np.linalg.LinAlgError:  # columns are dependent, up to rounding
            added = max(shift, 10 * added)


def _deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sums of (n * x - sums)^2; null beyond the range of long."""
    reach = n * max(int(vectors.max(initial=0)), -int(vectors.min(initial=0))) + int(np.abs(sums).max())
    if reach**2 * vectors.shape[1] < 2**63:
        return pa.array(((n * vectors - sums) ** 2).sum(axis=1))
    exact = ((n * vectors.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector.

    ``vectors`` has ``vec_id`` and ``x``, an array of long; rows with null ``x``
    are left out, and other columns are ignored.  The components are fitted to
    each distinct vector once, so repeated rows don't pull them.

    The result has one row for each row and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum of (n * x - S)^2 over the dimensions, S being the sums of
    the distinct vectors; null beyond the range of long), ``whitened``,
    ``explained`` (the component's share of the total variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors
    is from the identity).  There are fewer components if fewer have variance.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    rows = vectors.where("x is not null").select(F.col("vec_id").cast("long"), "x")
    distinct = keep(rows.select("x").distinct(), "vectors")
    fit = fit_whitening(distinct, components)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, kept = fit.components.shape
    error = 0.0
    if kept:

        def square(x: np.ndarray) -> np.ndarray:
            white = fit.whiten(x)
            return (white.T @ white).ravel()

        covariance = _summed(distinct, width, square, np.float64).reshape(kept, kept) / fit.n
        error = float(np.abs(covariance - np.eye(kept)).max())
    explained = fit.variances / fit.total if kept else fit.variances

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            times = np.repeat(np.arange(len(x)), kept)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(times)),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(times), fit.n),
                    "deviation": _deviations(x, fit.n, fit.sums).take(pa.array(times)),
                    "whitened": fit.whiten(x).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(times), error),
                }
            )

    return rows.mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened coordinates of every usable embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return whiten(embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("x")))
