"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is factored by a pivoted Cholesky decomposition, whose triangular
factor already has its columns nearly sorted by length.  One-sided Jacobi
rotations then make these columns orthogonal: their squared lengths are the
eigenvalues, and the columns scaled to length one the components (Drmac and
Veselic, "New Fast and Accurate Jacobi SVD Algorithm", SIMAX 2008).

Vectors are first put on a grid of whole numbers, so that equal ones are
recognised and their sums are exact.  Each distinct vector counts once.  Spark
adds up the sums and the covariance; the driver only gets these, whose size
depends on the number of dimensions and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.executors import send_package
from trialscope.storage import cut_lineage

#: Grid steps in a distance of 1.
STEPS = 64
COMPONENTS = 16
#: Components that vary less than this, against the largest, are rounding errors of the covariance.
LEAST_VARIANCE = 1e-10
MAX_SWEEPS = 60


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f @ f.T`` equal to ``covariance``; a row permutation makes it lower triangular.

    It has as many columns as the covariance has rank.
    """
    size = len(covariance)
    factor, left, order = np.zeros((size, size)), np.diag(covariance).astype(float), np.arange(size)
    smallest = size * np.finfo(float).eps * left.max(initial=0.0)
    for k in range(size):
        at = k + int(left[order[k:]].argmax())
        order[[k, at]] = order[[at, k]]
        pivot, rest = order[k], order[k + 1:]
        if left[pivot] <= smallest:
            return factor[:, :k]
        factor[pivot, k] = np.sqrt(left[pivot])
        factor[rest, k] = (covariance[rest, pivot] - factor[rest, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated among each other until all are orthogonal.

    Each sweep meets every two columns once.  They are paired as in a
    round-robin tournament, so half as many pairs as columns turn at a time.
    """
    turned = factor.copy()
    columns = turned.shape[1]
    players = np.arange(columns + columns % 2)
    half = len(players) // 2
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in range(len(players) - 1):
            a, b = players[:half], players[half:][::-1]
            real = (a < columns) & (b < columns)
            a, b = a[real], b[real]
            one, two = turned[:, a], turned[:, b]
            first, second, both = (one * one).sum(0), (two * two).sum(0), (one * two).sum(0)
            worst = max(worst, float((np.abs(both) / np.sqrt(np.maximum(first * second, 1e-300))).max(initial=0.0)))
            safe = np.where(both == 0, 1.0, both)
            slope = (second - first) / (2 * safe)
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
            tangent = np.where(both == 0, 0.0, tangent)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, a], turned[:, b] = cosine * (one - tangent * two), cosine * (two + tangent * one)
            players[1:] = np.roll(players[1:], 1)
        if worst < 1e-15 * columns:
            break
    return turned


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: exact sums of ``n`` distinct vectors, and the components, largest first.

    ``directions`` has a component of length one in each row, ``variances`` their
    eigenvalues and ``explained`` their shares of the whole variance.
    ``identity_error`` is the largest difference between the whitened vectors'
    covariance, measured on all of them, and the identity matrix.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.sums / max(self.n, 1)) @ (self.directions / np.sqrt(self.variances)[:, None]).T

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """Each vector's exact squared distance from the mean, times ``n`` squared; null beyond a long."""
        own = grid.astype(np.int64) * self.n - self.sums
        rough = ((grid * self.n - self.sums) ** 2).sum(axis=1)
        return pa.array((own * own).sum(axis=1), mask=rough > 9.2e18)


def on_grid(vector: Column, kind: str) -> Column:
    """Whole steps below each entry, in the entries' own type, which holds them exactly."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast(kind))


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id, grid`` of the vectors without null or non-finite entries."""
    kind = vectors.select(F.col(embedding)).schema[0].dataType.elementType.simpleString()
    vector = F.col(embedding)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(F.col(vec_id).alias("vec_id"), on_grid(vector, kind).alias("grid"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _total(grids: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all vectors: one row for each task, added up in groups before the driver gets them."""
    def summed(part: Callable[[pa.Array], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (part(batch.column(0)) for batch in batches if len(batch))
            first = next(parts, None)
            if first is not None:
                yield pa.RecordBatch.from_pydict({"total": [reduce(np.add, parts, first)]})
        return run

    def added(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1).sum(axis=0)

    totals = grids.mapInArrow(summed(lambda column: measure(_matrix(column))), f"total array<{kind}>")
    groups = totals.repartition(isqrt(grids.rdd.getNumPartitions()) + 1)
    return added(groups.mapInArrow(summed(added), totals.schema).toArrow()["total"].combine_chunks())


def fit(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", embedding: str = "embedding") -> Whitening | None:
    """The whitening of all distinct vectors of the most frequent length; None if there are none with entries.

    There are fewer components than asked for if the vectors vary in fewer
    directions: none at all for a single distinct vector.
    """
    send_package(vectors.sparkSession)
    grids = cut_lineage(_usable(vectors, vec_id, embedding).where(F.size("grid") > 0).select("grid").distinct())
    lengths = grids.groupBy(F.size("grid").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return None
    size, n = lengths
    grids = grids.where(F.size("grid") == size)
    sums = _total(grids, lambda grid: grid.astype(np.int64).sum(axis=0), "long")
    mean = sums / n

    def scatter(grid: np.ndarray) -> np.ndarray:
        centred = grid - mean
        return (centred.T @ centred).ravel()

    covariance = _total(grids, scatter, "double").reshape(size, size) / n
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (turned * turned).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max(initial=0.0)]
    directions = (turned[:, order] / np.sqrt(variances[order])).T
    directions *= np.sign(directions[np.arange(len(order)), np.abs(directions).argmax(axis=1)])[:, None]
    model = Whitening(n, sums, directions, variances[order], variances[order] / max(np.trace(covariance), 1e-300))
    if not len(order):
        return model

    def measured(grid: np.ndarray) -> np.ndarray:
        white = model.whitened(grid)
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    k = len(order)
    found = _total(grids, measured, "double") / n
    error = np.abs(found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:]) - np.eye(k)).max()
    return Whitening(n, sums, directions, model.variances, model.explained, float(error))


def whiten(vectors: DataFrame, model: Whitening | None, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector and component, numbered from 1: ``whitened`` is its whitened value.

    Vectors that are null, hold null or non-finite entries, or have another length
    than the fitted ones are left out.  Repeated rows stay repeated; a null id stays
    null.  ``n``, ``explained`` and ``identity_error`` are those of the model, and
    ``deviation`` is the vector's exact squared distance from the mean, times ``n``
    squared, in grid steps (null where a long cannot hold it).
    """
    send_package(vectors.sparkSession)
    rows = _usable(vectors, vec_id, embedding)
    schema = (f"vec_id {rows.schema[0].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            grid, each = _matrix(batch.column(1)), np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(each), model.n)), model.deviations(grid).take(pa.array(each)),
                pa.array(model.whitened(grid).ravel()), pa.array(np.tile(model.explained, len(batch))),
                pa.array(np.full(len(each), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("grid") == len(model.sums)).mapInArrow(run, schema)
