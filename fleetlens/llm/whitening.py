"""Whitening: vectors turned and scaled so that their components are uncorrelated and have variance 1.

Shifted Cholesky QR: a pass over the centred vectors sums their Gram matrix,
and solving against its Cholesky factor makes the columns nearly orthogonal.
Repeating this with the solved vectors leaves nothing to correct.  The factors'
product R has the singular values of the whole table, so only R, which is as
small as one vector is long, is decomposed in one place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table needs two or three passes; one with nearly dependent entries may need more.
MOST_PASSES = 8


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _solved(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangle, column after column."""
    out = np.empty_like(rows)
    for i in range(len(triangle)):
        out[:, i] = (rows[:, i] - out[:, :i] @ triangle[:i, i]) / triangle[i, i]
    return out


def _gram(vectors: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The summed products of all pairs of entries of the changed vectors."""
    def partial(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = change(_matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    parts = vectors.mapInArrow(partial, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    out = np.zeros((size, size))
    for i, j, x in parts.groupBy("i", "j").agg(F.sum("x")).collect():  # the square of a vector's length
        out[i, j] = x
    return out


def _factor(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """An upper triangle R with R'R = ``gram``, whose diagonal is raised a little where it must be."""
    size = len(gram)
    shift = 11 * (rows * size + size * (size + 1)) * np.finfo(float).eps / 2 * max(np.linalg.norm(gram, 2), np.finfo(float).tiny)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + min(shift, np.trace(gram)) * np.eye(size)).T


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``rows`` vectors: their exact ``sums`` by entry, and the components by falling variance.

    ``axes`` has a unit vector a column; ``explained`` is each component's share
    of the whole variance; ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity at most.
    """

    rows: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def _whitened(self, rows: np.ndarray) -> np.ndarray:
        return (rows - np.array(self.sums, float) / self.rows) @ (self.axes / np.sqrt(self.variances))

    def whitened(self, vector: Column | str) -> Column:
        """A usable vector's components (array of double), each with mean 0 and variance 1 over the fitted table."""
        @F.arrow_udf("array<double>")
        def change(vectors: pa.Array) -> pa.Array:
            return pa.array(list(self._whitened(_matrix(vectors))), pa.list_(pa.float64()))
        return change(vector)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there, holds only finite numbers and has the table's commonest length (of several, the greatest)."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    whole = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (lengths.length if lengths else 0))


def fit_whitening(vectors: DataFrame, *, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn at most ``components`` components from all rows, which must be ``usable``; None without variance.

    Each pass reads the table once and brings one number for each pair of
    entries to the driver.  Components without variance are left out.
    """
    column = vectors.select(F.col(vector).alias("v"))
    entries = column.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    if not entries:
        return None
    n, sums, size = entries[0].n, [r.s for r in entries], len(entries)
    mean, triangles, whole = np.array(sums, float) / n, [], np.eye(size)

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for triangle in triangles:
            rows = _solved(rows, triangle)
        return rows

    for step in range(MOST_PASSES):
        gram = _gram(column, size, orthogonal)
        if not gram.any():
            return None
        if step and np.abs(gram @ gram - gram).max() < 1e-12 * size:  # entries that depend on others leave zeros in the identity
            break
        if step < MOST_PASSES - 1:
            triangles.append(_factor(gram, n, shifted=step == 0))
            whole = triangles[-1] @ whole
    left, turn = np.linalg.eigh(gram)  # what the last pass measured, zeros of dependent entries included
    _, spread, axes = np.linalg.svd((turn * np.sqrt(np.maximum(left, 0))).T @ whole)
    found = np.flatnonzero(spread > spread[0] * 1e-12)[:components]
    axes, variances = axes[found].T, spread[found] ** 2 / n
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(found))])
    fitted = Whitening(n, sums, axes, variances, variances / (spread ** 2 / n).sum())
    error = np.abs(_gram(column, len(found), fitted._whitened) / n - np.eye(len(found))).max()
    return Whitening(n, sums, axes, variances, fitted.explained, float(error))
