"""Whitening of vectors by shifted Cholesky QR.

Only small Gram matrices leave the tasks.  Centred rows are made orthogonal by
solving them against a triangular factor of their Gram matrix; that is repeated
on the result, because one pass loses the small components of badly scaled data.
The first factors carry a small shift, so that they exist even where columns
depend on each other.  The product of all factors is the R of a QR decomposition,
and its singular vectors are the principal components, without ever squaring
the spread of the data as a plain covariance matrix does.

Vectors are whole numbers, so means and deviations are exact however large the
common offset of a column is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import stored
from tripflow.llm.vectors import matrix

#: Shares of the largest below which a singular value is rounding error.
NOISE = 1e-10

#: Larger components can't be summed up exactly over a large table.
LARGEST = 2.0**40


@dataclass
class Whitening:
    """What turns a vector into its whitened components."""

    count: int
    sums: np.ndarray
    #: A column for each component, divided by its standard deviation.
    projection: np.ndarray
    explained: np.ndarray

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """``count`` times the difference from the mean, exactly."""
        return self.count * points - self.sums

    def whitened(self, points: np.ndarray) -> np.ndarray:
        return self.deviations(points) / self.count @ self.projection


def fixed_point(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Components as whole numbers ``floor(scale * c) + offset``.

    Null for a vector that is null, holds null or non-finite components, or one
    beyond ``LARGEST``.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < LARGEST))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))


def _summed(points: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure(vectors)``, an array of a set size, over all batches of vectors."""

    def partial(batches):
        total = None
        for batch in batches:
            part = measure(matrix(batch.column("x"))).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = points.mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    # As many rows as the measure has cells, whatever the number of vectors.
    table = cells.orderBy("cell").toArrow()
    return table.column("value").to_numpy() if len(table) else np.zeros(width)


def orthogonal_factor(gram_of: Callable[[np.ndarray], np.ndarray], width: int, passes: int = 8) -> np.ndarray:
    """A factor R of centred data A, with A = QR and Q orthonormal.

    ``gram_of(R)`` gives the Gram matrix of A solved against R.  Directions in
    which the data don't vary get zero rows.
    """
    factor = np.eye(width)
    for _ in range(passes):
        gram = gram_of(factor)
        size = np.trace(gram)
        if not size > 0:
            return np.zeros((width, width))
        values, turn = np.linalg.eigh(gram)
        if (np.minimum(np.abs(values), np.abs(values - 1)) < 1e-9).all():
            break
        shift = 11 * width * (width + 1) * np.finfo(float).eps * size
        factor = np.linalg.cholesky(gram + shift * np.eye(width)).T @ factor
    return np.sqrt(np.maximum(values, 0))[:, None] * (turn.T @ factor)


def fit_whitening(points: DataFrame, most: int = 16) -> Whitening | None:
    """Learn from all rows of ``points`` (column ``x``, equally long arrays of longs); null without any."""
    first = points.first()
    if first is None:
        return None
    width = len(first["x"])
    totals = _summed(points, width + 1, lambda x: np.append(x.sum(0), len(x)), "long")
    count, sums = int(totals[-1]), totals[:-1]

    def gram_of(factor: np.ndarray) -> np.ndarray:
        def gram(x: np.ndarray) -> np.ndarray:
            rows = np.linalg.solve(factor.T, (count * x - sums).T / count)
            return rows @ rows.T

        return _summed(points, width * width, gram, "double").reshape(width, width)

    _, spread, directions = np.linalg.svd(orthogonal_factor(gram_of, width))
    real = np.flatnonzero(spread > NOISE * spread[0])[:most]
    variance = spread**2 / count
    return Whitening(count, sums, directions[real].T / np.sqrt(variance[real]), variance[real] / variance.sum() if len(real) else variance[real])


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``points`` is from the identity, at most."""
    width = model.projection.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        rows = model.whitened(x)
        return np.vstack([rows.T @ rows, rows.sum(0)])

    found = _summed(points, (width + 1) * width, moments, "double").reshape(width + 1, width) / model.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max(initial=0))


def whiten(table: DataFrame, most: int = 16) -> DataFrame:
    """The leading whitened components of every vector, by decreasing variance.

    Reads ``vec_id`` and ``x``, an array of longs (see :func:`fixed_point`), and
    returns a row for each vector and component: vec_id, component (from 1), n,
    deviation, whitened, explained and identity_error.  The components are fitted
    on each distinct vector once, n in all.  ``deviation`` is n squared times the
    squared distance from the mean, exact, and null where it exceeds a long;
    ``explained`` is the component's share of the variance; ``identity_error``
    says how far the whitened covariance is from the identity.

    Null and empty vectors are left out; where lengths differ, so are all but
    those of the most common length.  Repeated rows and null ids stay.  Without
    two different vectors there are no components and so no rows.
    """
    usable = table.where(F.size("x") > 0).select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = stored(usable.where(F.size("x") == (lengths["length"] if lengths else 0)), "vectors")
    points = stored(rows.select("x").distinct(), "points")
    model = fit_whitening(points, most)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.explained):
        return table.sparkSession.createDataFrame([], schema)
    error, width = identity_error(points, model), len(model.explained)

    def project(batches):
        for batch in batches:
            x = matrix(batch.column("x"))
            away = model.deviations(x)
            fits = (away.astype(np.float64) ** 2).sum(1) < 2.0**62
            exact = np.where(fits, (away * away).sum(1), 0)
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), width))),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * width, model.count)),
                pa.array(np.repeat(exact, width), mask=np.repeat(~fits, width)),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(x) * width, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
