"""Whitening of vectors by their principal components, found in passes over the distributed rows.

The covariance matrix is never formed.  A pass multiplies it with a narrow block of
directions: every task adds up X' (X Q) over its own centred rows, and Spark sums the small
products.  A Chebyshev polynomial of the covariance, applied by its recurrence, damps the
directions with small variance; orthogonalising and solving the projected problem
(Rayleigh-Ritz) follow, until the residuals certify the components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Directions that are iterated beside the wanted ones, to widen the gap to the damped rest.
GUARD = 16
# Highest degree of the polynomial, and how much it may favour the largest direction in one go.
DEGREE = 12
GROWTH = 1e10
# A component is certified when V q - e q is shorter than this, relative to the largest e.
TOLERANCE = 1e-13
# Variance below this share of the largest one is rounding noise.
NEGLIGIBLE = 1e-12


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, size)


def _summed(vectors: DataFrame, size: int, columns: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``part``, which turns some rows into a ``size`` x ``columns`` matrix.

    Tasks add up their own rows; one row per dimension reaches the driver.
    """
    names = [f"c{i}" for i in range(columns)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + part(_rows(batch, size))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, total.T)], ["row", *names])

    parts = vectors.select("x").mapInArrow(add, ", ".join(["row long", *(f"{n} {kind}" for n in names)]))
    rows = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).orderBy("row").collect()
    return np.array([row[1:] for row in rows])


@dataclass(frozen=True)
class Components:
    """Principal components of ``rows`` vectors of whole numbers with the given per-dimension ``sums``.

    ``directions`` has one unit vector per column, by falling ``variances``; ``total`` is the variance
    over all dimensions.  ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def fit_components(vectors: DataFrame, size: int, wanted: int, cycles: int = 200, seed: int = 0) -> Components:
    """The ``wanted`` directions of largest variance over all rows of ``vectors`` (``x``: ``size`` whole numbers).

    Fewer are returned if the rows vary in fewer directions; none for an empty table.  Every pass
    reads ``vectors`` again, so they should be a stored table.  Fails if the components are not
    certified after so many ``cycles``.
    """
    rows = vectors.count()
    if not rows or not size:
        return Components(rows, np.zeros(size, dtype=np.int64), np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    sums = _summed(vectors, size, 1, lambda x: x.sum(axis=0)[:, None], "long")[:, 0]
    mean = sums / rows
    total = float(_summed(vectors, size, 1, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None], "double").sum()) / rows

    def times_covariance(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(vectors, size, block.shape[1], product, "double") / rows

    width = min(size, wanted + GUARD)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    for _ in range(cycles):
        image = times_covariance(basis)
        projected = basis.T @ image
        variances, turn = np.linalg.eigh((projected + projected.T) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        kept = min(wanted, int((variances > NEGLIGIBLE * total).sum()))
        residual = np.linalg.norm(image - basis * variances, axis=0)[:kept]
        if (residual <= TOLERANCE * variances[0]).all():
            scale = np.sqrt(variances[:kept])
            whitened = (basis.T @ image)[:kept, :kept] / np.outer(scale, scale)
            error = float(np.abs(whitened - np.eye(kept)).max(initial=0))
            return Components(rows, sums, basis[:, :kept], variances[:kept], total, error)
        basis = np.linalg.qr(_damped(basis, image, variances, times_covariance))[0]
    raise RuntimeError(f"components not certified after {cycles} cycles")


def _damped(basis: np.ndarray, image: np.ndarray, variances: np.ndarray,
            times_covariance: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``basis``; ``image`` is the covariance times ``basis``.

    The polynomial stays small between 0 and the least variance in the basis and grows fast above.
    """
    top = variances[0]
    half = max(variances[-1], NEGLIGIBLE * top) / 2
    degree = int(np.clip(math.log(2 * GROWTH) / math.acosh(max(top / half - 1, 1 + 1e-9)), 2, DEGREE))
    first = scale = half / (top - half)
    before, now = basis, (image - half * basis) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times_covariance(now) - half * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def whitened(vectors: DataFrame, components: Components) -> DataFrame:
    """Adds ``whitened``: each row less the mean, along every component, over that component's deviation."""
    mean = components.sums / max(components.rows, 1)
    scaled = components.directions / np.sqrt(components.variances)
    count = scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_rows(batch, len(mean)) - mean) @ scaled
            offsets = np.arange(len(values) + 1, dtype=np.int32) * count
            yield batch.append_column("whitened", pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1))))

    schema = vectors.withColumn("whitened", F.lit(None).cast("array<double>")).schema
    return vectors.mapInArrow(project, schema)
