"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The directions of greatest variance are found without a covariance matrix. A block of trial
directions is multiplied by it in passes over the distributed vectors: each task centres its
vectors, projects them and projects them back. A Chebyshev polynomial of those products damps every
direction below the block's own, QR keeps the rest apart, and a Rayleigh-Ritz step turns them into
components. This repeats until the products themselves certify the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.grid_vectors import matrix, on_grid
from triplake.llm.tables import staged

GUARDS = 28  # directions iterated beside the wanted ones: the more, the fewer passes
DEGREE = 16  # of the polynomial: passes between two Rayleigh-Ritz steps
CERTAIN = 1e-13  # largest residual of a component, as a share of the first one's variance
NO_VARIANCE = 1e-12  # a component whose share of the first one's variance is this small has none but rounding errors
ROUNDING = 1e-9  # a residual below this share that no longer falls has reached the limit of double precision


class Whitening(NamedTuple):
    """What whitening needs to know of the distinct vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one unit vector in each column, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float


def add_up(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum an array that ``measure`` computes from blocks of vectors over the whole table.

    A task sends one number for each entry of the array, however many vectors it reads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [measure(matrix(b.column(0))) for b in batches if b.num_rows]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    sums = points.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("place")["value"].to_numpy()


def principal_components(product: Callable[[np.ndarray], np.ndarray], length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (in columns) and eigenvalues of the ``wanted`` greatest eigenvalues.

    ``product`` multiplies a block of vectors by the positive semi-definite matrix in question.
    """
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(length, min(length, wanted + GUARDS))))[0]
    before = np.inf
    while True:
        image = product(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = values[0]
        if top <= 0:
            return block[:, :wanted], np.zeros(wanted)
        residual = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max() / top
        if residual <= CERTAIN or (residual <= ROUNDING and residual > before / 2):
            return block[:, :wanted], np.where(values[:wanted] > NO_VARIANCE * top, values[:wanted], 0)
        before = residual
        # Chebyshev polynomials stay small between 0 and the block's least value and grow fast above it.
        half = max(values[-1], 1e-6 * top) / 2
        ratio = first = half / (top - half)
        last, now = block, (image - half * block) * (ratio / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - ratio)
            last, now = now, (product(now) - half * now) * (2 * following / half) - last * (ratio * following)
            ratio = following
        block = np.linalg.qr(now)[0]


def fit_whitening(vectors: DataFrame, components: int = 4, vector_col: str = "embedding") -> Whitening | None:
    """Find the components of greatest variance of the distinct vectors; None without any vector.

    Vectors are rounded down to the grid first, see :func:`triplake.llm.grid_vectors.on_grid` for
    those left out. Each distinct vector counts once, so copies don't pull the components. Only sums
    with one entry for each number of the block of directions reach the driver.
    """
    points, length = on_grid(vectors, vector_col, {})
    if not length:
        return None
    points = staged(points.distinct(), "distinct-vectors")
    counted = add_up(points, lambda x: np.concatenate([[len(x)], x.sum(0)]), "long")
    if not len(counted):
        return None
    n, sums = int(counted[0]), counted[1:]
    centre = sums / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            own = x - centre
            return (own.T @ (own @ block)).ravel()

        return add_up(points, part).reshape(block.shape) / n

    total = float(add_up(points, lambda x: np.array([((x - centre) ** 2).sum()]))[0]) / n
    found, variances = principal_components(product, length, min(components, length))
    # One more pass measures the covariance of the whitened vectors.
    scale = found[:, variances > 0] / np.sqrt(variances[variances > 0])
    error = np.abs(scale.T @ product(scale) - np.eye(scale.shape[1])).max(initial=0) if scale.size else 0.0
    return Whitening(n, sums, found, variances, total, float(error))


def square_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact squared length of ``n * x - sums`` for each row; None where it doesn't fit 64 bits."""
    if (float(n) * np.abs(x).max(initial=0) + np.abs(sums).max()) ** 2 * x.shape[1] < 2.0**62:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((x.astype(object) * n - sums.astype(object)) ** 2).sum(1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every usable vector on the components, each scaled to a variance of one.

    Returns one row per usable input row, repeated ids and null ids included: the id, ``deviation``
    (the exact squared distance from the mean, times the squared number of distinct vectors; null if
    it doesn't fit 64 bits) and ``whitened``, with a null for a component without variance. Other
    columns are ignored.
    """
    points, _ = on_grid(vectors, vector_col, {"id": f"`{id_col}`"})
    centre = model.sums / model.n
    varied = model.variances > 0
    scale = model.components / np.sqrt(np.where(varied, model.variances, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                values = (x - centre) @ scale
                flat = pa.array(values.ravel(), mask=np.tile(~varied, len(x)))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]), flat)
                yield pa.record_batch([batch.column(0), pa.array(square_deviations(x, model.n, model.sums), pa.int64()), lists], ["id", "deviation", "whitened"])

    schema = f"id {points.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>"
    return points.mapInArrow(run, schema).withColumnRenamed("id", id_col)
