"""Vectors rounded down to a fixed grid, so that sums and products of them are exact integers."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256  # grid steps in a unit


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The integer vectors of a packed column, one in each row."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.int64).reshape(len(values), -1)


def on_grid(vectors: DataFrame, vector_col: str, keep: dict[str, str]) -> tuple[DataFrame, int]:
    """Round every usable vector down to the grid.

    Returns a frame and the vectors' length. The frame has the columns of ``keep`` (name to SQL
    expression) and ``x``, the vector's integers packed as bytes. Null and empty vectors are left
    out, and so are those of another length than most, those that hold a null or non-finite number,
    and those with a number so large that an inner product might not fit 64 bits. Without any usable
    vector the length is 0.
    """
    rows = vectors.select(*[F.expr(e).alias(c) for c, e in keep.items()], F.col(vector_col).cast("array<double>").alias("x"))
    lengths = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths[0] if lengths else 0
    most = math.isqrt((1 << 62) // max(1, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(batch.column("x").value_lengths().fill_null(0).to_numpy() == length))
            if not batch.num_rows or not length:
                continue
            values = np.floor(STEPS * batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            good = (np.abs(values) <= most).all(axis=1)  # false for NaN, which also stands for null
            packed = pa.array([v.tobytes() for v in values[good].astype(np.int64)], pa.binary())
            kept = batch.filter(pa.array(good))
            yield pa.record_batch([*[kept.column(c) for c in keep], packed], [*keep, "x"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "x"] + ["x binary"])
    return rows.mapInArrow(run, schema), length
