"""Previews: first rows under a stated order, and head-then-sort replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (ascending, nulls first), numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one small merge,
    so no full sort of the table happens.
    """
    cols = order_by or df.columns
    ordering = [F.col(c).asc_nulls_first() for c in cols]
    top = df.orderBy(*ordering).limit(n)
    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def head_sorted(df: DataFrame, n: int, arrival_col: str, time_col: str) -> DataFrame:
    """Take the first ``n`` rows by arrival, then number them by ``time_col`` (ties by arrival).

    This is what a replaying producer does; it is not the ``n`` earliest trips.
    """
    first = df.orderBy(F.col(arrival_col).asc()).limit(n)
    w = Window.orderBy(F.col(time_col).asc_nulls_first(), F.col(arrival_col).asc())
    return first.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)
