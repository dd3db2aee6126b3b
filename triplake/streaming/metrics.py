"""Windowed ride metrics and the keyed metric sink.

``tumbling_metrics`` is a plain grouped aggregate over ``window()``; on a stream
it keeps one state row per (window, location). With ``late="drop"`` it declares
a watermark so windows close and their state is dropped; with ``late="keep"``
every event counts, as a batch over the whole topic would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators.merge import finish_upsert, upsert_table
from triplake.sources.tables import path_has_data


def with_event_time(df: DataFrame, ms_col: str, out_col: str = "event_time", delay: str | None = "5 seconds") -> DataFrame:
    """Event time (UTC timestamp) from epoch milliseconds, optionally with a watermark."""
    out = df.withColumn(out_col, F.timestamp_millis(F.col(ms_col)))
    return out.withWatermark(out_col, delay) if delay else out


def tumbling_metrics(
    df: DataFrame,
    time_col: str,
    location_col: str,
    distance_col: str = "trip_distance",
    amount_col: str = "total_amount",
    size: str = "10 minutes",
    out_location: str | None = None,
) -> DataFrame:
    """Per half-open, epoch-aligned window and location: trips, mean distance, revenue."""
    loc = out_location or location_col
    return df.groupBy(F.window(F.col(time_col), size).alias("w"), F.col(location_col).alias(loc)).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.avg(distance_col).alias("avg_distance"),
        F.sum(amount_col).alias("total_revenue"),
    ).select(F.col("w.start").alias("window_start"), loc, "num_trips", "avg_distance", "total_revenue")


class MetricSink:
    """A keyed metric table: one current row per (window_start, location).

    Each applied batch replaces the stored rows with equal keys and inserts the
    rest, so applying a batch twice, or replaying one after a restart, leaves the
    table unchanged. Stored by window day, so an update rewrites only the days it
    touches.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.keys = keys

    def apply(self, batch: DataFrame, batch_id: int | None = None) -> None:
        rows = batch.withColumn("_day", F.to_date(F.col("window_start")))
        upsert_table(self.spark, self.path, rows, self.keys, "_day", self.path + "_stage")

    def apply_in_order(self, updates: DataFrame, order: str) -> None:
        """Apply many batches at once, told apart by the column ``order``.

        One after the other, each would replace the rows of the last, so only the newest row of each key
        is written.
        """
        rest = [c for c in updates.columns if c not in (*self.keys, order)]
        newest = updates.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), order).alias("row"))
        self.apply(newest.select(*self.keys, "row.*"))

    def finish(self) -> None:
        """Complete an update that was cut short. Only the table's writer may call it; ``apply`` does so first."""
        finish_upsert(self.spark, self.path, "_day", self.path + "_stage")

    def read(self) -> DataFrame:
        """The stored rows; reading never changes the table."""
        if not path_has_data(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path).drop("_day")
