"""Seed code tables used by lookups and data tests."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.session import read_table

# Seed tables: (table, code column, label column).
SEEDS = [
    ("payment_type_lookup", "payment_type", "description"),
    ("vendor_lookup", "vendor_id", "vendor_name"),
    ("ratecode_lookup", "ratecode_id", "ratecode_description"),
    ("trip_type_lookup", "trip_type", "trip_type_description"),
]


def load_seeds(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Save each seed as its own table below ``root``; return all codes as (seed, code, label)."""
    parts = []
    for name, code, label in SEEDS:
        path = os.path.join(root, name)
        read_table(spark, data_dir, name).write.mode("overwrite").parquet(path)
        parts.append(
            spark.read.parquet(path).select(
                F.lit(name).alias("seed"), F.col(code).cast("int").alias("code"), F.col(label).alias("label")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
