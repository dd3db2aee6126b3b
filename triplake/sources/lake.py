"""The trip lake: monthly Parquet files per service.

Writers use ``key=value`` folders so Spark prunes partitions; the reader also
accepts bare ``<service>/<year>/<month>`` folders through recursive lookup.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.schemas import Service
from triplake.session import list_dirs, path_exists


def read_lake(spark: SparkSession, root: str, svc: Service, year: int | None = None) -> DataFrame:
    """Every Parquet file below ``root/<service>`` (and ``year`` when given).

    The year selects folders, not rows: trips with stray pickup dates stay in.
    """
    base = os.path.join(root, svc.name)
    if year is not None:
        hive = os.path.join(base, f"year={year}")
        path = hive if path_exists(spark, hive) else os.path.join(base, str(year))
    else:
        path = base
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def write_lake(df: DataFrame, root: str, svc: Service) -> None:
    """Write typed rows under ``root/<service>/year=Y/month=M``, replacing only those months."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(os.path.join(root, svc.name))
    )


def empty_month(spark: SparkSession, root: str, svc: Service, year: int, month: int) -> None:
    """Leave a month of the lake without rows."""
    schema = ", ".join(f"{c} {kind}" for c, kind in svc.columns) + ", filename string"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(root, svc.name, f"year={year}", f"month={month}"))


def lake_years(spark: SparkSession, root: str, svc: Service) -> set[int]:
    """The years that a service has folders for."""
    return {int(name[5:]) for name in list_dirs(spark, os.path.join(root, svc.name)) if name.startswith("year=")}
