"""Table writers: partitioned and clustered Parquet, catalog tables with save modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.session import list_dirs


def partition_value(time_col: str, grain: str):
    """Partition expression for a time column: its day or the first day of its month."""
    if grain == "day":
        return F.to_date(F.col(time_col))
    if grain == "month":
        return F.trunc(F.col(time_col), "month")
    raise ValueError(f"grain must be day or month, not {grain!r}")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    cluster_by: list[str],
    mode: str = "overwrite",
    observe=None,
) -> None:
    """Write one folder per ``partition_col`` value with rows sorted by ``cluster_by`` inside.

    Range partitioning on (partition, cluster columns, row hash) splits a hot value
    over several tasks, even one whose cluster columns are all equal, and bounds the
    files by partition values plus tasks. ``overwrite`` replaces the whole table.
    """
    # An explicit count (the session's shuffle partitions) keeps the writers parallel: left to
    # adaptive coalescing, a small table collapses into one task that writes every folder in turn.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, F.col(partition_col), *[F.col(c) for c in cluster_by], F.xxhash64(*df.columns)).sortWithinPartitions(
        partition_col, *cluster_by
    )
    if observe is not None:
        # Observed after the range exchange, so the boundary sampling job is not counted.
        obs, exprs = observe
        ordered = ordered.observe(obs, *exprs)
    ordered.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path)


def save_table(spark: SparkSession, df: DataFrame, name: str, path: str, mode: str) -> None:
    """Save as a catalog table stored at ``path``.

    ``append`` creates the table when absent and appends; ``overwrite`` drops and
    replaces it; ``ignore`` skips the write when the table exists.
    """
    if mode not in ("append", "overwrite", "ignore"):
        raise ValueError(f"mode must be append, overwrite or ignore, not {mode!r}")
    df.write.format("parquet").mode(mode).option("path", path).saveAsTable(name)


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Name the Parquet files at ``path`` in the catalog, in place of an earlier definition."""
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    if any("=" in folder for folder in list_dirs(spark, path)):
        spark.catalog.recoverPartitions(f"{database}.{name}")


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file."""
    from triplake.session import file_sizes, path_exists

    return path_exists(spark, path) and bool(file_sizes(spark, path))
