"""Merges on Parquet tables: insert-only, upsert and the incremental time filter.

Plain Parquet has no row-level ``MERGE``; these functions produce the merged
rows with joins and write them so that only the affected partitions change.
Every target here is partitioned by a value derived from the merge key (the
pickup month), so a key can only match inside the partitions its source rows
fall in: the target is pruned to those partitions before any join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.session import create_marker, drop_own_folder, list_dirs, path_exists
from triplake.sources.tables import path_has_data


class DuplicateKeyError(ValueError):
    """A merge source holds two different rows under one key."""


def anti_join(df: DataFrame, keys_df: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is not among ``keys_df``'s keys (null keys never match unless null-safe)."""
    k = keys_df.select(*keys).distinct()
    if not null_safe:
        return df.join(k, keys, "left_anti")
    k = k.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
    cond = None
    for c in keys:
        e = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = e if cond is None else cond & e
    return df.join(k, cond, "left_anti")


def insert_only(target: DataFrame, source: DataFrame, key: str, dedup_source: bool = False) -> DataFrame:
    """Source rows whose ``key`` the target lacks; repeats within the source kept by default."""
    new = anti_join(source, target, [key])
    return new.distinct() if dedup_source else new


def require_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` when two rows share a key."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source holds repeated keys, e.g. {dup[0].asDict()}")


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the first by ``order_by`` (ascending, nulls first)."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    s = F.min(F.struct(*order_by, *rest)).alias("_s")
    return df.groupBy(*keys).agg(s).select(*keys, *[F.col(f"_s.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )


def upsert(target: DataFrame, source: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Target rows whose key the source lacks, plus every source row."""
    return anti_join(target, source, keys, null_safe).unionByName(source.select(*target.columns))


def upsert_table(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: list[str],
    partition_col: str,
    staging_root: str,
    null_safe: bool = False,
    observe: tuple | None = None,
    cluster_by: list[str] | None = None,
) -> None:
    """Upsert ``source`` into the Parquet table at ``path``, partitioned by ``partition_col``.

    Only the partitions the source touches are read and rewritten. Their merged
    rows are first written whole below ``staging_root`` (a folder of this table
    alone) and marked ready; only then are the table's partitions replaced. If the
    job dies while replacing them, the next upsert, or ``finish_upsert``, completes
    the work from the staged rows. Assumes one writer at a time.
    """
    finish_upsert(spark, path, partition_col, staging_root)
    run = os.urandom(6).hex()
    incoming, merged_path = (os.path.join(staging_root, f"{kind}-{run}") for kind in ("incoming", "merged"))
    if observe is not None:
        obs, exprs = observe
        source = source.observe(obs, *exprs)
    source.write.parquet(incoming)
    src = spark.read.schema(source.schema).parquet(incoming)
    # Partition values are few (days or months), so they come back to the driver as a list.
    touched = [r[0] for r in src.select(partition_col).distinct().collect()]
    if not path_has_data(spark, path):
        merged = src
    else:
        target = spark.read.parquet(path)
        same = F.col(partition_col).isin([v for v in touched if v is not None])
        # The null partition is a partition too: rewriting it without its stored rows would drop them.
        affected = target.where(same | F.col(partition_col).isNull() if None in touched else same)
        merged = upsert(affected, src.select(*target.columns), keys, null_safe)
    if touched:
        merged.write.parquet(merged_path)
        create_marker(spark, os.path.join(merged_path, READY))
        _replace_partitions(spark, merged_path, path, partition_col, cluster_by or keys)
        drop_own_folder(spark, merged_path)
    elif not path_exists(spark, path):
        src.write.partitionBy(partition_col).parquet(path)
    drop_own_folder(spark, incoming)


# Files in a staged merge: its rows are complete; they were put in place by a later run.
READY = "_READY"
APPLIED = "_APPLIED"


def finish_upsert(spark: SparkSession, path: str, partition_col: str, staging_root: str) -> None:
    """Put in place the staged rows of an upsert that stopped while replacing partitions."""
    for name in list_dirs(spark, staging_root):
        stage = os.path.join(staging_root, name)
        if (
            name.startswith("merged-")
            and path_exists(spark, os.path.join(stage, READY))
            and not path_exists(spark, os.path.join(stage, APPLIED))
        ):
            _replace_partitions(spark, stage, path, partition_col, [])
            create_marker(spark, os.path.join(stage, APPLIED))


def _replace_partitions(spark: SparkSession, stage: str, path: str, partition_col: str, order: list[str]) -> None:
    """Replace the partitions that the staged rows hold; doing it again changes nothing.

    Range partitioning bounds the number of files and splits a large partition.
    """
    rows = spark.read.parquet(stage)
    (
        rows.repartitionByRange(F.col(partition_col), F.xxhash64(*rows.columns))
        .sortWithinPartitions(partition_col, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def latest_value(df: DataFrame, col: str):
    """The table's maximum of ``col`` as a Python value (one-row aggregate), or None."""
    return df.agg(F.max(col)).collect()[0][0]


def newer_than(source: DataFrame, col: str, bound, lookback_seconds: int = 0) -> DataFrame:
    """Rows strictly later than ``bound`` minus the lookback; every row when ``bound`` is None.

    The bound is a literal, so the filter reaches the Parquet scan.
    """
    if bound is None:
        return source
    import datetime as dt

    limit = bound - dt.timedelta(seconds=lookback_seconds)
    text = limit.strftime("%Y-%m-%d %H:%M:%S.%f")
    return source.where(F.col(col) > F.lit(text).cast("timestamp_ntz"))
