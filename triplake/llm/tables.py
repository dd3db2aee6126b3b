"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from triplake.session import session_settings, work_dir

BITS_PER_ID, MOST_BITS = 12, 1 << 26


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    What follows neither recomputes ``df`` nor depends on the executors that made it,
    and the planner knows its size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filtered_before_shuffle(ids: DataFrame) -> AbstractContextManager[None]:
    """Inside the block, a semi-join with the staged table ``ids`` shuffles few rows without a partner.

    Spark then tests the larger side against a Bloom filter of the ids (8 MB at most) before it shuffles
    that side. It does so only where ``ids`` is read with a comparison as its filter.
    """
    n = max(1, ids.count())
    bloom = "spark.sql.optimizer.runtime.bloomFilter"
    settings = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t", "expectedNumItems": n, "numBits": min(n * BITS_PER_ID, MOST_BITS)}
    return session_settings(ids.sparkSession, {f"{bloom}.{k}": str(v) for k, v in settings.items()})
