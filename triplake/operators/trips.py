"""Trip shaping: harmonise services, stage, deduplicate, union and enrich.

Every function takes and returns DataFrames and works the same on batch and
streaming input where the operation allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.keys import surrogate_key
from triplake.functions.times import minutes_between
from triplake.schemas import (
    SHARED_COLUMNS,
    STAGED_COLUMNS,
    STAGED_NAMES,
    SURVIVOR_ORDER,
    TRIP_KEY,
    UNIFIED_COLUMNS,
    Service,
)


def harmonize(df: DataFrame, svc: Service) -> DataFrame:
    """The 18 shared columns with common time names plus lower-case ``service_type``."""
    renamed = df.withColumnsRenamed({svc.pickup: "pickup_datetime", svc.dropoff: "dropoff_datetime"})
    return renamed.select(*[c for c, _ in SHARED_COLUMNS], F.lit(svc.name).alias("service_type"))


def unify(df: DataFrame, svc: Service, keep_filename: bool = True) -> DataFrame:
    """Warehouse layout: ``service_type``, the unified trip columns, ``filename``.

    Yellow has no ``ehail_fee`` or ``trip_type``; they become typed nulls.
    """
    have = set(df.columns)
    cols = [F.lit(svc.name).alias("service_type")]
    for name, kind in UNIFIED_COLUMNS:
        src = {"pickup_datetime": svc.pickup, "dropoff_datetime": svc.dropoff}.get(name, name)
        cols.append((F.col(src) if src in have else F.lit(None)).cast(kind).alias(name))
    if keep_filename:
        cols.append(F.col("filename"))
    return df.select(*cols)


def stage_trips(df: DataFrame, svc: Service) -> DataFrame:
    """Cast and rename lake rows to the 21 staged columns; no row is dropped."""
    src = {
        "vendor_id": "VendorID",
        "ratecode_id": "RatecodeID",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "pickup_datetime": svc.pickup,
        "dropoff_datetime": svc.dropoff,
        "store_and_forward_flag": "store_and_fwd_flag",
    }
    have = set(df.columns)
    cols = []
    for name, kind in STAGED_COLUMNS:
        if name == "service_type":
            c = F.lit(svc.label)
        elif name == "trip_type" and svc.name == "yellow":
            c = F.lit(1)
        elif name == "ehail_fee" and svc.name == "yellow":
            c = F.lit(None)
        else:
            s = src.get(name, name)
            c = F.col(s) if s in have else F.lit(None)
        cols.append(c.cast(kind).alias(name))
    return df.select(*cols)


def dedup_by_key(
    df: DataFrame,
    keys: list[str] | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """One row per key (nulls equal): the row first in ``order_by`` ascending, nulls first.

    Written as an aggregate over a struct minimum rather than ``row_number`` so the
    planner combines partially before the shuffle: a key held by millions of copies
    is reduced on the map side instead of landing whole in one task. Rows tied on
    every ordering column are identical, so the survivor never depends on
    partitioning.
    """
    keys = ["service_type"] + TRIP_KEY if keys is None else keys
    order_by = SURVIVOR_ORDER if order_by is None else order_by
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    survivor = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_s")
    out = df.groupBy(*keys).agg(survivor)
    return out.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Remove identical rows (all columns, nulls equal)."""
    return df.distinct()


def union_all(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def decode_lookup(
    df: DataFrame,
    code_col: str,
    lookup: DataFrame,
    lookup_code: str,
    lookup_label: str,
    out_col: str,
    default: str = "Unknown",
) -> DataFrame:
    """Label a code from a seed table; null and unlisted codes get ``default``.

    The seed is a small code table, which Spark broadcasts by its size.
    """
    seed = lookup.select(
        F.col(lookup_code).cast("bigint").alias("_code"), F.col(lookup_label).alias("_label")
    )
    joined = df.join(
        seed, F.col(code_col).cast("bigint") == F.col("_code"), "left"
    )
    return joined.withColumn(out_col, F.coalesce(F.col("_label"), F.lit(default))).drop("_code", "_label")


def enrich_trips(union: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``trip_id``, ``trip_duration_minutes`` and ``payment_type_description``."""
    with_cols = union.select(
        surrogate_key().alias("trip_id"),
        *STAGED_NAMES,
        minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("trip_duration_minutes"),
    )
    out = decode_lookup(
        with_cols, "payment_type", payments, "payment_type", "description", "payment_type_description"
    )
    return out.select("trip_id", *STAGED_NAMES, "trip_duration_minutes", "payment_type_description")


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: ``location_id`` as int, names exactly as stored."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def fact_trips(enriched: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Enriched trips with pickup and dropoff borough and zone (left joins, nothing dropped)."""
    dim = zones_dim.select("location_id", "borough", "zone")
    pu = dim.select(
        F.col("location_id").alias("_pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = dim.select(
        F.col("location_id").alias("_do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    out = enriched.join(pu, F.col("pickup_location_id") == F.col("_pu_id"), "left").join(
        do, F.col("dropoff_location_id") == F.col("_do_id"), "left"
    )
    return out.drop("_pu_id", "_do_id")


def add_lineage(df: DataFrame, name_col: Column | None = None) -> DataFrame:
    """Source file lineage as text: filename, service, year and month from the name."""
    name = F.col("filename") if name_col is None else name_col
    pat = r"^(.*)_tripdata_([0-9]{4})-([0-9]{2})"
    return df.select(
        name.alias("filename"),
        F.regexp_extract(name, r"^(.*)_tripdata_", 1).alias("source_taxi"),
        F.regexp_extract(name, pat, 2).alias("source_year"),
        F.regexp_extract(name, pat, 3).alias("source_month"),
    )


def file_month_start(name: Column) -> Column:
    """First instant of the month in a ``<service>_tripdata_YYYY-MM.csv`` name."""
    ym = F.regexp_extract(name, r"_tripdata_([0-9]{4}-[0-9]{2})", 1)
    return F.concat(ym, F.lit("-01 00:00:00")).try_cast("timestamp_ntz")
