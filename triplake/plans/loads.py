"""Warehouse loads of monthly trip files: row keys, insert-only merges, upserts, backfills.

Warehouse tables are Parquet folders partitioned by pickup month. A month is
loaded by keying its rows and inserting those whose key the table lacks; a
backfill does a whole range in one scan, keeping each key's earliest file.
"""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triplake.functions.keys import row_key
from triplake.operators import merge, trips
from triplake.schemas import SERVICES, STAGED_NAMES, TRIP_KEY, YELLOW, Service
from triplake.session import drop_own_folder, file_sizes, path_exists, read_table, work_dir
from triplake.sources.tables import path_has_data, write_partitioned

WAREHOUSE_PARTITION = "pickup_month"


def keyed(df: DataFrame, svc: Service) -> DataFrame:
    """Lake rows with ``unique_row_id`` (seven fields, no separator) first, service column names kept."""
    h = df.withColumnsRenamed({svc.pickup: "pickup_datetime", svc.dropoff: "dropoff_datetime"})
    return h.select(row_key().alias("unique_row_id"), *h.columns).withColumnsRenamed(
        {"pickup_datetime": svc.pickup, "dropoff_datetime": svc.dropoff}
    )


def to_output(df: DataFrame, svc: Service) -> DataFrame:
    """Warehouse rows (service names) to the common layout: key, filename, service, columns."""
    from triplake.schemas import UNIFIED_COLUMNS

    have = set(df.columns)
    cols = [F.col("unique_row_id"), F.col("filename"), F.lit(svc.name).alias("service_type")]
    for name, kind in UNIFIED_COLUMNS:
        src = {"pickup_datetime": svc.pickup, "dropoff_datetime": svc.dropoff}.get(name, name)
        cols.append((F.col(src) if src in have else F.lit(None)).cast(kind).alias(name))
    return df.select(*cols)


def file_rows(lake: DataFrame, svc: Service, files: list[str]) -> DataFrame:
    """Keyed rows of the given source files (the filter reaches the Parquet scan)."""
    return keyed(lake.where(F.col("filename").isin(files)), svc)


def with_partition(df: DataFrame, svc: Service) -> DataFrame:
    return df.withColumn(WAREHOUSE_PARTITION, F.trunc(F.col(svc.pickup), "month"))


def target_keys_for(spark: SparkSession, table_path: str, source: DataFrame, svc: Service) -> DataFrame:
    """The table's rows in the pickup months the source touches.

    The row key includes the pickup time to the second, so rows with equal keys
    share a pickup month: only those partitions of the table can hold a match, and
    the rest is never scanned.
    """
    months = [r[0] for r in source.select(F.trunc(F.col(svc.pickup), "month")).distinct().collect()]
    target = spark.read.parquet(table_path)
    has_null = any(m is None for m in months)
    cond = F.col(WAREHOUSE_PARTITION).isin([m for m in months if m is not None])
    if has_null:
        cond = cond | F.col(WAREHOUSE_PARTITION).isNull()
    return target.where(cond)


def load_month(
    spark: SparkSession,
    lake: DataFrame,
    table_path: str,
    svc: Service,
    year: int,
    month: int,
    merge_mode: str = "insert_only",
) -> DataFrame:
    """Load one monthly file into the warehouse table; return the rows inserted.

    The file is keyed in the same plan that anti-joins it with the table's keys
    (no staging table), and the new rows are appended; they are read back from the
    files that the append added.
    """
    src = file_rows(lake, svc, [svc.file_name(year, month)])
    if merge_mode == "insert_only" and path_has_data(spark, table_path):
        src = merge.insert_only(target_keys_for(spark, table_path, src, svc), src, "unique_row_id")
    elif merge_mode not in ("insert_only", "append"):
        raise ValueError("merge_mode must be insert_only or append")
    before = data_files(spark, table_path)
    write_partitioned(with_partition(src, svc), table_path, WAREHOUSE_PARTITION, ["unique_row_id"], mode="append")
    added = sorted(data_files(spark, table_path) - before)
    if not added:
        return spark.createDataFrame([], src.schema)
    return spark.read.schema(src.schema).parquet(*added)


def data_files(spark: SparkSession, path: str) -> set[str]:
    """Paths of a table's data files; none when it does not exist."""
    return {p for p, _ in file_sizes(spark, path)} if path_exists(spark, path) else set()


def month_range(start: str, end: str) -> list[tuple[int, int]]:
    """Inclusive list of (year, month) from 'YYYY-MM' to 'YYYY-MM'."""
    y, m = map(int, start.split("-"))
    y2, m2 = map(int, end.split("-"))
    out = []
    while (y, m) <= (y2, m2):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def keys_of_several_files(keyed_rows: DataFrame) -> DataFrame:
    """Row keys that more than one file holds, each with its earliest file."""
    # The 16 bytes of a key take half the room of its text.
    files = keyed_rows.groupBy(F.unhex("unique_row_id").alias("key")).agg(F.min("filename").alias("first_file"), F.max("filename").alias("last_file"))
    return files.where("first_file < last_file").select(F.lower(F.hex("key")).alias("unique_row_id"), "first_file")


def backfill(
    spark: SparkSession,
    lake: DataFrame,
    table_path: str,
    svc: Service,
    start: str,
    end: str,
) -> DataFrame:
    """Load a range of months in one scan; a repeated key keeps only its earliest file's rows.

    Keys already in the table are skipped, so rerunning a range adds nothing. An
    aggregate (partially combined before the shuffle) finds the keys that several files
    hold, so a key with very many copies is never gathered into one group. Those keys
    are few as a rule, and joining them does not shuffle the trips.
    """
    files = [svc.file_name(y, m) for y, m in month_range(start, end)]
    # The lake is read and hashed once; both uses of the keyed rows read the staged copy.
    stage = f"{table_path.rstrip('/')}_keyed_{os.urandom(4).hex()}"
    file_rows(lake, svc, files).write.parquet(stage)
    cand = spark.read.parquet(stage)
    if path_has_data(spark, table_path):
        cand = merge.anti_join(cand, target_keys_for(spark, table_path, cand, svc), ["unique_row_id"])
    repeated = keys_of_several_files(cand)
    # Written first, so that the planner knows its size when it chooses the join.
    repeats = f"{stage}_repeats"
    repeated.write.parquet(repeats)
    kept = cand.join(spark.read.schema(repeated.schema).parquet(repeats), "unique_row_id", "left")
    kept = kept.where("first_file is null or filename = first_file").select(*cand.columns)
    write_partitioned(with_partition(kept, svc), table_path, WAREHOUSE_PARTITION, ["unique_row_id"], mode="append")
    drop_own_folder(spark, stage)
    drop_own_folder(spark, repeats)
    return spark.read.parquet(table_path).drop(WAREHOUSE_PARTITION)


# ---------------------------------------------------------------- queries


def load_month_merge(
    spark: SparkSession,
    data_dir: str,
    service: str = "yellow",
    year: int = 2019,
    month: int = 2,
    merge_mode: str = "insert_only",
) -> DataFrame:
    """Rows inserted by loading one month after every earlier month of the service was loaded."""
    svc = SERVICES[service]
    lake = read_table(spark, data_dir, svc.table)
    table = os.path.join(work_dir(spark, "warehouse"), svc.table)
    prev = (year, month - 1) if month > 1 else (year - 1, 12)
    # File names sort by month, so the least one is the lake's earliest file.
    earliest = lake.where(F.col("filename") < svc.file_name(year, month)).agg(F.min("filename")).first()[0]
    if earliest is not None:
        start = re.search(r"[0-9]{4}-[0-9]{2}", earliest)[0]
        backfill(spark, lake, table, svc, start, f"{prev[0]:04d}-{prev[1]:02d}")
    inserted = load_month(spark, lake, table, svc, year, month, merge_mode)
    return to_output(inserted, svc)


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    services: tuple = ("yellow", "green"),
    start: str = "2019-01",
    end: str = "2020-12",
) -> DataFrame:
    """Both services' warehouse tables after one backfill of the range into empty tables."""
    root = work_dir(spark, "warehouse")
    parts = []
    for name in services:
        svc = SERVICES[name]
        lake = read_table(spark, data_dir, svc.table)
        loaded = backfill(spark, lake, os.path.join(root, svc.table), svc, start, end)
        parts.append(to_output(loaded, svc))
    return reduce(lambda a, b: a.unionByName(b), parts)


def pending_month_files(
    spark: SparkSession,
    data_dir: str,
    services: tuple = ("green", "yellow"),
    start: str = "2019-01",
    end: str = "2021-12",
) -> DataFrame:
    """(service, month) files of the range that no row of the service's table names yet."""
    months = month_range(start, end)
    grid = spark.createDataFrame(
        [(s, y, m, SERVICES[s].file_name(y, m)) for s in services for y, m in months],
        "service string, year int, month int, file_name string",
    )
    loaded = reduce(
        lambda a, b: a.unionByName(b),
        [read_table(spark, data_dir, SERVICES[s].table).select(F.lit(s).alias("service"), F.col("filename").alias("file_name")) for s in services],
    ).distinct()
    return grid.join(loaded, ["service", "file_name"], "left_anti").select("service", "year", "month", "file_name")


def merge_insert_only(spark: SparkSession, data_dir: str, dedup_source: bool = False) -> DataFrame:
    """Yellow 2019 rows as the target, 2020 rows inserted when their key is new."""
    lake = read_table(spark, data_dir, YELLOW.table)
    table = os.path.join(work_dir(spark, "warehouse"), "yellow_trips")
    year_rows = lambda y: keyed(lake.where(F.col("filename").startswith(f"yellow_tripdata_{y}-")), YELLOW)
    with_partition(year_rows(2019), YELLOW).write.mode("overwrite").partitionBy(WAREHOUSE_PARTITION).parquet(table)
    source = year_rows(2020)
    new = merge.insert_only(target_keys_for(spark, table, source, YELLOW), source, "unique_row_id", dedup_source)
    stage = table + "_insert"
    new.write.mode("overwrite").parquet(stage)
    with_partition(spark.read.parquet(stage), YELLOW).write.mode("append").partitionBy(WAREHOUSE_PARTITION).parquet(
        table
    )
    return spark.read.parquet(table).drop(WAREHOUSE_PARTITION)


def _merge_side(df: DataFrame) -> DataFrame:
    """Rows equal in every column but filename count once, keeping the smallest filename."""
    others = [c for c in df.columns if c != "filename"]
    return df.groupBy(*others).agg(F.min("filename").alias("filename")).select(*df.columns)


def merge_upsert(spark: SparkSession, data_dir: str, order_by: list[str] | None = None) -> DataFrame:
    """Yellow 2019 rows as the target, 2019-12 to 2020-12 rows upserted on the row key.

    Fails, writing nothing, when either side still holds two different rows under
    one key, unless ``order_by`` picks one.
    """
    lake = read_table(spark, data_dir, YELLOW.table)
    root = work_dir(spark, "warehouse")
    table = os.path.join(root, "yellow_trips")
    files = lambda a, b: [YELLOW.file_name(y, m) for y, m in month_range(a, b)]
    sides = {"target": files("2019-01", "2019-12"), "source": files("2019-12", "2020-12")}
    # Each side is grouped once; the uniqueness check and the merge read the staged result.
    for side, names in sides.items():
        _merge_side(file_rows(lake, YELLOW, names)).write.parquet(os.path.join(root, side))
    target, source = (spark.read.parquet(os.path.join(root, side)) for side in sides)
    if order_by is None:
        merge.require_unique(target, ["unique_row_id"])
        merge.require_unique(source, ["unique_row_id"])
    else:
        target = merge.first_per_key(target, ["unique_row_id"], order_by)
        source = merge.first_per_key(source, ["unique_row_id"], order_by)
    with_partition(target, YELLOW).write.mode("overwrite").partitionBy(WAREHOUSE_PARTITION).parquet(table)
    merge.upsert_table(
        spark, table, with_partition(source, YELLOW), ["unique_row_id"], WAREHOUSE_PARTITION, os.path.join(root, "_stage")
    )
    return spark.read.parquet(table).drop(WAREHOUSE_PARTITION)


def newer_than_target(
    spark: SparkSession,
    data_dir: str,
    target_months: tuple = ("2019-01", "2019-06"),
    source_months: tuple = ("2019-07", "2019-12"),
    lookback_seconds: int = 0,
) -> DataFrame:
    """Staged source rows picked up strictly later than the target's latest pickup.

    The bound is read with a one-row aggregate before the source is scanned.
    """
    lake = read_table(spark, data_dir, YELLOW.table)
    files = lambda r: [YELLOW.file_name(y, m) for y, m in month_range(*r)]
    target = trips.stage_trips(lake.where(F.col("filename").isin(files(target_months))), YELLOW)
    bound = merge.latest_value(target, "pickup_datetime")
    source = trips.stage_trips(lake.where(F.col("filename").isin(files(source_months))), YELLOW)
    return merge.newer_than(source, "pickup_datetime", bound, lookback_seconds)


def incremental_staging_merge(spark: SparkSession, data_dir: str, service: str = "green") -> DataFrame:
    """The staged model refreshed file by file from an empty target.

    Per file: keep rows later than the target's latest pickup, deduplicate on the
    six-column key, upsert null-safely on that key, and write the target. The
    bound is tracked from the written rows, so the target is never rescanned for
    it; only the pickup months the file touches are rewritten.
    """
    svc = SERVICES[service]
    lake = read_table(spark, data_dir, svc.table)
    root = work_dir(spark, "incremental")
    table = os.path.join(root, f"stg_{svc.name}_tripdata")
    names = [r[0] for r in lake.select("filename").distinct().orderBy("filename").collect()]
    bound = None
    for name in names:
        staged = trips.stage_trips(lake.where(F.col("filename") == name), svc)
        fresh = trips.dedup_by_key(merge.newer_than(staged, "pickup_datetime", bound))
        fresh = fresh.withColumn(WAREHOUSE_PARTITION, F.trunc("pickup_datetime", "month"))
        obs = Observation(f"bound_{name}")
        if bound is None:
            merge.upsert_table(
                spark,
                table,
                fresh,
                ["service_type", *TRIP_KEY],
                WAREHOUSE_PARTITION,
                os.path.join(root, "_stage"),
                null_safe=True,
                observe=(obs, [F.max("pickup_datetime").alias("m")]),
            )
        else:
            # Every surviving row is picked up after every target row and the key holds the
            # pickup time, so none can match: the upsert is an append.
            fresh.observe(obs, F.max("pickup_datetime").alias("m")).write.mode("append").partitionBy(
                WAREHOUSE_PARTITION
            ).parquet(table)
        m = obs.get.get("m")
        if m is not None and (bound is None or m > bound):
            bound = m
    if not path_has_data(spark, table):
        return trips.stage_trips(lake.limit(0), svc)
    return spark.read.parquet(table).select(*STAGED_NAMES)


# ---------------------------------------------------------------- DuckDB statements of the loads


def _key_sql(pickup: str, dropoff: str, sep: str = "") -> str:
    parts = [
        "coalesce(CAST(VendorID AS VARCHAR), '')",
        f"coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), '')",
        f"coalesce(strftime({dropoff}, '%Y-%m-%d %H:%M:%S'), '')",
        "coalesce(CAST(PULocationID AS VARCHAR), '')",
        "coalesce(CAST(DOLocationID AS VARCHAR), '')",
        "coalesce(printf('%.2f', fare_amount), '')",
        "coalesce(printf('%.2f', trip_distance), '')",
    ]
    return f"md5(concat_ws('{sep}', {', '.join(parts)}))"


_Y_KEY = _key_sql("tpep_pickup_datetime", "tpep_dropoff_datetime")
_G_KEY = _key_sql("lpep_pickup_datetime", "lpep_dropoff_datetime")

_OUT = (
    "unique_row_id, filename, '{svc}' AS service_type, VendorID, {p} AS pickup_datetime, {d} AS dropoff_datetime, "
    "passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, {e} AS ehail_fee, improvement_surcharge, total_amount, "
    "{t} AS trip_type, congestion_surcharge"
)
_Y_OUT = _OUT.format(svc="yellow", p="tpep_pickup_datetime", d="tpep_dropoff_datetime", e="CAST(NULL AS DOUBLE)", t="CAST(NULL AS BIGINT)")
_G_OUT = _OUT.format(svc="green", p="lpep_pickup_datetime", d="lpep_dropoff_datetime", e="ehail_fee", t="trip_type")

LOAD_MONTH_MERGE_SQL = f"""
WITH k AS (SELECT {_Y_KEY} AS unique_row_id, * FROM yellow_trips)
SELECT {_Y_OUT} FROM k
WHERE filename = 'yellow_tripdata_2019-02.csv'
  AND unique_row_id NOT IN (
      SELECT unique_row_id FROM k
      WHERE filename < 'yellow_tripdata_2019-02.csv' AND filename >= 'yellow_tripdata_2019-01.csv')
"""

BACKFILL_MONTHS_SQL = f"""
WITH y AS (
    SELECT {_Y_KEY} AS unique_row_id, * FROM yellow_trips
    WHERE filename BETWEEN 'yellow_tripdata_2019-01.csv' AND 'yellow_tripdata_2020-12.csv'
      AND regexp_matches(filename, '^yellow_tripdata_[0-9]{{4}}-[0-9]{{2}}[.]csv$')
), g AS (
    SELECT {_G_KEY} AS unique_row_id, * FROM green_trips
    WHERE filename BETWEEN 'green_tripdata_2019-01.csv' AND 'green_tripdata_2020-12.csv'
      AND regexp_matches(filename, '^green_tripdata_[0-9]{{4}}-[0-9]{{2}}[.]csv$')
)
SELECT {_Y_OUT} FROM y
WHERE filename = (SELECT MIN(filename) FROM y y2 WHERE y2.unique_row_id = y.unique_row_id)
UNION ALL
SELECT {_G_OUT} FROM g
WHERE filename = (SELECT MIN(filename) FROM g g2 WHERE g2.unique_row_id = g.unique_row_id)
"""

PENDING_MONTH_FILES_SQL = """
WITH months AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
    FROM range(DATE '2019-01-01', DATE '2022-01-01', INTERVAL 1 MONTH) t(d)
), grid AS (
    SELECT s.service, m.year, m.month,
           s.service || '_tripdata_' || CAST(m.year AS VARCHAR) || '-' || lpad(CAST(m.month AS VARCHAR), 2, '0') || '.csv' AS file_name
    FROM (VALUES ('green'), ('yellow')) s(service), months m
)
SELECT * FROM grid
WHERE file_name NOT IN (SELECT filename FROM yellow_trips UNION SELECT filename FROM green_trips)
"""

_Y_COLS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, filename"
)

MERGE_INSERT_ONLY_SQL = f"""
WITH k AS (SELECT {_Y_KEY} AS unique_row_id, {_Y_COLS} FROM yellow_trips),
t AS (SELECT * FROM k WHERE filename LIKE 'yellow_tripdata_2019-%'),
s AS (SELECT * FROM k WHERE filename LIKE 'yellow_tripdata_2020-%')
SELECT * FROM t
UNION ALL
SELECT * FROM s WHERE unique_row_id NOT IN (SELECT unique_row_id FROM t)
"""

_Y_NOFILE = _Y_COLS.replace(", filename", "")

MERGE_UPSERT_SQL = f"""
WITH k AS (SELECT {_Y_KEY} AS unique_row_id, {_Y_COLS} FROM yellow_trips),
t AS (
    SELECT unique_row_id, {_Y_NOFILE}, MIN(filename) AS filename FROM k
    WHERE filename BETWEEN 'yellow_tripdata_2019-01.csv' AND 'yellow_tripdata_2019-12.csv' GROUP BY ALL
),
s AS (
    SELECT unique_row_id, {_Y_NOFILE}, MIN(filename) AS filename FROM k
    WHERE filename BETWEEN 'yellow_tripdata_2019-12.csv' AND 'yellow_tripdata_2020-12.csv' GROUP BY ALL
)
SELECT unique_row_id, {_Y_COLS} FROM t WHERE unique_row_id NOT IN (SELECT unique_row_id FROM s)
UNION ALL
SELECT unique_row_id, {_Y_COLS} FROM s
"""

_Y_STAGED = (
    "CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS ratecode_id, "
    "CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id, "
    "'{label}' AS service_type, CAST(payment_type AS INTEGER) AS payment_type, {trip_type} AS trip_type, "
    "{p} AS pickup_datetime, {d} AS dropoff_datetime, CAST(passenger_count AS INTEGER) AS passenger_count, "
    "trip_distance, store_and_fwd_flag AS store_and_forward_flag, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, {e} AS ehail_fee, improvement_surcharge, congestion_surcharge, total_amount"
)

NEWER_THAN_TARGET_SQL = f"""
WITH s AS (
    SELECT {_Y_STAGED.format(label='Yellow', trip_type='CAST(1 AS INTEGER)', p='tpep_pickup_datetime', d='tpep_dropoff_datetime', e='CAST(NULL AS DOUBLE)')}, filename
    FROM yellow_trips
)
SELECT * EXCLUDE (filename) FROM s
WHERE filename BETWEEN 'yellow_tripdata_2019-07.csv' AND 'yellow_tripdata_2019-12.csv'
  AND pickup_datetime > coalesce((SELECT MAX(pickup_datetime) FROM s
      WHERE filename BETWEEN 'yellow_tripdata_2019-01.csv' AND 'yellow_tripdata_2019-06.csv'), TIMESTAMP '0001-01-01')
"""

_ORDER14 = (
    "payment_type, trip_type, passenger_count, trip_distance, store_and_forward_flag, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, congestion_surcharge, total_amount"
)
_K6 = "vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, ratecode_id"

INCREMENTAL_STAGING_MERGE_SQL = f"""
WITH s AS (
    SELECT {_Y_STAGED.format(label='Green', trip_type='CAST(trip_type AS INTEGER)', p='lpep_pickup_datetime', d='lpep_dropoff_datetime', e='ehail_fee')}, filename
    FROM green_trips
), fm AS (
    SELECT filename, MAX(pickup_datetime) AS m FROM s GROUP BY filename
), pb AS (
    SELECT filename, MAX(m) OVER (ORDER BY filename ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bound FROM fm
), kept AS (
    SELECT s.* FROM s JOIN pb USING (filename) WHERE pb.bound IS NULL OR s.pickup_datetime > pb.bound
), d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY filename, {_K6}
                                     ORDER BY {', '.join(c.strip() + ' ASC NULLS FIRST' for c in _ORDER14.split(','))}) AS rn
        FROM kept) WHERE rn = 1
)
SELECT vendor_id, ratecode_id, pickup_location_id, dropoff_location_id, service_type, payment_type, trip_type, pickup_datetime,
       dropoff_datetime, passenger_count, trip_distance, store_and_forward_flag, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, ehail_fee, improvement_surcharge, congestion_surcharge, total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY {_K6} ORDER BY filename DESC) AS rn2 FROM d) WHERE rn2 = 1
"""
