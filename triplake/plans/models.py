"""Trip models: staging, intermediate and marts, their row counts and data tests.

Staging casts and deduplicates each service, the intermediate layer unions and
enriches the trips, and the marts join the zone dimension into the fact table
and aggregate the monthly zone revenue report. Functions named after a model
return that model lazily; ``build_models`` materialises the layers.
"""

from __future__ import annotations

import os
import zlib
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triplake.functions.keys import surrogate_key
from triplake.functions.times import minutes_between
from triplake.operators import merge, quality, trips
from triplake.operators.reports import monthly_zone_revenue as zone_revenue
from triplake.schemas import GREEN, SERVICES, STAGED_COLUMNS, STAGED_NAMES, SURVIVOR_ORDER, TRIP_KEY, YELLOW, Service
from triplake.session import read_table, work_dir
from triplake.sources.seeds import SEEDS, load_seeds
from triplake.sources.tables import partition_value, path_has_data, register_table, write_partitioned


def lake(spark: SparkSession, data_dir: str, svc: Service) -> DataFrame:
    return read_table(spark, data_dir, svc.table)


def staged(spark: SparkSession, data_dir: str, svc: Service) -> DataFrame:
    return trips.stage_trips(lake(spark, data_dir, svc), svc)


def deduplicated(spark: SparkSession, data_dir: str, svc: Service) -> DataFrame:
    return trips.dedup_by_key(staged(spark, data_dir, svc))


def unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.union_all([deduplicated(spark, data_dir, GREEN), deduplicated(spark, data_dir, YELLOW)])


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.enrich_trips(unioned(spark, data_dir), read_table(spark, data_dir, "payment_type_lookup"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.dim_zones(read_table(spark, data_dir, "taxi_zones"))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.fact_trips(enriched(spark, data_dir), zones(spark, data_dir))


# ---------------------------------------------------------------- queries


def harmonize_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green lake rows on their 18 shared columns, ``service_type`` lower case."""
    return trips.union_all([trips.harmonize(lake(spark, data_dir, s), s) for s in (YELLOW, GREEN)])


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both services cast and renamed to the 21 staged columns."""
    return trips.union_all([staged(spark, data_dir, s) for s in (GREEN, YELLOW)])


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged trip per service and six-column key, survivor by the stated order."""
    return union_services(spark, data_dir)


def union_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated green and yellow staged trips together, nothing removed."""
    return unioned(spark, data_dir)


def trip_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine trip_id fields of each unioned trip and the MD5 trip_id over them."""
    from triplake.functions.keys import TRIP_ID_FIELDS

    u = unioned(spark, data_dir)
    return u.select(*[c for c, _ in TRIP_ID_FIELDS], surrogate_key().alias("trip_id"))


def trip_minutes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute boundaries crossed from pickup to dropoff for every lake row."""
    h = harmonize_services(spark, data_dir)
    return h.select(
        "service_type",
        "pickup_datetime",
        "dropoff_datetime",
        minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("minutes"),
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unioned trips with trip_id, duration in minutes and payment description."""
    return enriched(spark, data_dir)


def decode_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment code over both lake tables, with the seed's label or 'Unknown'."""
    codes = trips.union_all(
        [lake(spark, data_dir, s).select("payment_type") for s in (YELLOW, GREEN)]
    ).groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    out = trips.decode_lookup(
        codes,
        "payment_type",
        read_table(spark, data_dir, "payment_type_lookup"),
        "payment_type",
        "description",
        "payment_type_description",
    )
    return out.select("payment_type", "payment_type_description", "trips")


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension over the zone lookup table."""
    return zones(spark, data_dir)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips with pickup and dropoff borough and zone names."""
    return fact(spark, data_dir)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by pickup zone name and service over the fact table."""
    return zone_revenue(fact(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows per seven-column trip key and service, groups of two or more rows."""
    keys = [
        "VendorID",
        "pickup_datetime",
        "dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "store_and_fwd_flag",
        "RatecodeID",
    ]
    from triplake.operators.reports import duplicate_groups as groups

    return groups(harmonize_services(spark, data_dir), ["service_type", *keys])


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical rows removed per lake table (filename included), in warehouse layout."""
    return trips.union_all(
        [trips.unify(trips.dedup_exact(lake(spark, data_dir, s)), s) for s in (YELLOW, GREEN)]
    )


def add_lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source file name, service, year and month as text for every lake row."""
    return trips.union_all([trips.add_lineage(lake(spark, data_dir, s)) for s in (YELLOW, GREEN)])


def seed_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four code tables, saved each as its own table, in one (seed, code, label) list."""
    root = work_dir(spark, "seeds")
    return load_seeds(spark, data_dir, root)


# ---------------------------------------------------------------- build and tests

MODEL_LAYERS = {
    "stg_green_tripdata": "staging",
    "stg_yellow_tripdata": "staging",
    "stg_taxi_zones": "staging",
    "dim_zones": "marts",
    "int_trips_unioned": "intermediate",
    "int_trips_clean_and_enrich": "intermediate",
    "fct_trips": "marts",
    "fct_monthly_zone_revenue": "marts",
}


def _write_counted(df: DataFrame, path: str, name: str, partition: tuple | None = None) -> int:
    """Write a model (partitioned and clustered when asked) and return its row count, observed on the way."""
    obs = Observation(name)
    if partition is None:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    else:
        part_col, cluster = partition
        write_partitioned(df, path, part_col, list(cluster), observe=(obs, [F.count(F.lit(1)).alias("rows")]))
    return int(obs.get["rows"])


class Sources(NamedTuple):
    """What the models are built from."""

    trips: dict[str, DataFrame]  # by service, with the lake's columns
    zones: DataFrame
    seeds: dict[str, DataFrame]


def lake_sources(spark: SparkSession, data_dir: str) -> Sources:
    """The lake tables, the zone lookup and the seeds of a data folder."""
    own = {svc.name: lake(spark, data_dir, svc) for svc in SERVICES.values()}
    return Sources(own, read_table(spark, data_dir, "taxi_zones"), {name: read_table(spark, data_dir, name) for name, _, _ in SEEDS})


def build_models(
    spark: SparkSession, sources: Sources, root: str, full_refresh: bool = True, view_prefix: str = ""
) -> tuple[dict[str, int], dict[str, DataFrame]]:
    """Materialise every model below ``root``; return row counts and the model frames.

    Staging and marts are tables of the database that :func:`model_database` names, intermediate
    models are temporary views. Counts are observed while writing, so no model is read twice to count
    it. The fact table is merged on trip_id unless the build is a full refresh.
    """
    seeds = {name: os.path.join(root, "seeds", name) for name in sources.seeds}
    for name, path in seeds.items():
        sources.seeds[name].write.mode("overwrite").parquet(path)
    counts: dict[str, int] = {}
    paths = {name: os.path.join(root, layer, name) for name, layer in MODEL_LAYERS.items()}
    for svc in (GREEN, YELLOW):
        name = f"stg_{svc.name}_tripdata"
        counts[name] = _write_counted(trips.dedup_by_key(trips.stage_trips(sources.trips[svc.name], svc)), paths[name], name)
    for name in ("stg_taxi_zones", "dim_zones"):
        counts[name] = _write_counted(trips.dim_zones(sources.zones), paths[name], name)
    stg = {s.name: spark.read.parquet(paths[f"stg_{s.name}_tripdata"]) for s in (GREEN, YELLOW)}
    union = trips.union_all([stg["green"], stg["yellow"]])
    union.createOrReplaceTempView(f"{view_prefix}int_trips_unioned")
    enrich = trips.enrich_trips(union, spark.read.parquet(seeds["payment_type_lookup"]))
    enrich.createOrReplaceTempView(f"{view_prefix}int_trips_clean_and_enrich")
    counts["int_trips_unioned"] = counts["stg_green_tripdata"] + counts["stg_yellow_tripdata"]
    fct = trips.fact_trips(enrich, spark.read.parquet(paths["dim_zones"])).withColumn(
        "pickup_date", partition_value("pickup_datetime", "day")
    )
    if full_refresh or not path_has_data(spark, paths["fct_trips"]):
        counts["fct_trips"] = _write_counted(fct, paths["fct_trips"], "fct_trips", ("pickup_date", ("vendor_id",)))
        counts["int_trips_clean_and_enrich"] = counts["fct_trips"]
    else:
        # Merge on trip_id: trip_id holds the pickup time, so only the touched days are rewritten.
        obs = Observation("int_trips_clean_and_enrich")
        merge.upsert_table(
            spark,
            paths["fct_trips"],
            fct,
            ["trip_id"],
            "pickup_date",
            os.path.join(root, "_merge", "fct_trips"),
            observe=(obs, [F.count(F.lit(1)).alias("rows")]),
            cluster_by=["vendor_id"],
        )
        counts["int_trips_clean_and_enrich"] = int(obs.get["rows"])
        counts["fct_trips"] = spark.read.parquet(paths["fct_trips"]).count()
    fact_df = spark.read.parquet(paths["fct_trips"]).drop("pickup_date")
    rev = zone_revenue(fact_df)
    counts["fct_monthly_zone_revenue"] = _write_counted(
        rev,
        paths["fct_monthly_zone_revenue"],
        "fct_monthly_zone_revenue",
        ("revenue_month", ("service_type", "pickup_zone")),
    )
    frames = {
        "stg_green_tripdata": stg["green"],
        "stg_yellow_tripdata": stg["yellow"],
        "stg_taxi_zones": spark.read.parquet(paths["stg_taxi_zones"]),
        "dim_zones": spark.read.parquet(paths["dim_zones"]),
        "int_trips_unioned": union,
        "int_trips_clean_and_enrich": enrich,
        "fct_trips": fact_df,
        "fct_monthly_zone_revenue": spark.read.parquet(paths["fct_monthly_zone_revenue"]).select(*rev.columns),
    }
    tables = {name: path for name, path in paths.items() if MODEL_LAYERS[name] != "intermediate"} | seeds
    for name, path in tables.items():
        register_table(spark, model_database(spark, root), name, path)
    frames |= {name: spark.read.parquet(path) for name, path in seeds.items()}
    return counts, frames


def model_database(spark: SparkSession, root: str) -> str:
    """The database whose tables are the models below ``root``; created when absent."""
    name = f"trip_models_{zlib.crc32(root.encode()):08x}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{os.path.join(root, 'database')}'")
    return name


def check_models(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> DataFrame:
    """Run the declared tests over built models and keep their results as table ``data_test_results``."""
    path = os.path.join(root, "tests")
    quality.run_checks(spark, frames, data_test_suite()).write.mode("overwrite").parquet(path)
    register_table(spark, model_database(spark, root), "data_test_results", path)
    return spark.read.parquet(path)


def build_trip_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh build and test of every model, one row per model with its layer and row count."""
    root = work_dir(spark, "models")
    counts, frames = build_models(spark, lake_sources(spark, data_dir), root)
    check_models(spark, frames, root)
    rows = [(m, MODEL_LAYERS[m], int(counts[m])) for m in MODEL_LAYERS]
    return spark.createDataFrame(rows, "model string, layer string, rows bigint")


def data_test_suite() -> list[quality.Check]:
    """The 55 declared tests over the models and seeds."""
    C = quality.Check
    suite: list[quality.Check] = []
    for svc, vendors in (("green", (1, 2)), ("yellow", (1, 2, 4))):
        m = f"stg_{svc}_tripdata"
        for col in ("vendor_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime"):
            suite.append(C(m, "not_null", (col,)))
        suite.append(C(m, "accepted_values", ("vendor_id",), vendors))
        suite.append(C(m, "accepted_values", ("ratecode_id",), (1, 2, 3, 4, 5, 6, 99)))
        suite.append(C(m, "accepted_values", ("payment_type",), (1, 2, 3, 4, 5, 6)))
        suite.append(C(m, "accepted_values", ("store_and_forward_flag",), ("Y", "N")))
        if svc == "green":
            suite.append(C(m, "accepted_values", ("trip_type",), (1, 2)))
    for m in ("stg_taxi_zones", "dim_zones"):
        for col in ("location_id", "borough", "zone", "service_zone"):
            suite.append(C(m, "not_null", (col,)))
        suite.append(C(m, "unique", ("location_id",)))
    for m in ("int_trips_clean_and_enrich", "fct_trips"):
        suite.append(C(m, "not_null", ("trip_id",)))
        suite.append(C(m, "unique", ("trip_id",)))
    for col in ("vendor_id", "service_type", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime"):
        suite.append(C("fct_trips", "not_null", (col,)))
    suite.append(C("fct_trips", "accepted_values", ("service_type",), ("Green", "Yellow")))
    m = "fct_monthly_zone_revenue"
    for col in ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips"):
        suite.append(C(m, "not_null", (col,)))
    suite.append(C(m, "accepted_values", ("service_type",), ("Green", "Yellow")))
    suite.append(C(m, "unique_combination_of_columns", ("pickup_zone", "revenue_month", "service_type")))
    for seed, code in (
        ("payment_type_lookup", "payment_type"),
        ("vendor_lookup", "vendor_id"),
        ("ratecode_lookup", "ratecode_id"),
        ("trip_type_lookup", "trip_type"),
    ):
        suite.append(C(seed, "not_null", (code,)))
        suite.append(C(seed, "unique", (code,)))
    return suite


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, then report each declared test's failure count."""
    root = work_dir(spark, "models")
    _, frames = build_models(spark, lake_sources(spark, data_dir), root)
    return check_models(spark, frames, root)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service in the lake, after staging and deduplication, and in the fact table.

    The counts are observed while the staged and fact tables are written.
    """
    root = work_dir(spark, "row_counts")
    lake_obs = {}
    stg_obs = {}
    paths = {}
    for svc in (GREEN, YELLOW):
        lo, so = Observation(f"lake_{svc.name}"), Observation(f"stg_{svc.name}")
        src = lake(spark, data_dir, svc).observe(lo, F.count(F.lit(1)).alias("rows"))
        d = trips.dedup_by_key(trips.stage_trips(src, svc)).observe(so, F.count(F.lit(1)).alias("rows"))
        paths[svc.name] = os.path.join(root, f"stg_{svc.name}_tripdata")
        d.write.mode("overwrite").parquet(paths[svc.name])
        lake_obs[svc.label], stg_obs[svc.label] = lo, so
    union = trips.union_all([spark.read.parquet(paths[s]) for s in ("green", "yellow")])
    enrich = trips.enrich_trips(union, read_table(spark, data_dir, "payment_type_lookup"))
    fo = Observation("fact")
    fct = trips.fact_trips(enrich, zones(spark, data_dir)).observe(
        fo,
        F.count(F.when(F.col("service_type") == "Green", 1)).alias("Green"),
        F.count(F.when(F.col("service_type") == "Yellow", 1)).alias("Yellow"),
    )
    fct.write.mode("overwrite").parquet(os.path.join(root, "fct_trips"))
    rows = [
        (label, int(lake_obs[label].get["rows"]), int(stg_obs[label].get["rows"]), int(fo.get[label]))
        for label in ("Green", "Yellow")
    ]
    return spark.createDataFrame(rows, "service_type string, lake_rows bigint, staged_rows bigint, fact_rows bigint")


# ---------------------------------------------------------------- DuckDB statements of the models


def _staged_select(svc: Service) -> str:
    src = {
        "vendor_id": "VendorID",
        "ratecode_id": "RatecodeID",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "pickup_datetime": svc.pickup,
        "dropoff_datetime": svc.dropoff,
        "store_and_forward_flag": "store_and_fwd_flag",
    }
    duck = {"int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}
    cols = []
    for name, kind in STAGED_COLUMNS:
        if name == "service_type":
            expr = f"'{svc.label}'"
        elif name == "trip_type" and svc.name == "yellow":
            expr = "1"
        elif name == "ehail_fee" and svc.name == "yellow":
            expr = "NULL"
        else:
            expr = src.get(name, name)
        cols.append(f"CAST({expr} AS {duck[kind]}) AS {name}")
    return f"SELECT {', '.join(cols)} FROM {svc.table}"


_KEY = ", ".join(["service_type"] + TRIP_KEY)
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in SURVIVOR_ORDER)

STAGE_TRIPS_SQL = f"{_staged_select(GREEN)}\nUNION ALL\n{_staged_select(YELLOW)}"

UNION_SERVICES_SQL = f"""
SELECT {', '.join(STAGED_NAMES)} FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER}) AS rn
    FROM ({STAGE_TRIPS_SQL}) s
) WHERE rn = 1
"""

HARMONIZE_SERVICES_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, congestion_surcharge, 'yellow' AS service_type
FROM yellow_trips
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, congestion_surcharge, 'green'
FROM green_trips
"""

_TRIP_ID = (
    "md5(concat_ws('-', "
    + ", ".join(
        f"coalesce({e}, '_dbt_utils_surrogate_key_null_')"
        for e in [
            "CAST(vendor_id AS VARCHAR)",
            "strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')",
            "strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S')",
            "CAST(pickup_location_id AS VARCHAR)",
            "CAST(dropoff_location_id AS VARCHAR)",
            "service_type",
            "printf('%.2f', fare_amount)",
            "CAST(passenger_count AS VARCHAR)",
            "printf('%.2f', trip_distance)",
        ]
    )
    + "))"
)

TRIP_SURROGATE_KEY_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       service_type, fare_amount, passenger_count, trip_distance, {_TRIP_ID} AS trip_id
FROM ({UNION_SERVICES_SQL}) u
"""

TRIP_MINUTES_BETWEEN_SQL = f"""
SELECT service_type, pickup_datetime, dropoff_datetime,
       date_diff('minute', pickup_datetime, dropoff_datetime) AS minutes
FROM ({HARMONIZE_SERVICES_SQL}) h
"""

ENRICH_TRIPS_SQL = f"""
SELECT {_TRIP_ID} AS trip_id, {', '.join('u.' + c for c in STAGED_NAMES)},
       date_diff('minute', u.pickup_datetime, u.dropoff_datetime) AS trip_duration_minutes,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM ({UNION_SERVICES_SQL}) u
LEFT JOIN payment_type_lookup p ON CAST(u.payment_type AS BIGINT) = p.payment_type
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

FACT_TRIPS_SQL = f"""
SELECT e.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM ({ENRICH_TRIPS_SQL}) e
LEFT JOIN taxi_zones pz ON e.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON e.dropoff_location_id = dz.LocationID
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       SUM(fare_amount) AS revenue_monthly_fare,
       SUM(extra) AS revenue_monthly_extra,
       SUM(mta_tax) AS revenue_monthly_mta_tax,
       SUM(tip_amount) AS revenue_monthly_tip_amount,
       SUM(tolls_amount) AS revenue_monthly_tolls_amount,
       SUM(ehail_fee) AS revenue_monthly_ehail_fee,
       SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       SUM(total_amount) AS revenue_monthly_total_amount,
       COUNT(*) AS total_monthly_trips,
       AVG(passenger_count) AS avg_monthly_passenger_count,
       AVG(trip_distance) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS_SQL}) f
GROUP BY 1, 2, 3
"""

DECODE_PAYMENT_TYPE_SQL = """
WITH codes AS (
    SELECT payment_type, COUNT(*) AS trips FROM (
        SELECT payment_type FROM yellow_trips UNION ALL SELECT payment_type FROM green_trips
    ) GROUP BY payment_type
)
SELECT c.payment_type, coalesce(p.description, 'Unknown') AS payment_type_description, c.trips
FROM codes c LEFT JOIN payment_type_lookup p ON c.payment_type = p.payment_type
"""

DUPLICATE_GROUPS_SQL = f"""
SELECT service_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
       store_and_fwd_flag, RatecodeID, COUNT(*) AS rows
FROM ({HARMONIZE_SERVICES_SQL}) h
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

_UNIFIED = (
    "VendorID, {p} AS pickup_datetime, {d} AS dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, {e} AS ehail_fee, improvement_surcharge, total_amount, {t} AS trip_type, congestion_surcharge, filename"
)

DEDUP_EXACT_SQL = f"""
SELECT DISTINCT 'yellow' AS service_type,
       {_UNIFIED.format(p='tpep_pickup_datetime', d='tpep_dropoff_datetime', e='CAST(NULL AS DOUBLE)', t='CAST(NULL AS BIGINT)')}
FROM yellow_trips
UNION ALL
SELECT DISTINCT 'green' AS service_type,
       {_UNIFIED.format(p='lpep_pickup_datetime', d='lpep_dropoff_datetime', e='ehail_fee', t='trip_type')}
FROM green_trips
"""

_LINEAGE = (
    "filename, regexp_extract(filename, '^(.*)_tripdata_', 1) AS source_taxi, "
    "regexp_extract(filename, '^(.*)_tripdata_([0-9]{4})-([0-9]{2})', 2) AS source_year, "
    "regexp_extract(filename, '^(.*)_tripdata_([0-9]{4})-([0-9]{2})', 3) AS source_month"
)
ADD_LINEAGE_COLUMNS_SQL = f"SELECT {_LINEAGE} FROM yellow_trips UNION ALL SELECT {_LINEAGE} FROM green_trips"

ROW_COUNTS_SQL = f"""
WITH lake AS (
    SELECT 'Yellow' AS service_type, COUNT(*) AS lake_rows FROM yellow_trips
    UNION ALL SELECT 'Green', COUNT(*) FROM green_trips
), stg AS (
    SELECT service_type, COUNT(*) AS staged_rows FROM ({UNION_SERVICES_SQL}) u GROUP BY 1
), fct AS (
    SELECT service_type, COUNT(*) AS fact_rows FROM ({FACT_TRIPS_SQL}) f GROUP BY 1
)
SELECT lake.service_type, lake.lake_rows, stg.staged_rows, fct.fact_rows
FROM lake JOIN stg USING (service_type) JOIN fct USING (service_type)
"""

SEED_TABLES_LOAD_SQL = """
SELECT 'payment_type_lookup' AS seed, CAST(payment_type AS INTEGER) AS code, description AS label FROM payment_type_lookup
UNION ALL SELECT 'vendor_lookup', CAST(vendor_id AS INTEGER), vendor_name FROM vendor_lookup
UNION ALL SELECT 'ratecode_lookup', CAST(ratecode_id AS INTEGER), ratecode_description FROM ratecode_lookup
UNION ALL SELECT 'trip_type_lookup', CAST(trip_type AS INTEGER), trip_type_description FROM trip_type_lookup
"""

BUILD_TRIP_MODELS_SQL = f"""
SELECT 'stg_green_tripdata' AS model, 'staging' AS layer, COUNT(*) AS rows FROM ({UNION_SERVICES_SQL}) u WHERE service_type = 'Green'
UNION ALL SELECT 'stg_yellow_tripdata', 'staging', COUNT(*) FROM ({UNION_SERVICES_SQL}) u WHERE service_type = 'Yellow'
UNION ALL SELECT 'stg_taxi_zones', 'staging', COUNT(*) FROM taxi_zones
UNION ALL SELECT 'dim_zones', 'marts', COUNT(*) FROM taxi_zones
UNION ALL SELECT 'int_trips_unioned', 'intermediate', COUNT(*) FROM ({UNION_SERVICES_SQL}) u
UNION ALL SELECT 'int_trips_clean_and_enrich', 'intermediate', COUNT(*) FROM ({UNION_SERVICES_SQL}) u
UNION ALL SELECT 'fct_trips', 'marts', COUNT(*) FROM ({FACT_TRIPS_SQL}) f
UNION ALL SELECT 'fct_monthly_zone_revenue', 'marts', COUNT(*) FROM ({MONTHLY_ZONE_REVENUE_SQL}) r
"""


def _test_sql() -> str:
    sources = {
        "stg_green_tripdata": f"SELECT * FROM ({UNION_SERVICES_SQL}) u WHERE service_type = 'Green'",
        "stg_yellow_tripdata": f"SELECT * FROM ({UNION_SERVICES_SQL}) u WHERE service_type = 'Yellow'",
        "stg_taxi_zones": DIM_ZONES_SQL,
        "dim_zones": DIM_ZONES_SQL,
        "int_trips_clean_and_enrich": ENRICH_TRIPS_SQL,
        "fct_trips": FACT_TRIPS_SQL,
        "fct_monthly_zone_revenue": MONTHLY_ZONE_REVENUE_SQL,
    }
    parts = []
    for c in data_test_suite():
        src = sources.get(c.model, f"SELECT * FROM {c.model}")
        cols = ", ".join(c.columns)
        if c.kind == "not_null":
            q = f"SELECT COUNT(*) FROM ({src}) m WHERE {c.columns[0]} IS NULL"
        elif c.kind == "unique":
            q = (
                f"SELECT COUNT(*) FROM (SELECT {cols} FROM ({src}) m WHERE {c.columns[0]} IS NOT NULL "
                f"GROUP BY {cols} HAVING COUNT(*) > 1) d"
            )
        elif c.kind == "accepted_values":
            vals = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in c.values)
            q = f"SELECT COUNT(DISTINCT {cols}) FROM ({src}) m WHERE {cols} IS NOT NULL AND {cols} NOT IN ({vals})"
        else:
            q = f"SELECT COUNT(*) FROM (SELECT {cols} FROM ({src}) m GROUP BY {cols} HAVING COUNT(*) > 1) d"
        parts.append(
            f"SELECT '{c.model}' AS model, '{c.kind}' AS test, '{','.join(c.columns)}' AS columns, ({q}) AS failures"
        )
    return "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) t"


RUN_DATA_TESTS_SQL = _test_sql()
