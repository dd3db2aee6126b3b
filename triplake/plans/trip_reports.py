"""Reports that explain and check others: revenue removed as repeats, travel times, boroughs against zones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from triplake.operators import reports
from triplake.plans import models
from triplake.session import work_dir


def reconcile_revenue_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why lake and model revenue differ: trips removed as copies or as conflicting records, by month and service."""
    return reports.removed_by_dedup(models.stage_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and slow (nine tenths) travel minutes for every pair of pickup and dropoff locations."""
    keys = ["pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone"]
    times = reports.grouped_quantiles(models.fact(spark, data_dir), keys, "trip_duration_minutes", {"median_minutes": 5, "p90_minutes": 9})
    return times.select(*keys, times["rows"].alias("trips"), "median_minutes", "p90_minutes")


def zone_revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup borough, once its totals agree with those of the zone report.

    Both reports come from one stored fact table. A difference raises an error that names the first month.
    """
    path = os.path.join(work_dir(spark, "borough-revenue"), "facts")
    models.fact(spark, data_dir).write.parquet(path)
    fact = spark.read.parquet(path)
    report = reports.borough_revenue(fact)
    wrong = reports.differing_totals(report, reports.monthly_zone_revenue(fact)).first()
    if wrong is not None:
        raise ValueError(f"borough and zone revenue differ: {wrong.asDict()}")
    return report


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet use per day and service: the most trips under way at once, since when, and the average."""
    path = os.path.join(work_dir(spark, "trips-under-way"), "changes")
    reports.level_changes(models.union_services(spark, data_dir)).write.parquet(path)
    return reports.trips_under_way(spark.read.parquet(path))


def _equal(columns: list[str]) -> str:
    return " AND ".join(f"a.{c} IS NOT DISTINCT FROM k.{c}" for c in columns)


RECONCILE_REVENUE_REPORTS_SQL = f"""
WITH staged AS ({models.STAGE_TRIPS_SQL}), kept AS ({models.UNION_SERVICES_SQL}),
a AS (SELECT *, count(*) AS n FROM staged GROUP BY ALL),
b AS (
    SELECT a.*, {_equal(models.STAGED_NAMES)} AS same FROM a JOIN kept k ON {_equal(["service_type", *models.TRIP_KEY])}
),
c AS (SELECT *, CAST(round(CAST(total_amount AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount FROM b)
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(sum(n) AS BIGINT) AS lake_trips, sum(n * amount) AS lake_revenue,
       CAST(count(*) FILTER (same) AS BIGINT) AS model_trips, coalesce(sum(amount) FILTER (same), 0) AS model_revenue,
       CAST(coalesce(sum(n - 1) FILTER (same), 0) AS BIGINT) AS copied_trips, coalesce(sum((n - 1) * amount) FILTER (same), 0) AS copied_revenue,
       CAST(coalesce(sum(n) FILTER (NOT same), 0) AS BIGINT) AS conflicting_trips, coalesce(sum(n * amount) FILTER (NOT same), 0) AS conflicting_revenue
FROM c GROUP BY 1, 2
"""

ROUTE_TRAVEL_TIMES_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, count(*) AS trips,
       quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.5) AS median_minutes,
       quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.9) AS p90_minutes
FROM ({models.FACT_TRIPS_SQL}) GROUP BY ALL
"""

ZONE_REVENUE_BY_BOROUGH_SQL = f"""
SELECT pickup_borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       {", ".join(f"sum({src}) AS {out}" for src, out in reports.ZONE_REVENUE_SUMS)}, count(*) AS total_monthly_trips
FROM ({models.FACT_TRIPS_SQL}) GROUP BY 1, 2, 3
"""

# Cuts every trip at midnight, then counts within each day.
TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT service_type, pickup_datetime AS a, dropoff_datetime AS b FROM ({models.UNION_SERVICES_SQL}) WHERE dropoff_datetime > pickup_datetime),
days AS (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM trips),
parts AS (SELECT service_type, d, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b FROM days),
moments AS (SELECT service_type, d, t, sum(c) AS c FROM (SELECT service_type, d, a AS t, 1 AS c FROM parts UNION ALL SELECT service_type, d, b, -1 FROM parts) GROUP BY ALL),
levels AS (SELECT *, sum(c) OVER (PARTITION BY service_type, d ORDER BY t) AS level FROM moments),
peaks AS (SELECT service_type, d, CAST(max(level) AS BIGINT) AS peak_trips, arg_min(t, (-level, t)) AS peak_from FROM levels GROUP BY ALL),
shares AS (SELECT service_type, d, sum(epoch_us(b) - epoch_us(a)) / 86400000000 AS avg_trips FROM parts GROUP BY ALL)
SELECT CAST(d AS DATE) AS trip_date, service_type, peak_trips, peak_from, avg_trips FROM peaks JOIN shares USING (service_type, d)
"""
