"""Aggregate reports: revenue by location or zone, duplicates, file profiles.

All of them are single ``groupBy`` aggregates, so Spark combines partially on the
map side before the shuffle; a hot pickup location shrinks to one partial row
per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.text import money
from triplake.functions.times import epoch_micros
from triplake.operators.trips import file_month_start
from triplake.schemas import LOCATION_REVENUE_SUMS, STAGED_NAMES, SURVIVOR_ORDER, TRIP_KEY, ZONE_REVENUE_SUMS


def revenue_by_location(trips: DataFrame) -> DataFrame:
    """Monthly revenue per pickup location id and service over harmonised trips.

    Sums ignore nulls (a sum over only nulls is null); averages are over non-null
    values. Rows are not deduplicated; stray pickup dates form their own months.
    """
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        F.trunc(F.col("pickup_datetime"), "month").cast("timestamp_ntz").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(out) for src, out in LOCATION_REVENUE_SUMS],
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service over the fact table.

    A null zone becomes 'Unknown Zone' before grouping, so it joins a real zone of
    that name in one group.
    """
    return fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        F.trunc(F.col("pickup_datetime"), "month").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(out) for src, out in ZONE_REVENUE_SUMS],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def duplicate_groups(df: DataFrame, keys: list[str], min_rows: int = 2) -> DataFrame:
    """Row count per key (nulls group together), keeping groups of ``min_rows`` or more."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_rows)


def avg_price_by_brand(products: DataFrame) -> DataFrame:
    """Mean numeric price per exact brand text, rounded half away from zero, highest first."""
    return (
        products.groupBy("brand")
        .agg(F.round(F.avg("price_value"), 2).alias("avg_price"))
        .orderBy(F.col("avg_price").desc_nulls_last())
    )


def late_rows_by_file(trips: DataFrame) -> DataFrame:
    """Per source file: pickups before or after the file's month, pickup range, negative durations.

    ``trips`` is harmonised (``pickup_datetime``, ``dropoff_datetime``, ``filename``).
    """
    start = file_month_start(F.col("filename"))
    nxt = F.timestamp_add("MONTH", F.lit(1), start)
    p = F.col("pickup_datetime")
    return trips.groupBy("filename").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(p < start, 1)).alias("earlier_rows"),
        F.count(F.when(p >= nxt, 1)).alias("later_rows"),
        F.min(p).alias("min_pickup"),
        F.max(p).alias("max_pickup"),
        F.count(F.when(F.col("dropoff_datetime") < p, 1)).alias("negative_durations"),
    )


def duplicates_by_file(trips: DataFrame, all_cols: list[str], key_cols: list[str]) -> DataFrame:
    """Per source file: rows, distinct rows, repeated trip keys and keys seen in earlier files.

    ``trips`` carries ``service_type`` and ``filename``. The lake is shuffled once,
    into one row per distinct (file, row) with its copy count; every other figure
    is an aggregate of that much smaller table, so a trip copied many times never
    sits whole in one task.
    """
    cols = [c for c in all_cols if c not in ("service_type", "filename")]
    distinct = trips.groupBy("service_type", "filename", *cols).agg(F.count(F.lit(1)).alias("n"))
    per_file = distinct.groupBy("filename").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_key = distinct.groupBy("service_type", "filename", *key_cols).agg(F.sum("n").alias("n"))
    repeated = (
        per_key.where(F.col("n") >= 2).groupBy("filename").agg(F.count(F.lit(1)).alias("repeated_keys"))
    )
    first_file = per_key.groupBy("service_type", *key_cols).agg(F.min("filename").alias("first_file"))
    in_earlier = per_key.alias("a").join(
        first_file.alias("b"),
        [F.col("a.service_type") == F.col("b.service_type")]
        + [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key_cols],
        "inner",
    )
    in_earlier = (
        in_earlier.where(F.col("a.filename") > F.col("b.first_file"))
        .groupBy(F.col("a.filename").alias("filename"))
        .agg(F.count(F.lit(1)).alias("keys_in_earlier_files"))
    )
    out = per_file.join(repeated, "filename", "left").join(in_earlier, "filename", "left")
    return out.select(
        "filename",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        F.coalesce("keys_in_earlier_files", F.lit(0)).cast("bigint").alias("keys_in_earlier_files"),
    )


def window_summary(metrics: DataFrame, key_col: str = "PULocationID") -> DataFrame:
    """Per window: locations, total trips and revenue rounded to two places, in window order."""
    return (
        metrics.groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("locations"),
            F.sum("num_trips").alias("total_trips"),
            F.round(F.sum(F.col("total_revenue").cast("decimal(38,10)")), 2).cast("decimal(38,2)").alias("revenue"),
        )
        .orderBy("window_start")
    )


def borough_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup borough and service over the fact table; trips without a borough form one group."""
    month = F.trunc(F.col("pickup_datetime"), "month").alias("revenue_month")
    sums = [F.sum(src).alias(out) for src, out in ZONE_REVENUE_SUMS]
    return fact.groupBy("pickup_borough", month, "service_type").agg(*sums, F.count(F.lit(1)).alias("total_monthly_trips"))


def differing_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Months and services whose trips or revenue differ between two monthly reports, with the differences.

    Amounts count as equal when they differ by less than half a cent.
    """
    measures = ["total_monthly_trips", *[out for _, out in ZONE_REVENUE_SUMS]]
    signed = lambda report, sign: report.select("revenue_month", "service_type", *[(F.coalesce(F.col(m), F.lit(0)) * sign).alias(m) for m in measures])
    totals = signed(a, 1).union(signed(b, -1)).groupBy("revenue_month", "service_type").agg(*[F.sum(m).alias(m) for m in measures])
    differs = F.exists(F.array(*[F.col(m).cast("double") for m in measures]), lambda x: F.abs(x) >= 0.005)
    return totals.where(differs)


def removed_by_dedup(staged: DataFrame) -> DataFrame:
    """Per month and service: staged trips, those that deduplication keeps, and why the others go.

    A removed row is ``copied`` when it equals its key's survivor in every column, else ``conflicting``.
    Identical rows are counted first and each key then carries its survivor's count along, so nothing
    is joined back and a trip repeated many times shrinks before the shuffle.
    """
    keys = ["service_type", *TRIP_KEY]
    rest = [c for c in STAGED_NAMES if c not in keys and c not in SURVIVOR_ORDER]
    amount = F.coalesce(money(F.col("total_amount")), F.lit(0))
    variants = staged.groupBy(*STAGED_NAMES).agg(F.count(F.lit(1)).alias("n"))
    variants = variants.withColumn("amount", amount).withColumn("revenue", (F.col("n") * F.col("amount")).cast("decimal(28,2)"))
    survivor = F.min(F.struct(*SURVIVOR_ORDER, *rest, "n", "amount", "revenue")).alias("kept")
    per_key = variants.groupBy(*keys).agg(survivor, F.sum("n").alias("lake_trips"), F.sum("revenue").alias("lake_revenue"))
    month = F.trunc("pickup_datetime", "month").alias("revenue_month")
    measures = {
        "lake": ("lake_trips", "lake_revenue"),
        "model": ("1", "kept.amount"),
        "copied": ("kept.n - 1", "kept.revenue - kept.amount"),
        "conflicting": ("lake_trips - kept.n", "lake_revenue - kept.revenue"),
    }
    sums = []
    for name, (trips, revenue) in measures.items():
        sums.append(F.sum(F.expr(trips)).cast("bigint").alias(f"{name}_trips"))
        sums.append(F.sum(F.expr(revenue)).cast("decimal(18,2)").alias(f"{name}_revenue"))
    return per_key.groupBy(month, "service_type").agg(*sums)


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, tenths: dict[str, int]) -> DataFrame:
    """Exact interpolated quantiles of a whole-number column per group, and its row count ``rows``.

    ``tenths`` maps output columns to quantiles in tenths. The quantile q of n sorted values lies at
    position q * (n - 1), between two neighbours. Rows are first counted per value, so a group is never
    gathered row by row, only value by value. Nulls count as rows but not as values; keys may be null.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("count"))
    known = F.when(F.col(value).isNotNull(), F.col("count")).otherwise(0)
    group = Window.partitionBy(*keys)
    counts = counts.withColumn("n", F.sum(known).over(group)).withColumn("upto", F.sum(known).over(group.orderBy(value)))
    out = []
    for name, tenth in tenths.items():
        place = (F.col("n") - 1) * tenth  # in tenths of a position, to stay exact
        at = lambda position: F.min(F.when(F.col("upto") > position, F.col(value)))
        low, high = at(F.floor(place / 10)), at(F.ceil(place / 10))
        out.append((low + (high - low) * F.max(place % 10) / 10).cast("double").alias(name))
    return counts.groupBy(*keys).agg(F.sum("count").alias("rows"), *out)


def level_changes(trips: DataFrame) -> DataFrame:
    """By how many the trips under way change at each moment of each service.

    A trip counts from its pickup up to its dropoff; one that doesn't end after it began never counts.
    """
    real = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    change = lambda time, by: real.select("service_type", F.to_date(time).alias("trip_date"), F.col(time).alias("at"), F.lit(by).alias("change"))
    both = change("pickup_datetime", 1).union(change("dropoff_datetime", -1))
    return both.groupBy("service_type", "trip_date", "at").agg(F.sum("change").alias("change"))


def trips_under_way(changes: DataFrame) -> DataFrame:
    """Per day and service: most trips at once, since when, and the day's average.

    ``changes`` comes from ``level_changes``; it is read twice, so store it first. Totals by day give the
    trips that run past each midnight, also into days on which nothing begins or ends. They open the day's
    running sum, so every day is summed up on its own.
    """
    days = Window.partitionBy("service_type").orderBy("trip_date")
    daily = changes.groupBy("service_type", "trip_date").agg(F.sum("change").alias("net"))
    daily = daily.withColumn("after", F.sum("net").over(days)).withColumn("next", F.lead("trip_date").over(days))
    until = F.when(F.col("after") > 0, F.date_sub("next", 1)).otherwise(F.col("trip_date"))
    daily = daily.select("service_type", (F.col("after") - F.col("net")).alias("before"), "after", F.col("trip_date").alias("first"), F.explode(F.sequence("trip_date", until)).alias("trip_date"))
    midnights = daily.select("service_type", "trip_date", F.col("trip_date").cast("timestamp_ntz").alias("at"), F.when(F.col("trip_date") == F.col("first"), F.col("before")).otherwise(F.col("after")).alias("change"))

    moments = changes.unionByName(midnights).groupBy("service_type", "trip_date", "at").agg(F.sum("change").alias("change"))
    day = Window.partitionBy("service_type", "trip_date").orderBy("at")
    end = F.date_add("trip_date", 1).cast("timestamp_ntz")
    moments = moments.withColumn("level", F.sum("change").over(day)).withColumn("until", F.coalesce(F.lead("at").over(day), end))
    length = epoch_micros(F.col("until")) - epoch_micros(F.col("at"))
    found = moments.groupBy("trip_date", "service_type").agg(
        F.max("level").alias("peak_trips"),
        F.max_by("at", F.struct("level", -epoch_micros(F.col("at")))).alias("peak_from"),
        (F.sum(F.col("level") * length) / F.lit(86_400_000_000)).alias("avg_trips"),
    )
    return found.where("peak_trips > 0")
