"""Trip reports on a few trips whose results are written by hand."""

from decimal import Decimal

import pytest

from triplake.operators import reports, trips
from triplake.plans import files
from triplake.schemas import STAGED_COLUMNS, YELLOW


def staged(spark, changes):
    base = {"vendor_id": 1, "service_type": "Yellow", "pickup_location_id": 1, "dropoff_location_id": 2, "total_amount": 10.0}
    schema = "i int, " + ", ".join(f"{c} {'string' if kind == 'timestamp_ntz' else kind}" for c, kind in STAGED_COLUMNS)
    rows = [(0, *[(base | {"pickup_datetime": "2019-01-05 10:00:00"} | change).get(c) for c, _ in STAGED_COLUMNS]) for change in changes]
    return spark.createDataFrame(rows, schema).select(*[trips.F.col(c).cast(kind) for c, kind in STAGED_COLUMNS])


def test_removed_trips_are_copies_or_conflicts(spark):
    rows = staged(spark, [{}, {}, {}, {"total_amount": -10.0}, {"pickup_datetime": "2019-02-01 00:00:00", "total_amount": 0.125}])
    got = sorted(tuple(r)[1:] for r in reports.removed_by_dedup(rows).collect())
    d = Decimal
    # The refund survives, as the smaller amount comes first; all three charges conflict with it.
    assert got == [("Yellow", 1, d("0.13"), 1, d("0.13"), 0, d("0.00"), 0, d("0.00")), ("Yellow", 4, d("20.00"), 1, d("-10.00"), 0, d("0.00"), 3, d("30.00"))]
    copies = reports.removed_by_dedup(staged(spark, [{}, {}, {"total_amount": 11.0}])).first()
    assert tuple(copies)[2:] == (3, d("31.00"), 1, d("10.00"), 1, d("10.00"), 1, d("11.00"))


def test_quantiles_lie_between_neighbours(spark):
    rows = [("a", 20), ("a", 10), ("b", 7), (None, -5), (None, 0), (None, 5000), ("c", None), ("c", 4), *[("d", i) for i in range(11)]]
    df = spark.createDataFrame(rows, "k string, minutes int")
    got = {r.k: tuple(r)[1:] for r in reports.grouped_quantiles(df, ["k"], "minutes", {"median": 5, "slow": 9}).collect()}
    assert got == {"a": (2, 15.0, pytest.approx(19)), "b": (1, 7.0, 7.0), None: (3, 0.0, pytest.approx(4000)), "c": (2, 4.0, 4.0), "d": (11, 5.0, 9.0)}


def test_reports_that_differ_are_named(spark):
    report = spark.createDataFrame([("2019-01-01", "Green", 2)], "m string, service_type string, total_monthly_trips long")
    report = report.select(trips.F.col("m").cast("date").alias("revenue_month"), "service_type", "total_monthly_trips", *[trips.F.lit(1.5).alias(out) for _, out in reports.ZONE_REVENUE_SUMS])
    assert reports.differing_totals(report, report).isEmpty()
    assert reports.differing_totals(report, report.withColumn("revenue_monthly_fare", trips.F.lit(1.6))).count() == 1


def test_every_line_that_blocks_a_file_is_listed(spark, scratch):
    # Lines made up for the test, in a column order of their own.
    names = YELLOW.column_names[::-1]
    good = {c: "" for c in names} | {YELLOW.pickup: "2019-01-05 10:00:00", "VendorID": "1.0"}
    line = lambda **change: ",".join((good | change)[c] for c in names)
    texts = [",".join(names), line(), line(VendorID="x", fare_amount="y") + "\r", line() + ",", "", line(passenger_count="1.5")]
    name = "yellow_tripdata_2019-01.csv"
    rows = [(name, i, t) for i, t in enumerate(texts, 1)] + [("yellow_tripdata_2019-02.csv", i, t) for i, t in enumerate(texts[:2], 1)]
    lines = spark.createDataFrame([*rows, rows[2]], "file_name string, line_no bigint, line string")
    status = {r.file_name: (r.status, r.first_bad_line) for r in files.land_files(spark, lines, scratch).collect()}
    assert status == {name: ("failed", 3), "yellow_tripdata_2019-02.csv": ("landed", None)}
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/_rejects/yellow").collect()))
    assert got == [(name, 3, texts[2], "bad_value", "fare_amount"), (name, 4, texts[3], "field_count", None), (name, 6, texts[5], "bad_value", "passenger_count")]


def test_csv_rows_can_be_queried_by_name(spark, tiny):
    rows = files.external_csv_positional(spark, tiny)
    table = spark.table("yellow_trips_csv")
    assert table.columns == rows.columns and 0 < table.count() == rows.count()


def test_trips_under_way_past_midnight(spark):
    day = lambda t: f"2019-01-0{t}"
    trips_ = [
        ("Green", day("1 10:00:00"), day("1 12:00:00")),
        ("Green", day("1 12:00:00"), day("1 18:00:00")),  # begins as the first one ends
        ("Green", day("1 18:00:00"), day("4 00:00:00")),  # over two midnights, up to a third
        ("Green", day("3 00:00:00"), day("3 12:00:00")),
        ("Green", day("5 10:00:00"), day("5 10:00:00")),
        ("Yellow", day("2 06:00:00"), day("2 05:00:00")),
    ]
    rows = spark.createDataFrame(trips_, "service_type string, a string, b string")
    rows = rows.selectExpr("service_type", "cast(a as timestamp_ntz) as pickup_datetime", "cast(b as timestamp_ntz) as dropoff_datetime")
    got = sorted((str(r.trip_date)[-2:], r.peak_trips, str(r.peak_from)[8:], r.avg_trips) for r in reports.trips_under_way(reports.level_changes(rows)).collect())
    assert got == [("01", 1, "01 10:00:00", 14 / 24), ("02", 1, "02 00:00:00", 1.0), ("03", 2, "03 00:00:00", 1.5)]
