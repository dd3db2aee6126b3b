import datetime as dt

from pyspark.sql import functions as F

from triplake.functions import keys
from triplake.functions.text import lenient
from triplake.functions.times import epoch_millis, minutes_between, utc_wall_clock


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_minutes_between_counts_boundaries(spark):
    rows = [
        (ts("2020-01-01 00:00:59"), ts("2020-01-01 00:01:00"), 1),
        (ts("2020-01-01 00:01:00"), ts("2020-01-01 00:00:59"), -1),
        (ts("2020-01-01 00:00:00"), ts("2020-01-01 00:00:59"), 0),
        (ts("2020-01-01 10:00:00"), ts("2020-01-03 10:00:30"), 2 * 24 * 60),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want int")
    got = df.select(minutes_between(F.col("a"), F.col("b")).alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_epoch_millis_reads_zone_less_time_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(ts("1970-01-01 00:00:00"),), (ts("1969-12-31 23:59:59"),), (ts("2020-03-02 00:03:16.931"),)],
            "t timestamp_ntz",
        )
        got = [r.ms for r in df.select(epoch_millis(F.col("t")).alias("ms")).collect()]
        assert got == [0, -1000, 1583107396931]
        back = df.select(utc_wall_clock(epoch_millis(F.col("t"))).alias("b"), "t").collect()
        assert all(r.b == r.t for r in back)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_row_keys_separator_avoids_collisions(spark):
    rows = [(1, ts("2020-01-01 00:00:00"), ts("2020-01-01 00:10:00"), 1, 23, 5.0, 1.2),
            (1, ts("2020-01-01 00:00:00"), ts("2020-01-01 00:10:00"), 12, 3, 5.0, 1.2)]
    df = spark.createDataFrame(
        rows,
        "VendorID bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "PULocationID bigint, DOLocationID bigint, fare_amount double, trip_distance double",
    )
    got = df.select(
        keys.row_key().alias("k"), keys.row_key(sep="|").alias("ks"), keys.row_key_binary().alias("k5")
    ).collect()
    assert got[0].k == got[1].k
    assert got[0].ks != got[1].ks
    assert len(got[0].k5) == 16


def test_row_key_text_forms(spark):
    import hashlib

    df = spark.createDataFrame(
        [(None, ts("2020-01-01 01:02:03"), None, 7, 8, 10000000.0, 0.1)],
        "VendorID bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "PULocationID bigint, DOLocationID bigint, fare_amount double, trip_distance double",
    )
    text = "2020-01-01 01:02:0378" + "10000000.00" + "0.10"
    wide = "2020-01-01T01:02:0378" + "10000000.00" + "0.10"
    r = df.select(keys.row_key().alias("k"), keys.row_key_wide().alias("w")).first()
    assert r.k == hashlib.md5(text.encode("utf-8")).hexdigest()
    assert r.w == hashlib.md5(wide.encode("utf-16-le")).hexdigest()


def test_surrogate_key_marks_nulls(spark):
    import hashlib

    df = spark.createDataFrame(
        [(None, None, None, 1, 2, "Green", 3.456, None, 1.0)],
        "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, "
        "dropoff_location_id int, service_type string, fare_amount double, passenger_count int, trip_distance double",
    )
    n = keys.SURROGATE_NULL
    text = "-".join([n, n, n, "1", "2", "Green", "3.46", n, "1.00"])
    assert df.select(keys.surrogate_key().alias("k")).first().k == hashlib.md5(text.encode()).hexdigest()


def test_lenient_integer_and_time_rules(spark):
    vals = ["1", " 2 ", "1.0", "2.00", "1.5", "abc", "NA", "N/A", "", "-", "-3"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(lenient(F.col("v"), "bigint").alias("x")).collect()]
    assert got == [1, 2, 1, 2, None, None, None, None, None, None, -3]
    times = ["2020-01-01 00:00:00", "01/02/2020 10:00:00 AM", "0000-00-00 00:00:00", "2020-02-30 00:00:00"]
    df = spark.createDataFrame([(v,) for v in times], "v string")
    got = [r.x for r in df.select(lenient(F.col("v"), "timestamp_ntz").alias("x")).collect()]
    assert got == [ts("2020-01-01 00:00:00"), None, None, None]
