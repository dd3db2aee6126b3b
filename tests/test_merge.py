import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from triplake.operators import merge
from triplake.plans.loads import backfill, keys_of_several_files, load_month
from triplake.schemas import YELLOW
from triplake.sources.tables import write_partitioned

YDDL = ", ".join(f"{n} {t}" for n, t in YELLOW.columns) + ", filename string"


def yellow_row(file_month, vendor=1, pu=161, fare=10.0, minute=0):
    t = dt.datetime(2019, file_month, 3, 10, minute)
    vals = dict(VendorID=vendor, tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=9),
                passenger_count=1, trip_distance=1.5, RatecodeID=1, store_and_fwd_flag="N", PULocationID=pu,
                DOLocationID=236, payment_type=1, fare_amount=fare, extra=0.5, mta_tax=0.5, tip_amount=1.0,
                tolls_amount=0.0, improvement_surcharge=0.3, total_amount=fare + 2.3, congestion_surcharge=2.5)
    return tuple(vals[c] for c in YELLOW.column_names) + (YELLOW.file_name(2019, file_month),)


def lake(spark):
    rows = [yellow_row(1), yellow_row(1), yellow_row(1, pu=74),
            yellow_row(2), yellow_row(2, pu=12), yellow_row(2, pu=12),
            yellow_row(3, pu=12), yellow_row(3, pu=99)]
    return spark.createDataFrame(rows, YDDL)


def test_insert_only_keeps_source_repeats(spark):
    t = spark.createDataFrame([("a",), ("b",)], "k string")
    s = spark.createDataFrame([("b",), ("c",), ("c",), (None,)], "k string")
    assert sorted(r.k or "" for r in merge.insert_only(t, s, "k").collect()) == ["", "c", "c"]
    assert sorted(r.k or "" for r in merge.insert_only(t, s, "k", dedup_source=True).collect()) == ["", "c"]


def test_upsert_null_keys_never_match_unless_null_safe(spark):
    t = spark.createDataFrame([(None, 1), ("a", 1)], "k string, v int")
    s = spark.createDataFrame([(None, 2), ("a", 2)], "k string, v int")
    plain = sorted((r.k or "", r.v) for r in merge.upsert(t, s, ["k"]).collect())
    safe = sorted((r.k or "", r.v) for r in merge.upsert(t, s, ["k"], null_safe=True).collect())
    assert plain == [("", 1), ("", 2), ("a", 2)]
    assert safe == [("", 2), ("a", 2)]


def test_require_unique_raises(spark):
    with pytest.raises(merge.DuplicateKeyError):
        merge.require_unique(spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int"), ["k"])


def test_loading_a_month_twice_inserts_nothing(spark, scratch):
    lk = lake(spark)
    table = f"{scratch}/yellow"
    first = load_month(spark, lk, table, YELLOW, 2019, 1)
    assert first.count() == 3
    again = load_month(spark, lk, table, YELLOW, 2019, 1)
    assert again.count() == 0


def test_backfill_equals_month_by_month(spark, scratch):
    lk = lake(spark)
    one = backfill(spark, lk, f"{scratch}/bf", YELLOW, "2019-01", "2019-03")
    for m in (1, 2, 3):
        load_month(spark, lk, f"{scratch}/mm", YELLOW, 2019, m)
    mm = spark.read.parquet(f"{scratch}/mm").drop("pickup_month")
    cols = sorted(one.columns)
    assert sorted(map(tuple, one.select(cols).collect())) == sorted(map(tuple, mm.select(cols).collect()))
    # rerunning the range adds nothing
    again = backfill(spark, lk, f"{scratch}/bf", YELLOW, "2019-01", "2019-03")
    assert again.count() == one.count()


def test_only_keys_of_several_files_are_joined(spark):
    rows = [("0a", "f1"), ("0a", "f1"), ("0b", "f2"), ("0b", "f1"), ("0b", "f2"), ("0c", "f2")]
    found = keys_of_several_files(spark.createDataFrame(rows, "unique_row_id string, filename string"))
    assert [tuple(r) for r in found.collect()] == [("0b", "f1")]


def test_upsert_table_rewrites_only_touched_partitions(spark, scratch):
    path = f"{scratch}/t"
    t = spark.createDataFrame([("a", 1, "2019-01"), ("b", 1, "2019-02")], "k string, v int, p string")
    t.write.partitionBy("p").parquet(path)
    s = spark.createDataFrame([("a", 2, "2019-01"), ("c", 2, "2019-01")], "k string, v int, p string")
    merge.upsert_table(spark, path, s, ["k"], "p", f"{scratch}/stage")
    got = sorted((r.k, r.v, r.p) for r in spark.read.parquet(path).collect())
    assert got == [("a", 2, "2019-01"), ("b", 1, "2019-02"), ("c", 2, "2019-01")]


def test_pending_files_lists_only_missing_months(spark, scratch):
    from triplake.plans.loads import pending_month_files

    for svc, files in (("yellow", ["yellow_tripdata_2019-01.csv", "yellow_tripdata_2019-03.csv"]),
                       ("green", ["green_tripdata_2019-02.csv"])):
        spark.createDataFrame([(f,) for f in files], "filename string").write.parquet(f"{scratch}/{svc}_trips.parquet")
    got = sorted(tuple(r) for r in pending_month_files(spark, scratch, ("green", "yellow"), "2019-01", "2019-03").collect())
    assert got == [
        ("green", 2019, 1, "green_tripdata_2019-01.csv"),
        ("green", 2019, 3, "green_tripdata_2019-03.csv"),
        ("yellow", 2019, 2, "yellow_tripdata_2019-02.csv"),
    ]


def test_newer_than_is_strict_with_lookback(spark):
    t0 = dt.datetime(2019, 1, 1, 10, 0, 0)
    df = spark.createDataFrame([(t0,), (t0 + dt.timedelta(seconds=1),), (t0 - dt.timedelta(seconds=30),)], "p timestamp_ntz")
    assert merge.newer_than(df, "p", None).count() == 3  # empty target keeps everything
    assert [r.p for r in merge.newer_than(df, "p", t0).collect()] == [t0 + dt.timedelta(seconds=1)]  # equal is dropped
    assert merge.newer_than(df, "p", t0, lookback_seconds=60).count() == 3
    assert merge.newer_than(df, "p", dt.datetime(2041, 1, 1)).count() == 0  # a far-future bound blocks all


def test_upsert_stopped_while_replacing_partitions_is_finished_later(spark, scratch, monkeypatch):
    path, stage = f"{scratch}/t", f"{scratch}/stage"
    schema = "k string, v int, p string"
    merge.upsert_table(spark, path, spark.createDataFrame([("a", 1, "x"), ("b", 1, "x"), ("c", 1, None)], schema), ["k"], "p", stage)

    def lost(*args):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(merge, "_replace_partitions", lost)
        with pytest.raises(RuntimeError):
            merge.upsert_table(spark, path, spark.createDataFrame([("a", 2, "x")], schema), ["k"], "p", stage)
    # As after a crash between removing the old files and moving in the new ones.
    shutil.rmtree(f"{path}/p=x")
    merge.upsert_table(spark, path, spark.createDataFrame([("d", 3, None)], schema), ["k"], "p", stage)
    got = sorted((r.k, r.v, r.p) for r in spark.read.parquet(path).collect())
    assert got == [("a", 2, "x"), ("b", 1, "x"), ("c", 1, None), ("d", 3, None)]


def test_partitioned_writer_replaces_the_table_and_bounds_its_files(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.range(6000).selectExpr("id", "1 AS vendor", "if(id < 5000, 0, id % 20) AS p")
    write_partitioned(rows.withColumn("p", F.lit(99)), path, "p", ["vendor"])
    write_partitioned(rows, path, "p", ["vendor"])
    back = spark.read.parquet(path)
    assert back.count() == 6000 and back.where("p = 99").count() == 0
    files = back.select("p", F.input_file_name().alias("f")).distinct()
    assert files.count() <= 20 + 8  # partition values plus writing tasks
    assert files.where("p = 0").count() > 1  # the hot value is split
