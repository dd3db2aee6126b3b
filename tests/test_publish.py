"""The chain from CSV text to the zone report, run in parts, again, and after a load that stopped."""

import os

import pytest

from triplake.plans import files, models, publish
from triplake.session import read_table
from triplake.sources.seeds import SEEDS

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"


def trip(day, total, location="1", vendor="1"):
    return f"{vendor},{day} 10:00:00,{day} 10:15:00,1,2.5,1,N,{location},2,1,{total},0,0,0,0,0,{total},0"


@pytest.fixture
def lines(spark):
    january, february = "yellow_tripdata_2019-01.csv", "yellow_tripdata_2019-02.csv"
    texts = {
        january: [HEADER, trip("2019-01-05", "10"), trip("2019-01-05", "10"), trip("2019-01-06", "x"), "1,2,3"],
        february: [HEADER, trip("2019-01-05", "10"), trip("2019-02-01", "7", "99"), trip("0000-00-00", "3")],
        files.ZONE_FILE: ['"LocationID","Borough","Zone","service_zone"', '1,"B","Old Town","S"', '2,"B","Harbour","S"'],
    }
    rows = [(name, i, text) for name, own in texts.items() for i, text in enumerate(own, 1)]
    return spark.createDataFrame([*rows, rows[-1]], "file_name string, line_no bigint, line string")


def report(rows):
    return sorted((r.pickup_zone, str(r.revenue_month), r.total_monthly_trips, r.revenue_monthly_total_amount) for r in rows.collect())


def test_report_is_the_same_in_one_load_or_several(spark, tiny, lines, scratch):
    seeds = {name: read_table(spark, tiny, name) for name, _, _ in SEEDS}
    want = [("Old Town", "2019-01-01", 2, 10.0), ("Unknown Zone", "2019-02-01", 1, 7.0), ("Old Town", "None", 1, 3.0)]
    once, parts = (os.path.join(scratch, name) for name in ("once", "parts"))
    assert report(publish.publish_zone_revenue(spark, lines, seeds, once)) == sorted(want)
    publish.publish_zone_revenue(spark, lines, seeds, parts, ["yellow_tripdata_2019-01.csv"])
    assert report(publish.publish_zone_revenue(spark, lines, seeds, parts)) == sorted(want)
    warehouse = files.csv_warehouse(spark, os.path.join(parts, "warehouse"))
    files.insert_new_trips(spark, lines, warehouse)  # nothing is new
    assert len(warehouse.loads()) == 2 and warehouse.read("rows").count() == 5
    assert [tuple(r) for r in warehouse.read("rejects").collect()] == [("yellow_tripdata_2019-01.csv", 5, "1,2,3")]
    database = models.model_database(spark, os.path.join(parts, "models"))
    assert spark.table(f"{database}.fct_trips").count() == 4
    assert spark.table(f"{database}.data_test_results").count() == 55


def test_an_unfinished_load_counts_for_nothing(spark, lines, scratch):
    table = files.csv_warehouse(spark, scratch)
    files.insert_new_trips(spark, lines, table, ["yellow_tripdata_2019-01.csv"])
    before = table.read("rows").count()
    # What a load leaves behind that stopped before its marker.
    table.read("rows").write.parquet(os.path.join(scratch, "rows", "load=stopped"))
    assert table.read("rows").count() == before == 3
    files.insert_new_trips(spark, lines, table)
    assert table.read("rows").count() == 5 and table.read("files").count() == 2
