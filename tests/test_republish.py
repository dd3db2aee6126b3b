"""Corrected months and loads into tables that already have rows, on trips made up for the test."""

import os

from triplake.plans import files
from triplake.schemas import YELLOW

NAMES = YELLOW.column_names


def line(pickup, total, vendor="1"):
    row = {"VendorID": vendor, YELLOW.pickup: pickup, YELLOW.dropoff: pickup, "PULocationID": "7", "DOLocationID": "8", "fare_amount": "1", "trip_distance": "1", "total_amount": str(total)}
    return ",".join(row.get(c, "") for c in NAMES)


def csv(spark, texts):
    rows = [(name, i, t) for name, own in texts.items() for i, t in enumerate([",".join(NAMES), *own], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def write_lake_table(spark, folder, svc, rows):
    columns = [f"CAST({'p' if c == svc.pickup else 't' if c == 'total_amount' else '7' if c == 'PULocationID' else 'NULL'} AS {kind}) AS {c}" for c, kind in svc.columns]
    spark.createDataFrame(rows, "filename string, p string, t double").selectExpr(*columns, "filename").write.parquet(f"{folder}/{svc.table}.parquet")


def test_upserts_go_into_a_table_with_rows(spark, scratch):
    january, february = "yellow_tripdata_2019-01.csv", "yellow_tripdata_2019-02.csv"
    first = {january: [line("2019-01-06 10:00:00", 20), line("2019-01-07 10:00:00", 1), line("never", 4)]}
    both = first | {february: [line("2019-01-06 10:00:00", 30), line("2019-02-01 10:00:00", 2)]}
    got = lambda table: sorted((r.filename[16:23], float(r.total_amount)) for r in table.collect())
    assert got(files.upsert_json_trips(spark, csv(spark, first), scratch)) == [("2019-01", 1.0), ("2019-01", 4.0), ("2019-01", 20.0)]
    for _ in range(2):
        table = files.upsert_json_trips(spark, csv(spark, both), scratch)
        assert got(table) == [("2019-01", 1.0), ("2019-01", 4.0), ("2019-02", 2.0), ("2019-02", 30.0)]
