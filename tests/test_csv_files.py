import gzip
import os

from triplake.schemas import YELLOW
from triplake.sources.csv_files import external_csv_table, read_csv_keep_na, read_csv_raw, read_csv_typed
from triplake.sources.lake import read_lake, write_lake

HEADER = ",".join(YELLOW.column_names)
LINE = "1,2020-01-01 00:10:00,2020-01-01 00:20:00,1,1.5,1.0,N,161,236,1,8,0.5,0.5,1,0,0.3,10.3,2.5"


def write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


def test_read_csv_typed_by_header_name(spark, scratch):
    # columns in another order than the lake's, one file gzip-compressed
    names = list(reversed(YELLOW.column_names))
    fields = list(reversed(LINE.split(",")))
    write(f"{scratch}/in/a.csv.gz", ",".join(names) + "\n" + ",".join(fields) + "\n", gz=True)
    bad = list(fields)
    bad[names.index("VendorID")] = "1.5"
    write(f"{scratch}/in/b.csv", ",".join(names) + "\n" + ",".join(bad) + "\n")
    df = read_csv_typed(spark, f"{scratch}/in", YELLOW.types())
    rows = {r.file_name: r for r in df.collect()}
    assert rows["a.csv.gz"].VendorID == 1 and rows["a.csv.gz"].PULocationID == 161 and not rows["a.csv.gz"].bad
    assert rows["b.csv"].bad


def test_keep_na_and_raw_positional(spark, scratch):
    write(f"{scratch}/z/zones.csv", '"LocationID","Borough","Zone","service_zone"\n1,"NA","N/A",\n')
    z = read_csv_keep_na(spark, f"{scratch}/z", {"LocationID": "int"}).first()
    assert (z.LocationID, z.Borough, z.Zone, z.service_zone) == (1, "NA", "N/A", None)
    write(f"{scratch}/r/x.csv", HEADER + "\n" + LINE + ",surplus\n")
    raw = read_csv_raw(spark, f"{scratch}/r", YELLOW.column_names).first()
    assert raw.VendorID == "1" and raw.congestion_surcharge == "2.5"


def test_external_csv_table_positional(spark, scratch):
    write(f"{scratch}/e/x.csv", HEADER + "\n" + LINE + ",surplus\n")
    schema = ", ".join(f"{n} {t}" for n, t in YELLOW.columns)
    t = external_csv_table(spark, "yellow_csv_test", f"{scratch}/e", schema).first()
    assert t.VendorID == 1 and t.total_amount == 10.3 and str(t.tpep_pickup_datetime) == "2020-01-01 00:10:00"


def test_lake_round_trip_and_year_folders(spark, scratch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 2019, 1), (2, 2019, 2), (3, 2020, 1)], "VendorID bigint, year int, month int")
    write_lake(df, f"{scratch}/lake", YELLOW)
    assert sorted(r.VendorID for r in read_lake(spark, f"{scratch}/lake", YELLOW, 2019).collect()) == [1, 2]
    # a rerun of one month replaces only that month
    write_lake(spark.createDataFrame([(9, 2019, 1)], "VendorID bigint, year int, month int"), f"{scratch}/lake", YELLOW)
    assert sorted(r.VendorID for r in read_lake(spark, f"{scratch}/lake", YELLOW).select("VendorID").collect()) == [2, 3, 9]
    # bare year folders are read too
    bare = f"{scratch}/bare/yellow/2019/01"
    df.select("VendorID").where(F.col("VendorID") == 1).write.parquet(bare)
    assert [r.VendorID for r in read_lake(spark, f"{scratch}/bare", YELLOW, 2019).collect()] == [1]
