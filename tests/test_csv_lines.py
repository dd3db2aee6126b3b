from pyspark.sql import functions as F

from triplake.plans.files import land_files, parsed_lines, zone_rows
from triplake.schemas import GREEN
from triplake.sources import csv_lines as csvl

HEADER = ",".join(GREEN.column_names)
GOOD = "2,2019-01-01 19:43:07,2019-01-01 19:59:02,N,1,258,164,1,0.35,9,0.5,0.5,1.8,0,,0.3,12.1,1,1,0"


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_landing_marks_bad_lines_and_fails_the_file(spark, scratch):
    f1, f2 = "green_tripdata_2019-01.csv", "green_tripdata_2019-02.csv"
    rows = [
        (f1, 1, "\ufeff" + HEADER + "\r"),
        (f1, 2, GOOD + "\r"),
        (f1, 3, GOOD.replace("2,2019", "2.0,2019", 1)),  # integral decimal accepted
        (f1, 5, ""),  # empty line skipped
        (f1, 7, HEADER),  # header copy skipped
        (f1, 9, GOOD.replace(",N,", ',"N",')),  # quotes removed
        (f2, 1, HEADER),
        (f2, 2, GOOD.replace("2,2019", "1.5,2019", 1)),  # not an integer
        (f2, 3, GOOD + ",extra"),  # surplus field
        (f2, 4, GOOD.replace("2019-01-01 19:43:07", "0000-00-00 00:00:00")),
    ]
    df = lines_frame(spark, rows)
    status = {r.file_name: r for r in land_files(spark, df, scratch).collect()}
    assert status[f1].status == "landed" and status[f1].data_lines == 3 and status[f1].bad_lines == 0
    assert status[f2].status == "failed" and status[f2].bad_lines == 3 and status[f2].first_bad_line == 2
    landed = spark.read.parquet(f"{scratch}/green")
    assert landed.count() == 3
    assert {r.store_and_fwd_flag for r in landed.collect()} == {"N"}
    p = parsed_lines(df, GREEN).where(F.col("line_no") == 3).first()
    assert p.VendorID == 2


def test_quoted_zone_lines(spark):
    rows = [
        ("taxi_zone_lookup.csv", 1, '"LocationID","Borough","Zone","service_zone"'),
        ("taxi_zone_lookup.csv", 2, '1,"N/A","Harbor, North ""Piers""",'),
        ("taxi_zone_lookup.csv", 3, '2,"NA","Oak  ",""'),
        ("taxi_zone_lookup.csv", 4, '"LocationID","Borough","Zone","service_zone"'),
    ]
    got = sorted(zone_rows(lines_frame(spark, rows)).collect())
    assert got[0] == (1, "N/A", 'Harbor, North "Piers"', None)
    assert got[1] == (2, "NA", "Oak  ", "")


def test_positional_text_keeps_values(spark):
    rows = [("green_tripdata_2019-01.csv", 1, HEADER), ("green_tripdata_2019-01.csv", 2, ' 2 ,"x"\r'),
            ("green_tripdata_2019-01.csv", 3, "")]
    got = csvl.positional_text(lines_frame(spark, rows), GREEN.column_names, "green_tripdata_").collect()
    assert len(got) == 1
    assert got[0].VendorID == " 2 " and got[0].lpep_pickup_datetime == '"x"\r' and got[0].congestion_surcharge is None
