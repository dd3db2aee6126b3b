"""Zone-less times and nulls give the same result in any session."""

import pytest

from triplake.functions.keys import surrogate_key
from triplake.functions.text import text_of
from triplake.functions.times import epoch_millis, minutes_between
from triplake.operators import merge
from pyspark.sql import functions as F


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_a_skipped_hour_still_counts(new_york):
    rows = new_york.sql("SELECT TIMESTAMP_NTZ'2019-03-10 02:30:00.5' AS a, TIMESTAMP_NTZ'2019-03-10 03:10:00' AS b")
    got = rows.select(
        text_of(F.col("a"), "timestamp_ntz"), text_of(F.col("a"), "timestamp_ntz", "yyyy-MM-dd'T'HH:mm:ss"), minutes_between(F.col("a"), F.col("b")), epoch_millis(F.col("a"))
    ).first()
    assert tuple(got) == ("2019-03-10 02:30:00", "2019-03-10T02:30:00", 40, 1552185000500)


def test_null_doubles(spark):
    row = spark.sql("SELECT CAST(NULL AS DOUBLE) AS x")
    marker = F.md5(F.lit("_dbt_utils_surrogate_key_null_"))
    got = row.select(text_of(F.col("x"), "double"), surrogate_key([("x", "double")]) == marker).first()
    assert tuple(got) == ("", True)


def test_upsert_keeps_stored_rows_of_the_null_partition(spark, scratch):
    schema = "k string, month string, v int"
    path = f"{scratch}/table"
    for rows in ([("a", None, 1), ("b", "2019-01", 1), ("d", "2019-02", 1)], [("c", None, 2), ("b", "2019-01", 2)]):
        merge.upsert_table(spark, path, spark.createDataFrame(rows, schema), ["k"], "month", scratch)
    got = {(r.k, r.v) for r in spark.read.parquet(path).collect()}
    assert got == {("a", 1), ("b", 2), ("c", 2), ("d", 1)}
