"""Whole jobs on the smallest tables: stream results against their batch twins, file metrics."""

import duckdb
from triplake.plans import files


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_file_metrics_count_lake_rows(spark, tiny):
    got = {r.filename: (r.rows, r.columns) for r in files.file_load_metrics(spark, tiny).collect()}
    con = duckdb.connect()
    want = {}
    for table, ncols in (("yellow_trips", 19), ("green_trips", 21)):
        q = f"SELECT filename, COUNT(*) FROM read_parquet('{tiny}/{table}.parquet') GROUP BY 1"
        for name, n in con.execute(q).fetchall():
            want[name] = (n, ncols)
    assert got == want
    assert all(r.bytes > 0 for r in files.file_load_metrics(spark, tiny).select("bytes").collect())
