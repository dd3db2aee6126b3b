"""File jobs: land monthly CSV text as typed Parquet, expose CSV and Parquet as tables,
rewrite CSV as JSON, load CSV text into typed warehouse tables, and write
partitioned or moded tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.keys import raw_text_key, row_key_wide
from triplake.functions.text import clean_blank, lenient, money
from triplake.operators import merge, trips
from triplake.operators.preview import head_sorted
from triplake.schemas import GREEN, MONEY_COLUMNS, SERVICES, UNIFIED_COLUMNS, YELLOW, Service
from triplake.session import path_exists, read_table, work_dir
from triplake.sources import csv_lines as csvl
from triplake.sources.lake import empty_month, write_lake
from triplake.sources.load_log import LoadedTable
from triplake.sources.tables import partition_value, register_table, save_table, write_partitioned


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_csv_lines")


def parsed_lines(lines: DataFrame, svc: Service) -> DataFrame:
    """Every line of the service's trip files with its header, typed values and flags.

    ``skip`` marks empty lines and header copies; ``bad`` marks other lines whose
    field count differs from the header's or whose values fail to parse.
    """
    hdr = csvl.with_headers(csvl.trip_file_lines(lines, [svc.name]))
    typed = csvl.bind_typed(hdr, list(svc.columns), by="name")
    skip = (F.col("clean") == "") | (F.col("clean") == F.col("header"))
    bad = ~skip & ((F.size("fields") != F.size("names")) | F.col("bad_value"))
    return typed.withColumn("skip", skip).withColumn("bad", bad)


REJECT_COLUMNS = ["file_name", "line_no", "line", "reason", "column_name"]


def land_files(spark: SparkSession, lines: DataFrame, lake_root: str) -> DataFrame:
    """Land each trip file as typed Parquet under service/year/month; return each file's status.

    A file with any bad line lands nothing; a landed file replaces only its own
    month folder. The lines to blame are kept beside the landed files, see
    :func:`csv_line_rejects`. Each service's text is parsed once: the typed lines go to a
    staging folder, the file statuses are aggregated from its flag columns, and
    the lines of landed files are copied into the lake.
    """
    statuses = []
    for svc in (YELLOW, GREEN):
        stage = os.path.join(lake_root, "_stage", svc.name)
        p = parsed_lines(lines, svc).where(~F.col("skip"))
        count = F.size("fields") != F.size("names")
        flaws = {
            "line": F.when(F.col("bad"), F.col("line")),
            "reason": F.when(F.col("bad"), F.when(count, "field_count").otherwise("bad_value")),
            "column_name": F.when(~count, F.col("bad_column")),
        }
        p = p.withColumns(flaws)
        p.select(*svc.column_names, "file_name", "line_no", "bad", "year", "month", *flaws).write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
        counts = staged.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count(F.when(F.col("bad"), 1)).alias("bad_lines"),
            F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
        )
        # Every file with a header has a status, also one whose lines were all skipped.
        names = csvl.trip_file_lines(lines.where(F.col("line_no") == 1), [svc.name]).select(
            "file_name", "service", "year", "month"
        ).distinct()
        status = names.join(counts, "file_name", "left").select(
            "file_name",
            "service",
            "year",
            "month",
            F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
            F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
            "first_bad_line",
        )
        status = status.withColumn(
            "status", F.when(F.col("bad_lines") == 0, F.lit("landed")).otherwise(F.lit("failed"))
        )
        status.write.mode("overwrite").parquet(os.path.join(lake_root, "_status", svc.name))
        status = spark.read.parquet(os.path.join(lake_root, "_status", svc.name))
        # A line that is stored twice is one reject.
        rejects = staged.where("bad").select(*REJECT_COLUMNS).distinct()
        rejects.write.mode("overwrite").parquet(os.path.join(lake_root, "_rejects", svc.name))
        landed = status.where(F.col("status") == "landed").select("file_name")
        rows = staged.join(landed, "file_name", "left_semi")
        write_lake(
            rows.select(*svc.column_names, F.col("file_name").alias("filename"), "year", "month"), lake_root, svc
        )
        for r in status.where("status = 'landed' and data_lines = 0").collect():  # a file each, so they are few
            empty_month(spark, lake_root, svc, r.year, r.month)
        statuses.append(status)
    out = reduce(lambda a, b: a.unionByName(b), statuses)
    return out.select(
        "file_name",
        "service",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "status",
        F.col("data_lines").cast("bigint"),
        F.col("bad_lines").cast("bigint"),
        F.col("first_bad_line").cast("bigint"),
    )


def land_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every monthly trip file landed from CSV text into a fresh lake."""
    return land_files(spark, _lines(spark, data_dir), work_dir(spark, "lake"))


def csv_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that keeps its monthly file from landing, with the reason and the first bad column.

    ``reason`` is ``field_count`` or ``bad_value``; once all listed lines of a file are mended, it lands.
    """
    root = work_dir(spark, "lake")
    land_files(spark, _lines(spark, data_dir), root)
    return trips.union_all([spark.read.parquet(os.path.join(root, "_rejects", svc.name)) for svc in (YELLOW, GREEN)])


def read_csv_text_columns(spark: SparkSession, data_dir: str, service: str = "green") -> DataFrame:
    """The service's CSV lines after line 1, bound by position as exact text."""
    svc = SERVICES[service]
    return csvl.positional_text(_lines(spark, data_dir), svc.column_names, f"{svc.name}_tripdata_")


def lenient_cast(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Cast text columns by type: trim, empty is null, unparsable is null; never fails."""
    out = []
    for name, kind in columns:
        if kind == "string":
            t = clean_blank(F.col(name))
            out.append(F.when(t != "", t).alias(name))
        else:
            out.append(lenient(F.col(name), kind).alias(name))
    keep = [c for c in df.columns if c not in dict(columns)]
    return df.select(*keep, *out)


def lenient_cast_text(spark: SparkSession, data_dir: str, service: str = "green") -> DataFrame:
    """Green CSV text columns cast leniently to their lake types."""
    svc = SERVICES[service]
    return lenient_cast(read_csv_text_columns(spark, data_dir, service), list(svc.columns))


def external_csv_positional(spark: SparkSession, data_dir: str, service: str = "yellow") -> DataFrame:
    """Typed rows of the service's CSV files bound by position, surplus fields ignored.

    A file holding a line with too few fields or an unparsable value gives no rows. The rows are also
    the catalog table ``<service>_trips_csv``, which each call defines anew.
    """
    svc = SERVICES[service]
    hdr = csvl.data_lines(csvl.with_headers(csvl.trip_file_lines(_lines(spark, data_dir), [svc.name])))
    typed = csvl.bind_typed(hdr, list(svc.columns), by="position")
    typed = typed.withColumn("bad", (F.size("fields") < len(svc.columns)) | F.col("bad_value"))
    # Parse once into staging; the bad-file list and the rows both read the typed copy.
    stage = os.path.join(work_dir(spark, "external_csv"), svc.name)
    typed.select("file_name", *svc.column_names, "bad").write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    bad_files = staged.where(F.col("bad")).select("file_name").distinct()
    good = staged.join(bad_files, "file_name", "left_anti").select("file_name", *svc.column_names)
    good.write.parquet(f"{stage}_rows")
    register_table(spark, "default", f"{svc.name}_trips_csv", f"{stage}_rows")
    return spark.read.parquet(f"{stage}_rows")


def csv_json_records(lines: DataFrame) -> DataFrame:
    """Trip data lines as JSON objects of header name to field text (empty stays "")."""
    recs = csvl.text_records(lines)
    return recs.select("file_name", "line_no", "service", F.to_json("values").alias("record"))


def csv_to_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip CSV data lines rewritten as all-text JSON records, written as JSON Lines."""
    out = os.path.join(work_dir(spark, "json_text"), "records")
    csv_json_records(_lines(spark, data_dir)).select("file_name", "line_no", "record").write.mode(
        "overwrite"
    ).json(out)
    return spark.read.schema("file_name string, line_no bigint, record string").json(out)


def head_then_sort(
    spark: SparkSession, data_dir: str, file: str = "yellow_tripdata_2019-01.csv", n: int = 100
) -> DataFrame:
    """First ``n`` good lines of a trip file by line number, then ordered by pickup time."""
    svc = SERVICES[file.split("_", 1)[0]]
    lines = _lines(spark, data_dir).where(F.col("file_name") == file)
    good = parsed_lines(lines, svc).where(~F.col("skip") & ~F.col("bad"))
    rows = good.select("line_no", *svc.column_names)
    return head_sorted(rows, n, "line_no", svc.pickup)


ZONE_FILE = "taxi_zone_lookup.csv"


def zone_rows(lines: DataFrame) -> DataFrame:
    """Typed zone lookup rows from the zone CSV text; N/A, NA and blanks kept as text."""
    z = lines.where(F.col("file_name") == ZONE_FILE).withColumn("clean", csvl.clean_line(F.col("line")))
    header = z.where(F.col("line_no") == 1).select("clean").distinct()
    data = z.join(header, "clean", "left_anti").where(F.col("clean") != "")
    f = csvl.split_quoted(F.col("clean"))
    return data.select(
        F.get(f, 0).try_cast("int").alias("location_id"),
        F.get(f, 1).alias("borough"),
        F.get(f, 2).alias("zone"),
        F.get(f, 3).alias("service_zone"),
    )


def zone_lookup_load(spark: SparkSession, data_dir: str, replace: bool = False) -> DataFrame:
    """Load the zone lookup CSV into the zone table, skipped when the table exists."""
    path = os.path.join(work_dir(spark, "warehouse"), "taxi_zones")
    zone_rows(_lines(spark, data_dir)).write.mode("overwrite" if replace else "ignore").parquet(path)
    return spark.read.parquet(path)


def _typed_from_text(values, svc: Service) -> list:
    """Typed warehouse columns from a name-to-text map, cast leniently."""
    cols = []
    for name, kind in UNIFIED_COLUMNS:
        src = {"pickup_datetime": svc.pickup, "dropoff_datetime": svc.dropoff}.get(name, name)
        if src not in svc.column_names:
            cols.append(F.lit(None).cast(kind).alias(name))
        elif kind == "string":
            t = clean_blank(values[src])
            cols.append(F.when(t != "", t).alias(name))
        else:
            cols.append(lenient(values[src], kind).alias(name))
    return cols


def upsert_json_trips(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Upsert the trip files that the table below ``root`` doesn't hold yet; return the table.

    CSV text becomes JSON records, which are parsed leniently and keyed by a raw-text row hash. Files
    apply in name order and a repeated key keeps its highest line within the last file holding it, which
    one aggregate over all new files finds. The loaded files are recorded after the upsert: if the job
    stops in between, the next run applies the same rows again, which changes nothing.
    """
    loaded = LoadedTable(spark, os.path.join(root, "loaded"), {"files": "file_name string"})
    lines = lines.join(loaded.read("files"), "file_name", "left_anti")
    table = os.path.join(root, "warehouse_trips")
    names = csvl.trip_file_lines(lines).select("file_name").distinct()
    kinds = [(c, "decimal(18,2)" if c in MONEY_COLUMNS else kind) for c, kind in UNIFIED_COLUMNS]
    columns = ["unique_row_id", "filename", "service_type", *[c for c, _ in kinds]]
    if not names.isEmpty():
        records = os.path.join(work_dir(spark, "json-load"), "records")
        csv_json_records(lines).write.json(records)
        j = spark.read.schema("file_name string, line_no bigint, service string, record string").json(records)
        parts = []
        for svc in (YELLOW, GREEN):
            values = F.from_json("record", "map<string,string>")
            own = j.where(F.col("service") == svc.name).withColumn("values", values)
            key = ["VendorID", svc.pickup, svc.dropoff, "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]
            raw = own.select("file_name", "line_no", *[F.col("values")[c].alias(f"_raw_{i}") for i, c in enumerate(key)], *_typed_from_text(F.col("values"), svc))
            raw = raw.withColumn("unique_row_id", raw_text_key([f"_raw_{i}" for i in range(len(key))]))
            latest = raw.groupBy("unique_row_id").agg(F.max(F.struct("file_name", "line_no", *[c for c, _ in kinds])).alias("_s"))
            amounts = [(money(F.col(f"_s.{c}")) if c in MONEY_COLUMNS else F.col(f"_s.{c}")).alias(c) for c, _ in kinds]
            parts.append(latest.select("unique_row_id", F.col("_s.file_name").alias("filename"), F.lit(svc.name).alias("service_type"), *amounts))
        # The key holds the pickup time, so a row and its update share their month.
        rows = trips.union_all(parts).withColumn("pickup_month", partition_value("pickup_datetime", "month"))
        merge.upsert_table(spark, table, rows, ["service_type", "unique_row_id"], "pickup_month", os.path.join(root, "_stage"))
        loaded.append({"files": names})
    schema = "unique_row_id string, filename string, service_type string, " + ", ".join(f"{c} {kind}" for c, kind in kinds) + ", pickup_month date"
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(table).select(*columns)


def json_trip_upsert_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The typed warehouse table after every trip file was upserted through JSON records."""
    return upsert_json_trips(spark, _lines(spark, data_dir), root or work_dir(spark, "json-warehouse"))


def csv_warehouse(spark: SparkSession, root: str) -> LoadedTable:
    """The typed warehouse table of trips from CSV text, with its loaded files and rejected lines."""
    kinds = {c: "decimal(18,2)" if c in MONEY_COLUMNS or c == "trip_distance" else kind for c, kind in UNIFIED_COLUMNS}
    schemas = {
        "rows": "unique_row_id string, filename string, service_type string, "
        + ", ".join(f"{c} {kind}" for c, kind in kinds.items())
        + ", pickup_month date",
        "files": "file_name string, service string",
        "rejects": "file_name string, line_no bigint, line string",
    }
    return LoadedTable(spark, root, schemas, {"rows": ("pickup_month", "unique_row_id")})


def insert_new_trips(spark: SparkSession, lines: DataFrame, table: LoadedTable, only: list[str] | None = None) -> None:
    """Load the trip files that the table doesn't hold yet (of those in ``only``, when given).

    Each file is staged as text, cast leniently and keyed by the wide-text hash. Files apply in name
    order and only new keys are inserted, so each key keeps the rows of the earliest file holding it,
    all copies within that file. Lines with a wrong number of fields are kept as rejects.
    """
    new = csvl.trip_file_lines(lines)
    if only is not None:
        new = new.where(F.col("file_name").isin(only))
    new = new.join(table.read("files").select("file_name"), "file_name", "left_anti")
    names = new.select("file_name", "service").distinct()
    if names.isEmpty():
        return
    stage = work_dir(spark, "csv-load")
    fits = F.size("fields") == F.size("names")
    text = csvl.data_lines(csvl.with_headers(new)).select(
        "file_name", "line_no", "line", "service", F.when(fits, F.map_from_arrays("names", "fields")).alias("values")
    )
    text.write.parquet(os.path.join(stage, "text"))
    text = spark.read.schema(text.schema).parquet(os.path.join(stage, "text"))
    kept = text.where(F.col("values").isNotNull())
    typed = [
        kept.where(F.col("service") == svc.name).select(
            F.col("file_name").alias("filename"), F.lit(svc.name).alias("service_type"), *_typed_from_text(F.col("values"), svc)
        )
        for svc in (YELLOW, GREEN)
    ]
    rows = trips.union_all(typed)
    rows = rows.select(row_key_wide().alias("unique_row_id"), *rows.columns, partition_value("pickup_datetime", "month").alias("pickup_month"))
    # The parsed rows are used three times: for their months, their keys and themselves.
    rows.write.parquet(os.path.join(stage, "typed"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(stage, "typed"))
    key = ["service_type", "unique_row_id"]
    if table.loads():
        # The key holds the pickup time, so only the months of the new rows can hold it already.
        months = [r[0] for r in rows.select("pickup_month").distinct().collect()]
        month = F.col("pickup_month")
        old = table.read("rows").where(month.isin([m for m in months if m is not None]) | (month.isNull() if None in months else F.lit(False)))
        rows = merge.anti_join(rows, old, key)
    first = rows.groupBy(*key).agg(F.min("filename").alias("filename"))
    inserted = rows.join(first, [*key, "filename"])
    amounts = {c: money(F.col(c)) for c in [*MONEY_COLUMNS, "trip_distance"]}
    columns = [c for c in table.read("rows").columns]
    table.append({
        "rows": inserted.withColumns(amounts).select(*columns),
        "files": names,
        "rejects": text.where(F.col("values").isNull()).select("file_name", "line_no", "line").distinct(),
    })


def csv_insert_only_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The typed warehouse table after loading every trip file that it doesn't hold yet."""
    table = csv_warehouse(spark, root or work_dir(spark, "warehouse"))
    insert_new_trips(spark, _lines(spark, data_dir), table)
    return table.read("rows").drop("pickup_month")


# ---------------------------------------------------------------- lake tables


def lake_view(df: DataFrame, svc: Service) -> DataFrame:
    """Eight-column analytics projection; year and month come from the source file name."""
    pat = r"_tripdata_([0-9]{4})-([0-9]{2})"
    return df.select(
        F.col("VendorID").cast("int").alias("VendorID"),
        F.col(svc.pickup).alias("Pickup_DateTime"),
        F.col(svc.dropoff).alias("Dropoff_DateTime"),
        F.col("passenger_count").cast("int").alias("Passenger_Count"),
        F.col("trip_distance").cast("double").alias("Trip_Distance"),
        money(F.col("total_amount"), 10, 2).alias("Total_Amount"),
        F.regexp_extract("filename", pat, 1).cast("int").alias("Year"),
        F.regexp_extract("filename", pat, 2).cast("int").alias("Month"),
    )


def lake_analytics_view(spark: SparkSession, data_dir: str, service: str = "yellow") -> DataFrame:
    """The service's analytics view, created only when absent."""
    import zlib

    svc = SERVICES[service]
    # One view per source folder, so views over different lakes never shadow each other.
    name = f"{svc.name}_trips_analytics_{zlib.crc32(os.path.abspath(data_dir).encode()):08x}"
    if not spark.catalog.tableExists(name):
        lake_view(read_table(spark, data_dir, svc.table), svc).createTempView(name)
    return spark.table(name)


def external_parquet_table(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Create or replace a catalog table over the yellow lake files (declared or own schema)."""
    name = "yellow_trips_external"
    path = os.path.join(data_dir, f"{YELLOW.table}.parquet")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        spark.catalog.createTable(name, path=path, source="parquet")
    else:
        from pyspark.sql.types import _parse_datatype_string

        spark.catalog.createTable(name, path=path, source="parquet", schema=_parse_datatype_string(schema))
    return spark.table(name)


def write_month_partitioned(
    spark: SparkSession,
    data_dir: str,
    time_col: str = "tpep_pickup_datetime",
    grain: str = "month",
    cluster_by: tuple = ("VendorID", "PULocationID"),
) -> DataFrame:
    """Yellow trips written one folder per pickup month (or day), sorted by cluster columns inside."""
    part = "pickup_month" if grain == "month" else "pickup_date"
    path = os.path.join(work_dir(spark, "partitioned"), "yellow_trips")
    y = read_table(spark, data_dir, YELLOW.table)
    write_partitioned(y.withColumn(part, partition_value(time_col, grain)), path, part, list(cluster_by))
    return spark.read.parquet(path).select(*y.columns, part)


def file_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and bytes per source file, after writing each file's rows to the lake."""
    root = work_dir(spark, "lake_files")
    parts = []
    for svc in (YELLOW, GREEN):
        path = os.path.join(root, svc.name)
        src = read_table(spark, data_dir, svc.table)
        # Range partitioning on (file name, row hash) keeps each source file's rows in few tasks,
        # and splits a very large file over several tasks instead of one.
        spread = F.xxhash64(*[F.col(c) for c in src.columns])
        src.repartitionByRange(F.col("filename"), spread).write.mode("overwrite").partitionBy("filename").parquet(path)
        back = spark.read.parquet(path).select("filename", "_metadata.file_path", "_metadata.file_size")
        per_file = back.groupBy("filename", "file_path").agg(
            F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size")
        )
        parts.append(
            per_file.groupBy("filename").agg(
                F.sum("rows").alias("rows"),
                F.lit(len(src.columns)).cast("int").alias("columns"),
                F.sum("file_size").cast("bigint").alias("bytes"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def save_table_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table after saving 2019 then 2020 in each mode: append, overwrite, ignore."""
    from triplake.plans.revenue import REPORT_COLUMNS, revenue_report

    root = work_dir(spark, "saved_tables")
    tag = os.path.basename(root).replace("-", "_")
    outs = []
    for mode in ("append", "overwrite", "ignore"):
        name = f"revenue_{mode}_{tag}"
        path = os.path.join(root, name)
        save_table(spark, revenue_report(spark, data_dir, 2019), name, path, "append")
        save_table(spark, revenue_report(spark, data_dir, 2020), name, path, mode)
        outs.append(spark.table(name).select(F.lit(mode).alias("mode"), *REPORT_COLUMNS))
    return reduce(lambda a, b: a.unionByName(b), outs)


# ---------------------------------------------------------------- DuckDB statements of the file jobs

LAKE_ANALYTICS_VIEW_SQL = """
SELECT CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime AS Pickup_DateTime,
       tpep_dropoff_datetime AS Dropoff_DateTime, CAST(passenger_count AS INTEGER) AS Passenger_Count,
       trip_distance AS Trip_Distance, CAST(round(CAST(total_amount AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS Total_Amount,
       CAST(regexp_extract(filename, '_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS Year,
       CAST(regexp_extract(filename, '_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS Month
FROM yellow_trips
"""

EXTERNAL_PARQUET_TABLE_SQL = "SELECT * FROM yellow_trips"

WRITE_MONTH_PARTITIONED_SQL = """
SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month FROM yellow_trips
"""

GREEN_TEXT_NAMES = [c for c, _ in GREEN.columns]

READ_CSV_TEXT_COLUMNS_SQL = f"""
SELECT file_name, line_no,
       {', '.join(f"string_split(line, ',')[{i + 1}] AS {c}" for i, c in enumerate(GREEN_TEXT_NAMES))}
FROM raw_csv_lines
WHERE starts_with(file_name, 'green_tripdata_') AND line_no > 1 AND line <> ''
"""


def _duck_lenient(c: str, kind: str) -> str:
    t = f"nullif(regexp_replace({c}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'), '')"
    if kind == "bigint":
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.]0*)?') "
            f"THEN TRY_CAST(regexp_replace({t}, '[.]0*$', '') AS BIGINT) END"
        )
    if kind == "double":
        return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"
    if kind == "timestamp_ntz":
        return (
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({t} AS TIMESTAMP) END"
        )
    return t


LENIENT_CAST_TEXT_SQL = f"""
SELECT file_name, line_no, {', '.join(f'{_duck_lenient(c, k)} AS {c}' for c, k in GREEN.columns)}
FROM ({READ_CSV_TEXT_COLUMNS_SQL}) t
"""

_REPORT_SQL_COLS = """revenue_zone, revenue_month, service_type, revenue_monthly_fare, revenue_monthly_extra,
       revenue_monthly_mta_tax, revenue_monthly_tip_amount, revenue_monthly_tolls_amount,
       revenue_monthly_improvement_surcharge, revenue_monthly_total_amount, revenue_monthly_congestion_surcharge,
       avg_monthly_passenger_count, avg_monthly_trip_distance"""


def _year_report(year: int) -> str:
    from triplake.plans.revenue import REVENUE_REPORT_SQL

    return REVENUE_REPORT_SQL.replace("FROM yellow_trips", f"FROM yellow_trips WHERE starts_with(filename, 'yellow_tripdata_{year}-')").replace(
        "FROM green_trips", f"FROM green_trips WHERE starts_with(filename, 'green_tripdata_{year}-')"
    )


SAVE_TABLE_MODES_SQL = f"""
SELECT 'append' AS mode, {_REPORT_SQL_COLS} FROM ({_year_report(2019)}) a
UNION ALL SELECT 'append', {_REPORT_SQL_COLS} FROM ({_year_report(2020)}) b
UNION ALL SELECT 'overwrite', {_REPORT_SQL_COLS} FROM ({_year_report(2020)}) c
UNION ALL SELECT 'ignore', {_REPORT_SQL_COLS} FROM ({_year_report(2019)}) d
"""


def _duck_strict(expr: str, kind: str) -> tuple[str, str]:
    """(parsed value, failed flag) of a raw field under the landing rules, in DuckDB SQL."""
    t = f"(CASE WHEN trim({expr}, ' \\t\\r') IN ('', 'NA', 'N/A') THEN NULL ELSE trim({expr}, ' \\t\\r') END)"
    v = _duck_lenient(t, kind) if kind != "string" else t
    return v, f"({t} IS NOT NULL AND ({v}) IS NULL)"


def _land_sql(svc: Service) -> str:
    fails = []
    for name, kind in svc.columns:
        pos = f"list_position(names, '{name}')"
        raw = f"CASE WHEN {pos} > 0 THEN fields[{pos}] END"
        _, failed = _duck_strict(raw, kind)
        fails.append(failed)
    bad_value = " OR ".join(fails)
    return f"""
    SELECT l.file_name, '{svc.name}' AS service,
           CAST(regexp_extract(l.file_name, '_tripdata_([0-9]{{4}})-([0-9]{{2}})', 1) AS INTEGER) AS year,
           CAST(regexp_extract(l.file_name, '_tripdata_([0-9]{{4}})-([0-9]{{2}})', 2) AS INTEGER) AS month,
           l.line_no, l.clean, h.header,
           list_transform(string_split(l.clean, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS fields,
           list_transform(string_split(h.header, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS names
    FROM cleaned l JOIN headers h USING (file_name)
    WHERE regexp_full_match(l.file_name, '{svc.name}_tripdata_[0-9]{{4}}-[0-9]{{2}}[.]csv')
    """, bad_value


def _land_status_sql() -> str:
    parts = []
    for svc in (YELLOW, GREEN):
        body, bad_value = _land_sql(svc)
        parts.append(
            f"""
    SELECT file_name, service, year, month,
           COUNT(*) FILTER (WHERE NOT skip) AS data_lines,
           COUNT(*) FILTER (WHERE bad) AS bad_lines,
           MIN(line_no) FILTER (WHERE bad) AS first_bad_line
    FROM (
        SELECT *, NOT skip AND (len(fields) <> len(names) OR ({bad_value})) AS bad
        FROM (SELECT *, clean = '' OR clean = header AS skip FROM ({body}) b) s
    ) x GROUP BY ALL"""
        )
    return f"""
WITH cleaned AS (
    SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS clean
    FROM raw_csv_lines
), headers AS (
    SELECT file_name, MIN(clean) AS header FROM cleaned WHERE line_no = 1 GROUP BY file_name
), st AS ({' UNION ALL '.join(parts)})
SELECT file_name, service, year, month, CASE WHEN bad_lines = 0 THEN 'landed' ELSE 'failed' END AS status,
       data_lines, bad_lines, first_bad_line
FROM st
"""


LAND_MONTHLY_CSV_SQL = _land_status_sql()


def _positional_sql(svc: Service) -> str:
    vals, fails = [], []
    for i, (name, kind) in enumerate(svc.columns):
        v, failed = _duck_strict(f"fields[{i + 1}]", kind)
        vals.append(f"{v} AS {name}")
        fails.append(failed)
    return f"""
WITH cleaned AS (
    SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS clean
    FROM raw_csv_lines WHERE regexp_full_match(file_name, '{svc.name}_tripdata_[0-9]{{4}}-[0-9]{{2}}[.]csv')
), headers AS (
    SELECT file_name, MIN(clean) AS header FROM cleaned WHERE line_no = 1 GROUP BY file_name
), rows_ AS (
    SELECT c.file_name, c.line_no,
           list_transform(string_split(c.clean, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS fields
    FROM cleaned c JOIN headers h USING (file_name)
    WHERE c.clean <> '' AND c.clean <> h.header
), typed AS (
    SELECT file_name, {', '.join(vals)}, len(fields) < {len(svc.columns)} OR {' OR '.join(fails)} AS bad FROM rows_
)
SELECT file_name, {', '.join(svc.column_names)} FROM typed
WHERE file_name NOT IN (SELECT file_name FROM typed WHERE bad)
"""


EXTERNAL_CSV_POSITIONAL_SQL = _positional_sql(YELLOW)

ZONE_LOOKUP_LOAD_SQL = """
WITH z AS (
    SELECT line_no, regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS clean
    FROM raw_csv_lines WHERE file_name = 'taxi_zone_lookup.csv'
), d AS (
    SELECT list_transform(regexp_extract_all(clean, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda t: CASE WHEN starts_with(t, '"') THEN replace(regexp_replace(t, '^"|"$', '', 'g'), '""', '"')
                                         WHEN t <> '' THEN t END) AS f
    FROM z WHERE clean <> '' AND clean NOT IN (SELECT clean FROM z WHERE line_no = 1)
)
SELECT TRY_CAST(f[1] AS INTEGER) AS location_id, f[2] AS borough, f[3] AS zone, f[4] AS service_zone FROM d
"""


def _good_lines_sql(svc: Service, file: str) -> str:
    body, bad_value = _land_sql(svc)
    vals = []
    for name, kind in svc.columns:
        pos = f"list_position(names, '{name}')"
        v, _ = _duck_strict(f"CASE WHEN {pos} > 0 THEN fields[{pos}] END", kind)
        vals.append(f"{v} AS {name}")
    return f"""
WITH cleaned AS (
    SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS clean
    FROM raw_csv_lines WHERE file_name = '{file}'
), headers AS (
    SELECT file_name, MIN(clean) AS header FROM cleaned WHERE line_no = 1 GROUP BY file_name
), b AS ({body}),
good AS (
    SELECT line_no, {', '.join(vals)} FROM b
    WHERE NOT (clean = '' OR clean = header) AND NOT (len(fields) <> len(names) OR ({bad_value}))
)
"""


HEAD_THEN_SORT_SQL = _good_lines_sql(YELLOW, "yellow_tripdata_2019-01.csv") + f"""
SELECT CAST(row_number() OVER (ORDER BY tpep_pickup_datetime ASC NULLS FIRST, line_no) AS INTEGER) AS position,
       line_no, {', '.join(YELLOW.column_names)}
FROM (SELECT * FROM good ORDER BY line_no LIMIT 100) h
"""

CSV_TO_JSON_TEXT_SQL = """
WITH cleaned AS (
    SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS clean
    FROM raw_csv_lines WHERE regexp_full_match(file_name, '(yellow|green)_tripdata_[0-9]{4}-[0-9]{2}[.]csv')
), headers AS (
    SELECT file_name, MIN(clean) AS header FROM cleaned WHERE line_no = 1 GROUP BY file_name
), s AS (
    SELECT c.file_name, c.line_no,
           list_transform(string_split(c.clean, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS fields,
           list_transform(string_split(h.header, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\\1')) AS names
    FROM cleaned c JOIN headers h USING (file_name)
    WHERE c.clean <> '' AND c.clean <> h.header
)
SELECT file_name, line_no, CAST(to_json(map_from_entries(list_zip(names, fields))) AS VARCHAR) AS record
FROM s WHERE len(fields) = len(names)
"""


def _json_upsert_sql() -> str:
    parts = []
    for svc in (YELLOW, GREEN):
        raw = ["VendorID", svc.pickup, svc.dropoff, "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]
        concat = " || ".join(f"coalesce(m['{c}'], '')" for c in raw)
        key = f"md5(from_hex(regexp_replace(hex(encode({concat})), '(..)', '\\100', 'g')))"
        cols = []
        for name, kind in UNIFIED_COLUMNS:
            src = {"pickup_datetime": svc.pickup, "dropoff_datetime": svc.dropoff}.get(name, name)
            dk = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}[kind]
            if src not in svc.column_names:
                e = f"CAST(NULL AS {dk})"
            else:
                e = _duck_lenient(f"m['{src}']", kind)
            if name in MONEY_COLUMNS:
                e = f"CAST(round(CAST({e} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"
            cols.append(f"{e} AS {name}")
        parts.append(
            f"""
    SELECT unique_row_id, filename, '{svc.name}' AS service_type, * EXCLUDE (unique_row_id, filename, rn) FROM (
        SELECT {key} AS unique_row_id, file_name AS filename, {', '.join(cols)},
               row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_no DESC) AS rn
        FROM recs WHERE starts_with(file_name, '{svc.name}_')
    ) WHERE rn = 1"""
        )
    return (
        CSV_TO_JSON_TEXT_SQL.replace(
            "SELECT file_name, line_no, CAST(to_json(map_from_entries(list_zip(names, fields))) AS VARCHAR) AS record\nFROM s WHERE len(fields) = len(names)",
            "SELECT file_name, line_no, map_from_entries(list_zip(names, fields)) AS m FROM s WHERE len(fields) = len(names)",
        ).replace("WITH cleaned AS", "WITH recs AS (WITH cleaned AS", 1)
        + ")"
        + " UNION ALL ".join(parts)
    )


JSON_TRIP_UPSERT_LOAD_SQL = _json_upsert_sql()


def _csv_insert_sql() -> str:
    parts = []
    for svc in (YELLOW, GREEN):
        cols = []
        for name, kind in UNIFIED_COLUMNS:
            src = {"pickup_datetime": svc.pickup, "dropoff_datetime": svc.dropoff}.get(name, name)
            dk = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}[kind]
            e = f"CAST(NULL AS {dk})" if src not in svc.column_names else _duck_lenient(f"m['{src}']", kind)
            cols.append(f"{e} AS {name}")
        text = " || ".join(
            [
                "coalesce(CAST(VendorID AS VARCHAR), '')",
                "coalesce(strftime(pickup_datetime, '%Y-%m-%dT%H:%M:%S'), '')",
                "coalesce(strftime(dropoff_datetime, '%Y-%m-%dT%H:%M:%S'), '')",
                "coalesce(CAST(PULocationID AS VARCHAR), '')",
                "coalesce(CAST(DOLocationID AS VARCHAR), '')",
                "coalesce(printf('%.2f', fare_amount), '')",
                "coalesce(printf('%.2f', trip_distance), '')",
            ]
        )
        key = f"md5(from_hex(regexp_replace(hex(encode({text})), '(..)', '\\100', 'g')))"
        out = []
        for name, _ in UNIFIED_COLUMNS:
            if name in MONEY_COLUMNS or name == "trip_distance":
                out.append(f"CAST(round(CAST({name} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS {name}")
            else:
                out.append(name)
        parts.append(
            f"""
    SELECT unique_row_id, filename, '{svc.name}' AS service_type, {', '.join(out)} FROM (
        SELECT *, MIN(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM (
            SELECT {key} AS unique_row_id, * FROM (
                SELECT file_name AS filename, {', '.join(cols)} FROM recs WHERE starts_with(file_name, '{svc.name}_')
            ) t
        ) k
    ) WHERE filename = first_file"""
        )
    return (
        CSV_TO_JSON_TEXT_SQL.replace(
            "SELECT file_name, line_no, CAST(to_json(map_from_entries(list_zip(names, fields))) AS VARCHAR) AS record\nFROM s WHERE len(fields) = len(names)",
            "SELECT file_name, line_no, map_from_entries(list_zip(names, fields)) AS m FROM s WHERE len(fields) = len(names)",
        ).replace("WITH cleaned AS", "WITH recs AS (WITH cleaned AS", 1)
        + ")"
        + " UNION ALL ".join(parts)
    )


CSV_INSERT_ONLY_LOAD_SQL = _csv_insert_sql()
