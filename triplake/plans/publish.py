"""From raw CSV text to the published zone report, as one chain that can be run again at any point.

New trip files are loaded into the warehouse table, which remembers them. The models are built anew
from it, the declared data tests run over them, and the report is one of the models.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.plans import files, models
from triplake.schemas import SERVICES, Service
from triplake.session import read_table, work_dir
from triplake.sources.seeds import SEEDS


def lake_layout(rows: DataFrame, svc: Service) -> DataFrame:
    """One service's warehouse rows under the lake's column names and types."""
    source = {svc.pickup: "pickup_datetime", svc.dropoff: "dropoff_datetime"}
    own = rows.where(F.col("service_type") == svc.name)
    return own.select(*[F.col(source.get(c, c)).cast(kind).alias(c) for c, kind in svc.columns])


def publish_zone_revenue(spark: SparkSession, lines: DataFrame, seeds: dict[str, DataFrame], root: str, only: list[str] | None = None) -> DataFrame:
    """Load new files, build and test the models, and return the monthly revenue per pickup zone.

    Everything is kept below ``root``. Files that are already loaded are skipped, so another run
    gives the same report. ``only`` names the files to load now, in file-name order from run to run.
    Lines with a wrong number of fields go to the warehouse's ``rejects``; an unreadable value becomes
    null and keeps its line.
    """
    warehouse = files.csv_warehouse(spark, os.path.join(root, "warehouse"))
    files.insert_new_trips(spark, lines, warehouse, only)
    rows = warehouse.read("rows")
    # A line that is stored twice counts once.
    zones = files.zone_rows(lines.where(F.col("file_name") == files.ZONE_FILE).dropDuplicates(["line_no"]))
    zones = zones.withColumnsRenamed({"location_id": "LocationID", "borough": "Borough", "zone": "Zone"})
    sources = models.Sources({svc.name: lake_layout(rows, svc) for svc in SERVICES.values()}, zones, seeds)
    _, frames = models.build_models(spark, sources, os.path.join(root, "models"))
    models.check_models(spark, frames, os.path.join(root, "models"))
    return frames["fct_monthly_zone_revenue"]


def csv_to_zone_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly revenue per pickup zone from every trip and zone CSV file."""
    seeds = {name: read_table(spark, data_dir, name) for name, _, _ in SEEDS}
    return publish_zone_revenue(spark, read_table(spark, data_dir, "raw_csv_lines"), seeds, root or work_dir(spark, "zone-revenue"))


_TRIPS = """
SELECT {columns} FROM ({load}) WHERE service_type = '{service}'
"""


def _lake_columns(svc: Service) -> str:
    source = {svc.pickup: "pickup_datetime", svc.dropoff: "dropoff_datetime"}
    kinds = {"timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}
    return ", ".join(f"CAST({source.get(c, c)} AS {kinds.get(kind, kind)}) AS {c}" for c, kind in svc.columns)


# The report over tables that are themselves stated from the CSV text.
CSV_TO_ZONE_REVENUE_SQL = f"""
WITH {", ".join(f"{svc.table} AS ({_TRIPS.format(columns=_lake_columns(svc), load=files.CSV_INSERT_ONLY_LOAD_SQL, service=svc.name)})" for svc in SERVICES.values())},
taxi_zones AS (
    SELECT DISTINCT location_id AS LocationID, borough AS Borough, zone AS Zone, service_zone FROM ({files.ZONE_LOOKUP_LOAD_SQL})
)
SELECT * FROM ({models.MONTHLY_ZONE_REVENUE_SQL})
"""
