"""Column layouts of the trip services and of the derived tables.

Green and yellow trip files carry the same trip fields in different orders and
with different time-column prefixes; every operator takes a ``Service`` so both
share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

BIGINT = "bigint"
DOUBLE = "double"
STRING = "string"
TS = "timestamp_ntz"

# Yellow lake columns in file order, with their lake types.
YELLOW_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", BIGINT),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("RatecodeID", BIGINT),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
]

# Green lake columns in file order, with their lake types.
GREEN_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", BIGINT),
    ("lpep_pickup_datetime", TS),
    ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", STRING),
    ("RatecodeID", BIGINT),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("payment_type", BIGINT),
    ("trip_type", BIGINT),
    ("congestion_surcharge", DOUBLE),
]


@dataclass(frozen=True)
class Service:
    """One trip service: its name, lake table and column layout."""

    name: str
    columns: tuple[tuple[str, str], ...]

    @property
    def prefix(self) -> str:
        return "tpep" if self.name == "yellow" else "lpep"

    @property
    def pickup(self) -> str:
        return f"{self.prefix}_pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.prefix}_dropoff_datetime"

    @property
    def table(self) -> str:
        return f"{self.name}_trips"

    @property
    def label(self) -> str:
        """Capitalised service name used by the models ('Green', 'Yellow')."""
        return self.name.capitalize()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def types(self) -> dict[str, str]:
        return dict(self.columns)

    def file_name(self, year: int, month: int) -> str:
        return f"{self.name}_tripdata_{year:04d}-{month:02d}.csv"


YELLOW = Service("yellow", tuple(YELLOW_COLUMNS))
GREEN = Service("green", tuple(GREEN_COLUMNS))
SERVICES = {"yellow": YELLOW, "green": GREEN}


def service(name: str) -> Service:
    try:
        return SERVICES[name.lower()]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; expected green or yellow") from None


# The 18 columns both services share, in green file order, with common time names.
SHARED_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", BIGINT),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("store_and_fwd_flag", STRING),
    ("RatecodeID", BIGINT),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("payment_type", BIGINT),
    ("congestion_surcharge", DOUBLE),
]

# Warehouse trip layout (both services), after the row key, filename and service.
UNIFIED_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", BIGINT),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("RatecodeID", BIGINT),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("trip_type", BIGINT),
    ("congestion_surcharge", DOUBLE),
]

# Money columns of the warehouse layout (decimal in the typed warehouse tables).
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Staged trip model: 21 snake-case columns.
STAGED_COLUMNS: list[tuple[str, str]] = [
    ("vendor_id", "int"),
    ("ratecode_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("service_type", STRING),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("passenger_count", "int"),
    ("trip_distance", DOUBLE),
    ("store_and_forward_flag", STRING),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("congestion_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
]
STAGED_NAMES = [c for c, _ in STAGED_COLUMNS]

# The six-column trip key of the staged models.
TRIP_KEY = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "ratecode_id",
]

# Survivor order inside a trip key group: the other 14 staged columns.
SURVIVOR_ORDER = [
    "payment_type",
    "trip_type",
    "passenger_count",
    "trip_distance",
    "store_and_forward_flag",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
]

# Revenue sums of the batch report, in output order: (source column, output column).
LOCATION_REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]

# Revenue sums of the zone report, in output order.
ZONE_REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
]
