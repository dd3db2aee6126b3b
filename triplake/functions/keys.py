"""Row keys: MD5 fingerprints of trip fields with fixed text forms.

The loaders key rows in several ways; all start with vendor, pickup time,
dropoff time, pickup location and dropoff location.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.text import ISO_TIME_FORMAT, TIME_FORMAT, text_of, time_text, two_decimals

# Key fields in order, with their kinds: (harmonised column name, kind).
FIVE_FIELDS = [
    ("VendorID", "bigint"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
]
SEVEN_FIELDS = FIVE_FIELDS + [("fare_amount", "double"), ("trip_distance", "double")]

# Text that stands for a null field in the surrogate trip_id.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Fields of trip_id over the staged columns, in order.
TRIP_ID_FIELDS = [
    ("vendor_id", "int"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("service_type", "string"),
    ("fare_amount", "double"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
]


def _joined(fields, sep: str, time_format: str = TIME_FORMAT) -> Column:
    return F.concat_ws(sep, *[text_of(F.col(c), k, time_format) for c, k in fields])


def row_key(fields=SEVEN_FIELDS, sep: str = "") -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the fields, joined by ``sep``."""
    return F.md5(F.encode(_joined(fields, sep), "UTF-8"))


def row_key_binary(fields=FIVE_FIELDS) -> Column:
    """The 16 MD5 bytes of the concatenated fields."""
    return F.unhex(row_key(fields))


def row_key_wide(fields=SEVEN_FIELDS, sep: str = "", upper: bool = False) -> Column:
    """MD5 of the UTF-16LE text, with times in ISO form."""
    h = F.md5(F.encode(_joined(fields, sep, ISO_TIME_FORMAT), "UTF-16LE"))
    return F.upper(h) if upper else h


def raw_text_key(cols: list[str]) -> Column:
    """Lower-case hex MD5 of the UTF-16LE bytes of raw texts concatenated (null as empty)."""
    return F.md5(F.encode(F.concat_ws("", *[F.coalesce(F.col(c), F.lit("")) for c in cols]), "UTF-16LE"))


def surrogate_key(fields=TRIP_ID_FIELDS) -> Column:
    """trip_id: MD5 of the fields joined by '-', each null replaced by a marker."""
    parts = []
    for c, k in fields:
        if k in ("int", "bigint"):
            s = F.col(c).cast("string")
        elif k == "double":
            s = two_decimals(F.col(c))
        elif k == "timestamp_ntz":
            s = time_text(F.col(c))
        else:
            s = F.col(c)
        parts.append(F.coalesce(s, F.lit(SURROGATE_NULL)))
    return F.md5(F.encode(F.concat_ws("-", *parts), "UTF-8"))
