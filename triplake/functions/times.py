"""Time arithmetic that does not depend on the session or machine time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _minute_of_epoch(ts: Column) -> Column:
    """Whole minutes since 1970 on the wall clock; built from fields, so no zone's clock changes count."""
    days = F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; negative when end is first."""
    return _minute_of_epoch(end) - _minute_of_epoch(start)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a zone-less time read as UTC (floor for sub-ms)."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return _minute_of_epoch(ts) * 60_000 + F.floor(seconds * 1000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    return _minute_of_epoch(ts) * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def from_epoch_millis(ms: Column) -> Column:
    """Wire milliseconds to a zoned (UTC) timestamp."""
    return F.timestamp_millis(ms)


def utc_wall_clock(ms: Column) -> Column:
    """Wire milliseconds to the zone-less UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))
