"""Local calendar periods of UTC wall-clock timestamps.

The default zone is a fixed UTC+1 with no summer time: a reading at
2024-06-30 22:00 UTC belongs to 30 June.  Pass a region id such as
``Europe/Stockholm`` for civil time.  Every expression here works on
``TIMESTAMP_NTZ`` and is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "+01:00"
GRAINS = ("hour", "day", "week", "month")


def local_time(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Convert a UTC wall-clock TIMESTAMP_NTZ to wall-clock time in ``tz``."""
    if tz in ("+00:00", "UTC", "Z"):
        return ts
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def truncate_ntz(ts: Column, grain: str) -> Column:
    """Start of the hour, day, Monday-based week or month, as TIMESTAMP_NTZ."""
    if grain == "hour":
        # Whole hours of a wall-clock value: drop minutes, seconds and fractions.
        day = F.to_date(ts).cast("timestamp_ntz")
        return F.timestamp_add("HOUR", F.hour(ts), day)
    if grain == "day":
        return F.to_date(ts).cast("timestamp_ntz")
    if grain == "week":
        return F.trunc(F.to_date(ts), "week").cast("timestamp_ntz")
    if grain == "month":
        return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def local_period(ts: Column, grain: str, tz: str = DEFAULT_TZ) -> Column:
    """The local calendar period that contains a UTC reading time."""
    return truncate_ntz(local_time(ts, tz), grain)
