"""Calendar time of a named zone, whatever the zone of the session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(instant: Column, zone: str) -> Column:
    """What clocks in ``zone`` show at an instant, as ``timestamp_ntz``."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def hours_in_day(day: Column, zone: str) -> Column:
    """Length of a calendar day in ``zone``: 24 hours, or 23 or 25 when the clocks change."""
    midnight = lambda d: F.convert_timezone(F.lit(zone), F.lit("UTC"), d.cast("timestamp_ntz"))
    return F.timestamp_diff("HOUR", midnight(day), midnight(F.date_add(day, 1))).cast("int")
