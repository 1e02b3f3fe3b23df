"""ISO-8601 durations kept as text, added to timestamps or derived from two of them.

Only single-unit forms are supported: ``PTnS``, ``PTnM``, ``PTnH``, ``PnD``, ``PnM`` and
``PnY`` with ``n`` a whole number.  Everything else (``PT1H30M``, ``P1W``, lower case,
empty text) yields NULL rather than an error.  All arithmetic is JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted duration text: time units after "PT", date units after "P".
DURATION_PATTERN = r"^P(?:T([0-9]+)([SMH])|([0-9]+)([DMY]))\z"

# Seconds per unit when formatting a gap: minute, hour, day, 30-day month, 365-day year.
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SECONDS_PER_MONTH = 2_592_000
SECONDS_PER_YEAR = 31_536_000

# Sums from the year 9999 on give NULL.
LAST_YEAR = 9999
LAST_MICROS = 253_370_764_800_000_000


def add_iso_duration(ts: Column, duration: Column) -> Column:
    """``ts`` plus a single-unit ISO-8601 duration, or NULL for unsupported text."""
    time_n = F.regexp_extract(duration, DURATION_PATTERN, 1).try_cast("bigint")
    time_unit = F.regexp_extract(duration, DURATION_PATTERN, 2)
    date_n = F.regexp_extract(duration, DURATION_PATTERN, 3).try_cast("int").cast("bigint")
    date_unit = F.regexp_extract(duration, DURATION_PATTERN, 4)
    in_range = (
        F.when(date_unit == "Y", F.year(ts) + date_n < LAST_YEAR)
        .when(date_unit == "M", 12 * F.year(ts) + F.month(ts) - 1 + date_n < 12 * LAST_YEAR)
        .otherwise(date_n < F.date_diff(F.make_date(F.lit(LAST_YEAR), F.lit(1), F.lit(1)), F.to_date(ts)))
    )
    date_n = F.when(in_range, date_n).cast("int")

    def later(seconds: int) -> Column:
        micros = F.try_add(F.unix_micros(ts), F.try_multiply(time_n, F.lit(seconds * 1_000_000).cast("bigint")))
        return F.timestamp_micros(F.when(micros < LAST_MICROS, micros))

    # timestampadd clamps month and year steps to the last day of the month.
    return (
        F.when(time_unit == "S", later(1))
        .when(time_unit == "M", later(SECONDS_PER_MINUTE))
        .when(time_unit == "H", later(SECONDS_PER_HOUR))
        .when(date_unit == "D", F.timestamp_add("DAY", date_n, ts))
        .when(date_unit == "M", F.timestamp_add("MONTH", date_n, ts))
        .when(date_unit == "Y", F.timestamp_add("YEAR", date_n, ts))
    )


def iso_duration_add(
    df: DataFrame,
    input_col: str,
    output_col: str,
    *,
    duration: str | None = None,
    duration_col: str | None = None,
) -> DataFrame:
    """Add a literal duration or a per-row duration column; exactly one must be given."""
    if (duration is None) == (duration_col is None):
        raise ValueError("give exactly one of duration and duration_col")
    d = F.lit(duration) if duration is not None else F.col(duration_col)
    return df.withColumn(output_col, add_iso_duration(F.col(input_col), d))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000)).cast("bigint")


def iso_duration_text(seconds: Column) -> Column:
    """Format a gap in seconds in one truncated unit (``PT5S``, ``PT2M``, ... ``P1Y``)."""
    s = seconds

    def txt(prefix: str, n: Column, suffix: str) -> Column:
        return F.concat(F.lit(prefix), n.cast("string"), F.lit(suffix))

    def div(unit: int) -> Column:
        return F.floor(s / unit).cast("bigint")

    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < 0, txt("PT-", -s, "S"))
        .when(s < SECONDS_PER_MINUTE, txt("PT", s, "S"))
        .when(s < SECONDS_PER_HOUR, txt("PT", div(SECONDS_PER_MINUTE), "M"))
        .when(s < SECONDS_PER_DAY, txt("PT", div(SECONDS_PER_HOUR), "H"))
        .when(s < 30 * SECONDS_PER_DAY, txt("P", div(SECONDS_PER_DAY), "D"))
        .when(s < 365 * SECONDS_PER_DAY, txt("P", div(SECONDS_PER_MONTH), "M"))
        .otherwise(txt("P", div(SECONDS_PER_YEAR), "Y"))
    )


def iso_duration_between(df: DataFrame, start_col: str, end_col: str, duration_col: str) -> DataFrame:
    """Add the gap between two timestamps as ISO-8601 text in one truncated unit."""
    return df.withColumn(
        duration_col, iso_duration_text(whole_seconds_between(F.col(start_col), F.col(end_col)))
    )
