"""Date and time arithmetic on timezone-naive timestamps.

All timestamps are `timestamp_ntz` and are never converted to a timezone-aware type, so results do
not depend on the session time zone or daylight saving time.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, extract, lit

_ISO_SECONDS = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d"
_ISO_FRACTION = r"(\.\d{1,6})?"


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal; `lit` would interpret the value in the local time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value.isoformat()}")
    return expr(f"timestamp_ntz'{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    return expr(f"interval '{duration.total_seconds():.6f}' second")


def days(num_days: float) -> Column:
    """Return an interval of `num_days` 24-hour days, which may be fractional."""
    return interval_literal(timedelta(days=num_days))


def floor_days(interval: Column) -> Column:
    """Return the number of 24-hour days in an interval, rounded down."""
    return extract(lit("day"), interval)


def ceil_days(interval: Column) -> Column:
    """Return the number of 24-hour days in an interval, rounded up."""
    return floor_days(interval) + (interval > floor_days(interval) * days(1)).cast(
        "int"
    )


def hours_between(start: str, end: str) -> Column:
    """Count hour boundaries crossed (signed): 08:59 to 09:01 is 1, and 09:01 to 09:59 is 0."""
    return expr(_hour_boundaries(start, end))


def minutes_between(start: str, end: str) -> Column:
    """Count minute boundaries crossed (signed)."""
    return expr(
        f"60 * ({_hour_boundaries(start, end)}) + minute({end}) - minute({start})"
    )


def _hour_boundaries(start: str, end: str) -> str:
    return f"24L * datediff(date({end}), date({start})) + hour({end}) - hour({start})"


def micros_between(start: str, end: str) -> Column:
    """Return the exact elapsed time in microseconds."""
    return expr(f"({end} - {start}) div interval '0.000001' second")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact elapsed time in seconds, to six decimal places."""
    return expr(f"cast({end} - {start} as decimal(20, 6))")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return expr(f"trunc(date({timestamp}), 'week')")


def month_start(timestamp: str) -> Column:
    """Return the first day of a timestamp's month."""
    return expr(f"trunc(date({timestamp}), 'month')")


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per `day` from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the last day {end_date} lies before the first day {start_date}"
        )
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.selectExpr(
        f"date_add(date'{start_date.isoformat()}', int(id)) as day"
    )


def parse_iso_time(text: str, *, fraction: bool = False) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss`, allowing up to six fractional digits if `fraction` is set.

    Return null for any other format or for an invalid date or time.
    """
    pattern = _ISO_SECONDS + (_ISO_FRACTION if fraction else "")
    return expr(
        rf"if({text} rlike r'\A{pattern}\z', try_cast({text} as timestamp_ntz), null)"
    )
