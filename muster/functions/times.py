"""Wall-clock time arithmetic that is independent of the session time zone.

All source timestamps are timezone-naive. ``date_trunc`` and plain datetime literals convert through
the session time zone, which shifts timestamps in a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a timezone-naive timestamp literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(value: datetime) -> datetime:
    """Truncate a datetime to the start of the day."""
    return datetime.combine(value.date(), time.min)


def truncate_to_hour(value: datetime) -> datetime:
    """Truncate a datetime to the start of the hour."""
    return value.replace(minute=0, second=0, microsecond=0)


def round_to_minute(value: datetime) -> datetime:
    """Round a datetime to the nearest minute, rounding 30 seconds up."""
    return (value + timedelta(seconds=30)).replace(second=0, microsecond=0)


def add_minutes(start: Column | str, minutes: Column | str) -> Column:
    """Add the given number of minutes to ``start``."""
    return F.timestamp_add("MINUTE", minutes, start)


def elapsed(start: Column, end: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.lit(unit))


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return elapsed(timestamp_ntz_lit(datetime.min), F.col(timestamp_col), width)


def time_bucket_start(bucket_col: str, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return timestamp_ntz_lit(datetime.min) + F.lit(width) * F.col(bucket_col)
