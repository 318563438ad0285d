"""Event time parsing and UTC date arithmetic.

All functions operate on epoch values, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 date and time. Spark's cast is more lenient: it also accepts a bare year or time of day.
_DATE_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_zone = F.when(text.rlike(rf"{_DATE_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_DATE_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_zone.try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the resolution of Spark's timestamps."""
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def request_end_time(start: Column | str, time_taken_ms: str) -> Column:
    """Return the timestamp at which a request completed."""
    return F.timestamp_micros(
        F.unix_micros(start) + F.col(time_taken_ms).cast("long") * 1000
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's epoch-aligned bucket. ``width`` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(timestamp) / (width // SECOND))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return F.timestamp_seconds(bucket_index.cast("long") * (width // SECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def to_epoch_day(day: Column) -> Column:
    """Convert a ``yyyy-MM-dd`` string to days since the epoch, for ranges over calendar days."""
    return F.unix_date(day.try_cast("date"))


def format_epoch_day(epoch_day: Column) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(epoch_day).cast("string")


def week_start(date: Column) -> Column:
    """Return the Monday of a date's week."""
    return F.date_sub(date, F.weekday(date))
