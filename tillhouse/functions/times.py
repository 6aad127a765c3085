"""Date and timestamp helpers. Day and hour boundaries are in UTC regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# An ISO-8601 local date and time, and its optional UTC offset.
_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window``, ``withWatermark`` and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other format."""
    with_offset = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    )
    return with_offset.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def truncate_to_units(micros: Column, unit: timedelta) -> Column:
    """Convert microseconds to ``unit``, truncating towards zero."""
    return F.call_function("div", micros, F.lit(unit // MICROSECOND))


def floor_to_units(micros: Column, unit: timedelta) -> Column:
    """Convert microseconds to ``unit``, rounding towards negative infinity."""
    return truncate_to_units(micros - F.pmod(micros, F.lit(unit // MICROSECOND)), unit)


def time_bucket_index(instant: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing ``instant``, counting from the Unix epoch."""
    return floor_to_units(F.unix_micros(instant), bucket_size)


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the time bucket at ``bucket_index``."""
    return F.timestamp_micros(bucket_index * (bucket_size // MICROSECOND))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def day_start(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return time_bucket_start(F.unix_date(date_col).cast("bigint"), DAY)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, so that months can be subtracted across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
