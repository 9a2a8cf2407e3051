"""Timestamp parsing and arithmetic. All functions use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    lpad,
    pmod,
    right,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    unix_millis,
    upper,
    when,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def to_micros(span: timedelta) -> int:
    """Convert ``span`` to microseconds."""
    return span // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from ``dt``, which must be timezone-aware."""
    return timestamp_micros(lit(to_micros(dt - _EPOCH)))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with a UTC offset, truncated to microseconds; return null if invalid."""
    return when(
        text.rlike(rf"(?i)\A{_DATETIME_PATTERN}(?:\.\d+)?{_UTC_OFFSET_PATTERN}\z"),
        _parse_offset_timestamp(upper(text)),
    )


def parse_millisecond_timestamp(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-ddTHH:mm:ss.SSS`` followed by a UTC offset; return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATETIME_PATTERN}\.\d{{3}}{_UTC_OFFSET_PATTERN}\z"),
        _parse_offset_timestamp(text),
    )


def _parse_offset_timestamp(text: Column) -> Column:
    """Parse a timestamp, subtracting its UTC offset manually if it exceeds the 18-hour limit of Spark's cast."""
    local_time = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    offset_minutes = (
        right(text, lit(6)).try_cast("interval hour to minute").cast("bigint")
    )
    utc_time = timestamp_micros(
        unix_micros(local_time) - offset_minutes * to_micros(timedelta(minutes=1))
    )
    return coalesce(text.try_cast("timestamp"), utc_time)


def format_utc_timestamp(timestamp: Column) -> Column:
    """The time as text like ``2024-03-11T23:30:00.250Z``; ``date_format`` would use the session's zone."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    datetime_part = translate(substring_index(utc_ntz.cast("string"), ".", 1), " ", "T")
    milliseconds = lpad(pmod(unix_millis(timestamp), lit(1000)).cast("string"), 3, "0")
    return concat(datetime_part, lit("."), milliseconds, lit("Z"))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``, for epoch-aligned buckets of size ``width``."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return timestamp_micros(bucket_index.cast("bigint") * to_micros(width))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return time_bucket_start(time_bucket(timestamp, HOUR), HOUR)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def truncate_to_week(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def add_duration(timestamp: Column, span: timedelta) -> Column:
    """Add an exact duration to ``timestamp``; adding an interval would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(span))


def time_diff(start: Column, end: Column, unit: timedelta = HOUR) -> Column:
    """Return ``end`` minus ``start`` as a fractional number of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)
