"""Time arithmetic on UTC ``timestamp_ntz`` columns, independent of the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    expr,
    left,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)
_ISO_8601_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {duration // _MICROSECOND} MICROSECONDS")


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round the integer ``number`` down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Floor-divide an integer column without casting to double."""
    return call_function("div", floor_to_multiple(number, divisor), lit(divisor))


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return call_function("div", time - expr(_EPOCH), interval_literal(_MICROSECOND))


def epoch_millis(time: Column) -> Column:
    """Return whole milliseconds since the Unix epoch."""
    return floor_div(epoch_micros(time), 1000)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `epoch_micros`."""
    return expr(_EPOCH) + interval_literal(_MICROSECOND) * micros


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Inverse of `epoch_millis`."""
    return from_micros(millis * 1000)


def truncate_time(time: Column, interval: timedelta) -> Column:
    """Truncate ``time`` to the start of a fixed interval, such as a second, hour or day."""
    return from_micros(floor_to_multiple(epoch_micros(time), interval // _MICROSECOND))


def to_event_time(time: Column) -> Column:
    """Convert to a timezone-aware ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(time))


def parse_iso(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp with a time zone. Return null for any other input."""
    return from_micros(
        unix_micros(when(text.rlike(_ISO_8601_PATTERN), text).try_cast("timestamp"))
    )


def format_long(time: Column) -> Column:
    """Format a timestamp like ``Mon Mar 03 07:05:09 UTC 2025``."""
    date = time.cast("date")
    time_of_day = left(substring_index(time.cast("string"), " ", -1), lit(8))
    return concat(
        date_format(date, "EEE MMM dd "), time_of_day, date_format(date, " 'UTC' yyyy")
    )
