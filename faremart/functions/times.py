"""Helpers for ``TIMESTAMP_NTZ`` columns. Results are independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    expr,
    lit,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

from faremart.functions.text import matches_fully
from faremart.settings import TIME_FORMAT, TIME_PATTERN

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_timestamp(
    text: Column, pattern: str = TIME_PATTERN, time_format: str = TIME_FORMAT
) -> Column:
    """Parse a timestamp, returning null if invalid. The pattern rejects the lenient formats that Spark accepts."""
    if time_format == TIME_FORMAT:
        parsed = text.try_cast("timestamp_ntz")
    else:
        utc_timestamp = try_to_timestamp(
            concat(text, lit(" Z")), lit(f"{time_format} X")
        )
        parsed = from_micros(unix_micros(utc_timestamp))
    return when(matches_fully(text, pattern), parsed)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr(_MICROSECOND))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def utc_now() -> Column:
    """Return the current UTC time as an audit timestamp, identical for all rows in a write."""
    return from_micros(unix_micros(current_timestamp()))
