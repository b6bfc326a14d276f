"""Date and duration helpers. Dates are in UTC regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.functions.numbers import divide_truncating

SECONDS_PER_DAY = 86_400
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


def to_micros(duration: dt.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // dt.timedelta(microseconds=1)


def to_epoch_micros(value: dt.date) -> int:
    """Convert to epoch microseconds, treating dates as UTC midnight and naive datetimes as UTC."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return to_micros(value.replace(tzinfo=value.tzinfo or dt.UTC) - _EPOCH)


def timestamp_literal(value: dt.date) -> Column:
    """Build a timestamp literal from a UTC date or datetime. Supports predicate pushdown."""
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def in_time_range(timestamp: str, start: dt.date, end: dt.date) -> Column:
    """Return whether a timestamp is in the half-open interval ``[start, end)``."""
    return (F.col(timestamp) >= timestamp_literal(start)) & (
        F.col(timestamp) < timestamp_literal(end)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return F.substring(utc_day(timestamp).cast("string"), 1, 7)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return divide_truncating(
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)), 3600
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_duration(seconds: Column) -> Column:
    """Format seconds as ``HH:MM:SS``, preserving nulls. Hours may exceed two digits."""
    hours = divide_truncating(seconds, 3600)
    minutes = divide_truncating(seconds, 60) % 60
    formatted = F.format_string("%02d:%02d:%02d", hours, minutes, seconds % 60)
    return F.when(seconds.isNotNull(), formatted)
