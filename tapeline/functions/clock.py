"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TimestampLike = datetime | str


def to_utc(timestamp: TimestampLike) -> datetime:
    """Convert a datetime or ISO-8601 string to a UTC datetime, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_micros(timestamp: TimestampLike) -> int:
    """Convert a timestamp to epoch microseconds."""
    return (to_utc(timestamp) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Create a timestamp literal column."""
    return F.timestamp_micros(F.lit(to_micros(timestamp)))


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    if isinstance(seconds, Column):
        seconds = seconds.cast("bigint")
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Truncate ``date`` to the first day of its week."""
    return F.trunc(date, "week")


def format_iso_timestamp(timestamp: Column | str, zone_suffix: str = "Z") -> Column:
    """Format a timestamp as ISO-8601 in UTC, with six fractional digits unless all are zero."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    time_parts = (
        second_of_day / HOUR,
        second_of_day % HOUR / MINUTE,
        second_of_day % MINUTE,
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        F.concat_ws(":", *(_zero_pad(part, 2) for part in time_parts)),
        F.when(micros > 0, F.concat(F.lit("."), _zero_pad(micros, 6))).otherwise(""),
        F.lit(zone_suffix),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("int").cast("string"), width, "0")
