"""UTC date and time functions that use epoch seconds to be independent of time zone settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Ten digits cover dates up to the year 2286. Longer values are epoch milliseconds or invalid.
MAX_EPOCH_SECONDS = 9_999_999_999


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null for out-of-range values."""
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def ceil_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds`` since the epoch."""
    previous_microsecond = F.timestamp_micros(F.unix_micros(timestamp) - 1)
    return shift(floor_time(previous_microsecond, seconds), seconds)


def shift(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole epoch seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)
