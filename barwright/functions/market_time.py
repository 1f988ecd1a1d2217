"""Date and time helpers for the New York market time zone.

Spark's casts between timestamps and dates use the session time zone. These expressions operate on
epoch values instead, so results do not depend on the session configuration.
"""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.arithmetic import floor_div

MARKET_ZONE = ZoneInfo("America/New_York")

NANOS_PER_SECOND = 10**9
MICROS_PER_SECOND = 10**6

MINUTE = 60
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Regular trading hours, in wall-clock seconds since midnight. The close is exclusive.
REGULAR_OPEN = 9 * HOUR + HALF_HOUR
REGULAR_CLOSE = 16 * HOUR


def nanos_to_timestamp(epoch_ns: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, floored to Spark's microsecond precision."""
    return F.timestamp_micros(floor_div(epoch_ns, 1000))


def floor_timestamp(timestamp: Column, seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `seconds` since the epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, seconds))


def market_day(timestamp: Column) -> Column:
    """Return the New York date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(_wall_clock_seconds(timestamp) / DAY).cast("int")
    )


def second_of_day(timestamp: Column) -> Column:
    """Return the New York wall-clock time of a timestamp, in seconds since 00:00."""
    return F.pmod(_wall_clock_seconds(timestamp), DAY)


def trading_session(timestamp: Column) -> Column:
    """Return 'pre', 'regular' or 'post' by time of day, ignoring holidays and early closes."""
    second = second_of_day(timestamp)
    return (
        F.when(second < REGULAR_OPEN, "pre")
        .when(second < REGULAR_CLOSE, "regular")
        .otherwise("post")
    )


def market_timestamp(day: Column, second: Column | int = 0) -> Column:
    """Return the timestamp for New York wall-clock `second` on `day` (midnight by default)."""
    wall_clock = F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY + second)
    return F.to_utc_timestamp(wall_clock, MARKET_ZONE.key)


def to_market_timezone(value: date | datetime) -> datetime:
    """Convert to New York time. Dates map to midnight; naive datetimes are taken as New York."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (
        value.astimezone(MARKET_ZONE)
        if value.tzinfo
        else value.replace(tzinfo=MARKET_ZONE)
    )


def midnight_ns(day: date) -> int:
    """Return the start of `day` in New York as epoch nanoseconds."""
    return int(to_market_timezone(day).timestamp()) * NANOS_PER_SECOND


def _wall_clock_seconds(timestamp: Column) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(timestamp, MARKET_ZONE.key))
