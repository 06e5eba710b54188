"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    isnotnull,
    lit,
    make_timestamp,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

from postpulse.settings import DAY, MICROSECOND

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch. Naive datetimes are treated as UTC."""
    return duration_micros(
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - EPOCH
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, watermarks and ``window``."""
    return f"{duration_micros(duration)} microseconds"


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal from microseconds since the epoch."""
    return timestamp_micros(lit(micros))


def start_of_day(day: date, zone: str = "UTC") -> Column:
    """Return the timestamp at which a calendar day starts in ``zone``."""
    return make_timestamp(*map(lit, (day.year, day.month, day.day, 0, 0, 0, zone)))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(duration_micros(interval))))


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + duration_micros(duration))


def next_boundary(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the first multiple of ``interval`` strictly after ``timestamp``."""
    return shift_time(floor_time(timestamp, interval), interval)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = unix_micros(floor_time(timestamp, DAY)) / duration_micros(DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def format_time(timestamp: Column | str, pattern: str, zone: str = "UTC") -> Column:
    """Format a timestamp as local time in ``zone``, preserving nulls.

    Uses the CSV formatter, which accepts a time zone; ``date_format`` always uses the session's.
    """
    options = {"timestampFormat": pattern, "timeZone": zone, "sep": "\t"}
    return when(isnotnull(timestamp), to_csv(struct(timestamp), options))


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC hour as a path-safe string that sorts chronologically."""
    return format_time(timestamp, "yyyy-MM-dd'T'HH")


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return format_time(timestamp, "yyyy-MM-dd", zone).cast("date")
