"""Arithmetic on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkeeper.functions.text import to_column


def timestamp_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Dates are treated as midnight and naive datetimes as UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return (to_column(end) - to_column(start)).cast("decimal(19,6)")


def epoch_seconds(time: Column | str) -> Column:
    """Return the seconds since the Unix epoch, as an exact decimal."""
    return seconds_between(timestamp_literal(date(1970, 1, 1)), time)


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, rounding down to the whole second."""
    return F.timestamp_add(
        "SECOND", F.floor(seconds).cast("bigint"), timestamp_literal(date(1970, 1, 1))
    )


def floor_time(time: Column | str, period: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned ``period``."""
    seconds = F.floor(epoch_seconds(time)).cast("bigint")
    return from_epoch(seconds - F.pmod(seconds, F.lit(int(period.total_seconds()))))


def time_text(time: Column | str) -> Column:
    """Format a timestamp without fractional seconds, e.g. '2024-03-01 09:05:00'."""
    return F.substring_index(to_column(time).cast("string"), ".", 1)


def rfc2822_text(time: Column | str) -> Column:
    """Format a timestamp per RFC 2822, e.g. 'Fri, 01 Mar 2024 09:05:00 -0000'."""
    day = to_column(time).cast("date")
    time_part = F.substring_index(time_text(time), " ", -1)
    date_part = F.format_string(
        "%s, %02d %s %04d ", F.dayname(day), F.day(day), F.monthname(day), F.year(day)
    )
    return F.concat(date_part, time_part, F.lit(" -0000"))
