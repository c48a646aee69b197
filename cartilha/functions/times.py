"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 60 * 60
DAY = 24 * HOUR


def period_number(timestamp: str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.expr(f"floor(unix_seconds({timestamp}) / {period_seconds})")


def utc_date(timestamp: str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(timestamp, DAY))


def utc_week(timestamp: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def non_negative_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, or 0 if the difference is negative or either is null."""
    return F.greatest(seconds_between(start, end), F.lit(0.0))


def delivery_delay() -> Column:
    """Return an event's bronze ingestion latency in seconds, or 0 if its event time is after ingestion."""
    return non_negative_seconds_between("event_time", "_ingestion_timestamp")
