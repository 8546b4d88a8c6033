"""Time bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_micros, trunc

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of ``width`` from the Unix epoch."""
    epoch_micros = f"unix_micros(`{timestamp_col}`)"
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {to_micros(width)})) DIV {to_micros(width)}"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp_col, HOUR) * to_micros(HOUR))


def utc_day(timestamp_col: str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(time_bucket(timestamp_col, DAY).cast("int"))


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp_col), "month")
