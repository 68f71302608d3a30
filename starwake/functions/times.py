"""Date and TIMESTAMP_NTZ helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def time_literal(value: datetime) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + F.expr("interval '0.000001' second") * F.unix_micros(
        timestamp
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)") * 1000).cast("bigint")


def epoch_millis(timestamp: Column) -> Column:
    return millis_between(F.expr(_EPOCH), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def date_key(date_col: Column) -> Column:
    """Convert a date column to an integer YYYYMMDD key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_to_key(value: date) -> int:
    """Convert a Python date to an integer YYYYMMDD key, matching `date_key`."""
    return value.year * 10_000 + value.month * 100 + value.day


def date_from_key(key: Column) -> Column:
    """Convert a YYYYMMDD key to a date, or null if the key is not a valid date."""
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    return F.try_make_timestamp_ntz(year, month, day, *[F.lit(0)] * 3).cast("date")


def format_month(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring_index(date_col.cast("string"), "-", 2)
