"""Calendar arithmetic on local timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that supports predicate pushdown."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def start_of_day(date: Column) -> Column:
    """Return the timestamp at 00:00 on the given date."""
    return date.cast("timestamp_ntz")


def ceil_to_day(timestamp_col: str) -> Column:
    """Round a timestamp column up to the first date that starts at or after it."""
    date = to_calendar_date(timestamp_col)
    return F.when(
        F.col(timestamp_col) > start_of_day(date), F.date_add(date, 1)
    ).otherwise(date)


def shift_months(timestamp: Column, months: int) -> Column:
    """Add calendar months, preserving the time and clamping the day to the end of the month."""
    return timestamp + F.make_ym_interval(months=F.lit(months))
