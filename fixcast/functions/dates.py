"""UTC date arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    month,
    weekday,
    year,
)

DAY = 86_400
WEEK = 7 * DAY


def utc_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def utc_year(seconds: Column) -> Column:
    return year(utc_date(seconds))


def week_start(seconds: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    date = utc_date(seconds)
    return date_sub(date, weekday(date))


def month_number(seconds: Column) -> Column:
    """Return the timestamp's month as an offset from January 1970."""
    date = utc_date(seconds)
    return (year(date) - 1970) * 12 + month(date) - 1


def month_start(month_offset: Column) -> Column:
    """Return the first day of the month for a ``month_number`` offset."""
    return add_months(date_from_unix_date(lit(0)), month_offset)
