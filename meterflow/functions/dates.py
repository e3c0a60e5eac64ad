"""Calendar helpers for dates and ``timestamp_ntz`` values, all independent of the session time zone."""

import calendar
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    dayofyear,
    lit,
    make_dt_interval,
    quarter,
    substring,
    weekday,
    year,
)


def timestamp_ntz_literal(value: str | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def interval_literal(value: timedelta) -> Column:
    """Return a day-time interval literal."""
    return make_dt_interval(days=lit(value.days), secs=lit(value.seconds))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the whole seconds from ``earlier`` to ``later``, treating every day as 24 hours."""
    return (later - earlier).cast("long")


def month_label(time: Column) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return substring(time.cast("date").cast("string"), 1, 7)


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """Return the first and last microsecond of a ``yyyy-MM`` month."""
    start = datetime.strptime(month, "%Y-%m")
    _, days_in_month = calendar.monthrange(start.year, start.month)
    return start, start + timedelta(days=days_in_month, microseconds=-1)


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the forecaster's calendar features. ``dayofweek`` starts at Monday = 0."""
    return {
        "month": F.month(day),
        "quarter": quarter(day),
        "dayofweek": weekday(day),
        "dayofyear": dayofyear(day),
    }


def date_parts(time: Column) -> dict[str, Column]:
    """Extract the year, quarter, month and day of month."""
    return {
        "year": year(time),
        "quarter": quarter(time),
        "month": F.month(time),
        "day_of_month": dayofmonth(time),
    }


def weekday_flag(time: Column) -> Column:
    """Return 1 for Monday to Friday and 0 for weekends."""
    return (weekday(time) < 5).cast("int")
