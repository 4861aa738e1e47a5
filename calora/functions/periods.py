"""Calendar expressions.

Every bucket is taken on the UTC instant (the session time zone is UTC, see
:mod:`calora.settings`). Labels use a 24-hour clock and zero padding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period label patterns: hour, day, month, and the silo's year-less day.
HOUR_LABEL = "yyyy-MM-dd HH:mm"
DAY_LABEL = "yyyy-MM-dd"
MONTH_LABEL = "yyyy-MM"
SILO_LABEL = "MM-dd"

# Default season bounds: summer is strictly between these days of year.
SUMMER_AFTER_DOY = 79
SUMMER_BEFORE_DOY = 265


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(value) -> Column:
    """The UTC midnight that starts ``value``'s day, as a timestamp literal.

    A date has no time zone, so the session's zone (UTC) decides and not the driver machine's.
    """
    return F.lit(as_date(value)).cast("timestamp")


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def day_start(ts: Column) -> Column:
    return F.date_trunc("day", ts)


def month_start(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def label(ts: Column, pattern: str) -> Column:
    return F.date_format(ts, pattern)


def month_label(ts: Column) -> Column:
    return F.date_format(ts, MONTH_LABEL)


def parse_month_label(c: Column) -> Column:
    """Read a ``yyyy-MM`` label back as the first instant of that month."""
    return F.to_timestamp(c, MONTH_LABEL)


def season(day_of_year: Column, after: Column | int = SUMMER_AFTER_DOY,
           before: Column | int = SUMMER_BEFORE_DOY) -> Column:
    """'summer' strictly between the two bounds, otherwise 'winter'."""
    after = after if isinstance(after, Column) else F.lit(after)
    before = before if isinstance(before, Column) else F.lit(before)
    return F.when((day_of_year > after) & (day_of_year < before), F.lit("summer")).otherwise(
        F.lit("winter")
    )


# Reporting window of the monthly indicators, relative to a run date.
def month_first(as_of: Column) -> Column:
    return F.trunc(as_of, "MM")


def window_start(as_of: Column) -> Column:
    """First day of the run month minus 366 days (inclusive, at 00:00)."""
    return F.date_sub(month_first(as_of), 366)


def window_end(as_of: Column) -> Column:
    """Last day of the previous month (inclusive bound at its 00:00)."""
    return F.date_sub(month_first(as_of), 1)


def whole_start(as_of: Column) -> Column:
    """First of the run month minus twelve months (inclusive)."""
    return F.add_months(month_first(as_of), -12)


def whole_end(as_of: Column) -> Column:
    """First of the run month (exclusive)."""
    return month_first(as_of)


def reporting_dates(as_of) -> tuple[dt.date, dt.date]:
    """The inclusive reporting window for one run date, as Python dates.

    Used to put the bounds into plans as literals, so they reach the Parquet
    scan as pushed filters.
    """
    d = as_date(as_of)
    first = d.replace(day=1)
    return first - dt.timedelta(days=366), first - dt.timedelta(days=1)


def whole_month_dates(as_of) -> tuple[dt.date, dt.date]:
    """``[first - 12 months, first)`` for one run date."""
    d = as_date(as_of)
    first = d.replace(day=1)
    return first.replace(year=first.year - 1), first
