"""Retail calendar helpers. Weeks end on Sunday, and date filters use range predicates so scans can be pruned."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, weekday


def week_ending(day: Column | str) -> Column:
    """Return the Sunday on or after ``day``."""
    return date_add(day, 6 - weekday(day))


def trailing_weeks(as_of: date, weeks: int = 52) -> list[date]:
    """Return the week-ending dates in the lookback period, newest first.

    The last week completed before ``as_of`` is excluded, so the list starts one Sunday earlier.
    """
    last_sunday = as_of - timedelta(days=as_of.isoweekday())
    return [last_sunday - timedelta(weeks=offset) for offset in range(1, weeks + 1)]


def previous_month(as_of: date) -> tuple[date, date]:
    """Return the first and last day of the previous calendar month, relative to ``as_of``."""
    last_day = as_of.replace(day=1) - timedelta(days=1)
    return last_day.replace(day=1), last_day


def within_days(column: str, start_date: date, end_date: date) -> Column:
    """Check whether a date or timestamp falls between ``start_date`` and ``end_date``, both days inclusive."""
    return expr(
        f"{column} >= DATE '{start_date}' AND {column} < date_add(DATE '{end_date}', 1)"
    )


def on_day(column: str, day: date) -> Column:
    """Check whether a date or timestamp falls on ``day``."""
    return within_days(column, day, day)


def in_year(column: str, year: int) -> Column:
    """Check whether a date or timestamp falls in the given calendar year."""
    return within_days(column, date(year, 1, 1), date(year, 12, 31))
