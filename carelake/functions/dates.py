"""Date expressions. A week is identified by its reported date, never aligned to a fixed weekday."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, date_sub, expr, next_day, unix_date

from carelake.schema import HOSPITAL_PK, WEEK


def week_before(week: date) -> date:
    """Return the date exactly seven days earlier, whether or not it has any records."""
    return week - timedelta(weeks=1)


def in_trailing_weeks(column: str, week: date, num_weeks: int) -> Column:
    """Check whether the column is in the half-open range (`week` - `num_weeks` weeks, `week`]."""
    return (col(column) > week - timedelta(weeks=num_weeks)) & (col(column) <= week)


def on_dates(column: str, dates: Iterable[date | str]) -> Column:
    """Build an IN predicate on the given dates that supports partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")


def friday_on_or_after(day: Column | str) -> Column:
    """Return the date itself if it is a Friday, otherwise the next Friday."""
    return next_day(date_sub(day, 1), "Friday")


def day_range_window(
    start_days_ago: int | None, end_days_ago: int | None
) -> WindowSpec:
    """Build a per-hospital range window with inclusive bounds in days before the current row.

    A negative offset looks ahead, and None leaves that end unbounded.
    """
    start = Window.unboundedPreceding if start_days_ago is None else -start_days_ago
    end = Window.unboundedFollowing if end_days_ago is None else -end_days_ago
    return (
        Window.partitionBy(HOSPITAL_PK)
        .orderBy(unix_date(WEEK))
        .rangeBetween(start, end)
    )
