"""Date helpers for months encoded as yyyymm integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column


def year_of(year_month: ColumnLike) -> Column:
    """Extract the year from a yyyymm integer."""
    return (as_column(year_month) / 100).cast("int")


def month_of(year_month: ColumnLike) -> Column:
    """Extract the month from a yyyymm integer, without validating its range."""
    return (as_column(year_month) % 100).cast("int")


def compose_date(
    year_month: ColumnLike, day: ColumnLike, strict: bool = False
) -> Column:
    """Build a date from a yyyymm integer and a day. Invalid dates return null, or fail the job if ``strict``."""
    year = year_of(year_month)
    month = month_of(year_month)
    day = as_column(day)
    # make_date raises on invalid arguments in ANSI mode, so replace out-of-range values with null first.
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    date = F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )
    if not strict:
        return date
    return F.coalesce(
        date,
        F.raise_error(
            F.format_string("Impossible date: month %s, day %s", year_month, day)
        ),
    )
