"""Calendar arithmetic on dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, month, trunc, year

from tierflow.functions.basics import ColumnOrName


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for computing calendar month differences, ignoring days."""
    return year(date_col) * 12 + month(date_col)


def year_month(date_col: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer, such as 202403, for use as a partition value."""
    return year(date_col) * 100 + month(date_col)


def calendar_fields(date_col: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return the year, month and day of the week (Sunday = 1)."""
    return year(date_col), month(date_col), dayofweek(date_col)
