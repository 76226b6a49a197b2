"""Calendar helpers: day series, weekdays, months and Mondays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_lit(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def weekday(c: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(c)


def month_start(c: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")


def monday_of(c: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(c, F.weekday(c))


def first_monday_on_or_after(c: Column) -> Column:
    return F.date_add(c, (F.lit(7) - F.weekday(c)) % 7)


def days_between(start: Column, end: Column) -> Column:
    """Array of every date from ``start`` to ``end``; empty when ``end < start``."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>"))


def mondays_between(start: Column, end: Column) -> Column:
    """Array of the Mondays from ``start`` to ``end`` inclusive; empty when there are none."""
    first = first_monday_on_or_after(start)
    return F.when(first <= end, F.sequence(first, end, F.expr("interval 7 day"))).otherwise(
        F.array().cast("array<date>"))


def gauss(x: Column, width: float) -> Column:
    """exp(-(x / width)^2 / 2)."""
    return F.exp(-F.pow(x / F.lit(width), 2) / F.lit(2.0))
