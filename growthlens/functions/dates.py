"""Calendar helpers: look-back bounds, Monday weeks and calendar months."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookback_start(as_of: _dt.date, days: int) -> _dt.date:
    """First date kept by an ``N``-day look-back: ``as_of - N`` (so N + 1 dates)."""
    return as_of - _dt.timedelta(days=days)


def lookback_ts(as_of: _dt.date, days: int) -> _dt.datetime:
    """Midnight that starts an ``N``-day look-back, for timestamp columns."""
    start = lookback_start(as_of, days)
    return _dt.datetime(start.year, start.month, start.day)


def week_start(col) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "week")


def month_start(col) -> Column:
    """First day of the calendar month of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def month_index(col) -> Column:
    """Months since year 0 (``year*12 + month - 1``), for month arithmetic."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def month_from_index(idx) -> Column:
    """Inverse of ``month_index``: the first day of that month."""
    i = F.col(idx) if isinstance(idx, str) else idx
    return F.make_date(F.floor(i / 12).cast("int"),
                       (F.pmod(i, F.lit(12)) + 1).cast("int"), F.lit(1))


def as_month(value) -> _dt.date:
    """Normalise ``'2026-01'``, a date or ``(year, month)`` to the month's first day."""
    if isinstance(value, tuple):
        return _dt.date(value[0], value[1], 1)
    if isinstance(value, _dt.date):
        return value.replace(day=1)
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return _dt.date.fromisoformat(text).replace(day=1)


def add_months(month: _dt.date, n: int) -> _dt.date:
    i = month.year * 12 + month.month - 1 + n
    return _dt.date(i // 12, i % 12 + 1, 1)
