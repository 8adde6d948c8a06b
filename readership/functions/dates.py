"""Calendar helpers: Monday-to-Sunday weeks, reporting windows and month keys.

Reporting dates (``as_of``) are plain Python dates passed as literals, so Catalyst folds
the weekday test and pushes the window bounds to the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOKBACK_DAYS = 91  # thirteen Monday-to-Sunday weeks ending the day before a Monday


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def week_end(date: str | Column) -> Column:
    """The Sunday ending the Monday-to-Sunday week of ``date``."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_add(F.trunc(c, "week"), 6)


def is_monday(as_of: dt.date) -> bool:
    return as_of.weekday() == 0


def weekly_window(as_of: dt.date, days: int = LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """``[as_of - days, as_of - 1]``: the thirteen whole weeks before a Monday."""
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def monday_guard(as_of: dt.date) -> Column:
    """A literal predicate that is false unless ``as_of`` is a Monday; folds to an empty plan."""
    return F.lit(is_monday(as_of))


def mondays(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Monday from ``first`` to ``last`` inclusive, oldest first."""
    start = first + dt.timedelta(days=(7 - first.weekday()) % 7)
    out = []
    d = start
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def previous_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """``[start, end)`` of the last complete calendar month before ``as_of``."""
    end = month_start(as_of)
    return add_months(end, -1), end


def history_scope(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The year of the last complete month so far, and the year before it, as ``[start, end)``."""
    return dt.date(previous_month(as_of)[0].year - 1, 1, 1), month_start(as_of)


def year_month(date: str | Column) -> list[Column]:
    """``year`` and ``month`` of a date as bigint columns."""
    c = F.col(date) if isinstance(date, str) else date
    return [F.year(c).cast("bigint").alias("year"), F.month(c).cast("bigint").alias("month")]


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_range(ts: str | Column, lo: dt.date, hi: dt.date) -> Column:
    """Timestamps whose UTC date lies in ``[lo, hi]``, as literal bounds pushed to the scan."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = dt.datetime.combine(lo, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return (c >= F.lit(start)) & (c < F.lit(end))
