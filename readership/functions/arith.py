"""Null-safe arithmetic used by every ratio KPI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when either part is NULL or the divisor is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def relative_change(value: str | Column, previous: str | Column) -> Column:
    """``value / previous - 1``, a fraction; NULL when ``previous`` is NULL or 0."""
    return ratio(value, previous) - F.lit(1.0)
