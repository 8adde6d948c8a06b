"""Week-over-week change, trailing history and quartile bands of weekly series.

A series is the rows sharing the ``dims`` values, ordered by its period column with a
NULL period first. All operators here run after aggregation, on one row per series and
period, so the window partitions are small however large the raw traffic is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readership.functions.arith import relative_change

MOVEMENTS = ("Outlier +", "Outlier -", "Above Ceiling", "Below Floor", "Normal")


def _series(dims: list[str], period: str):
    return Window.partitionBy(*dims).orderBy(F.col(period).asc_nulls_first())


def period_change(
    df: DataFrame, dims: list[str], period: str, value: str,
    previous: str = "last_wk_sub_count", change: str = "last_wk_change",
    fraction: str = "last_wk_percent_change",
) -> DataFrame:
    """Add the previous observed value, the difference and ``value / previous - 1``.

    Missing periods are not filled: the previous row of the series is used.
    """
    w = _series(dims, period)
    return (df.withColumn(previous, F.lag(value, 1).over(w))
              .withColumn(change, F.col(value) - F.col(previous))
              .withColumn(fraction, relative_change(value, previous)))


def number_periods(df: DataFrame, dims: list[str], period: str, name: str = "row_end") -> DataFrame:
    """Number the rows of each series 1, 2, ... by period."""
    return df.withColumn(name, F.row_number().over(_series(dims, period)).cast("bigint"))


def trailing_history(
    df: DataFrame, dims: list[str], period: str, value: str, numbered: str,
    n: int = 12, row_num: str = "row_num", past_period: str = "past_week_end",
    past_value: str = "past_sub_count",
) -> DataFrame:
    """One row per series row and each of its ``n`` preceding observed rows (itself included).

    ``numbered`` is the row-number column added by :func:`number_periods`. The history
    is gathered with a bounded ROWS frame, so each row carries at most ``n + 1`` entries
    and no self-join over the series is needed.
    """
    w = _series(dims, period).rowsBetween(-n, 0)
    entry = F.struct(F.col(numbered).alias(row_num), F.col(period).alias(past_period),
                     F.col(value).alias(past_value))
    hist = df.withColumn("__history", F.collect_list(entry).over(w))
    return hist.select(*df.columns, F.inline("__history"))


def band_columns(
    value: str, floor: str, ceiling: str, iqr: str, lower: str, upper: str,
    k: float = 1.5,
) -> dict[str, Column]:
    """Fences ``k * IQR`` beyond the quartiles, from existing floor and ceiling columns."""
    return {
        iqr: F.col(ceiling) - F.col(floor),
        lower: F.col(floor) - F.lit(k) * (F.col(ceiling) - F.col(floor)),
        upper: F.col(ceiling) + F.lit(k) * (F.col(ceiling) - F.col(floor)),
    }


def trailing_bands(
    df: DataFrame, dims: list[str], period: str, value: str, n: int = 12, k: float = 1.5,
    names: tuple[str, str, str, str, str] = ("floor", "ceiling", "iqr", "lower_fence", "upper_fence"),
) -> DataFrame:
    """Exact interpolated quartiles of ``value`` over each row and its ``n`` preceding rows."""
    floor, ceiling, iqr, lower, upper = names
    w = _series(dims, period).rowsBetween(-n, 0)
    banded = (df.withColumn(floor, F.percentile(F.col(value), 0.25).over(w))
                .withColumn(ceiling, F.percentile(F.col(value), 0.75).over(w)))
    return banded.withColumns(band_columns(value, floor, ceiling, iqr, lower, upper, k))


def group_bands(
    df: DataFrame, keys: list[str], value: str, k: float = 1.5,
    names: tuple[str, str, str, str, str] = ("floor", "ceiling", "iqr", "lower_fence", "upper_fence"),
) -> DataFrame:
    """Exact interpolated quartiles of ``value`` over all rows sharing ``keys``."""
    floor, ceiling, iqr, lower, upper = names
    w = Window.partitionBy(*keys)
    banded = (df.withColumn(floor, F.percentile(F.col(value), 0.25).over(w))
                .withColumn(ceiling, F.percentile(F.col(value), 0.75).over(w)))
    return banded.withColumns(band_columns(value, floor, ceiling, iqr, lower, upper, k))


def classify_movement(value: str, floor: str, ceiling: str, lower: str, upper: str) -> Column:
    """First rule that holds: fences (inclusive) before the quartiles, else 'Normal'.

    A constant series has every band equal to its value, so it is 'Outlier +'.
    """
    v = F.col(value)
    return (F.when(v >= F.col(upper), F.lit(MOVEMENTS[0]))
             .when(v <= F.col(lower), F.lit(MOVEMENTS[1]))
             .when(v > F.col(ceiling), F.lit(MOVEMENTS[2]))
             .when(v < F.col(floor), F.lit(MOVEMENTS[3]))
             .otherwise(F.lit(MOVEMENTS[4])))
