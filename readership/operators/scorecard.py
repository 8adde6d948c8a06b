"""The monthly scorecard: thirteen KPIs as actuals, prior year, year to date and forecast.

The KPI frames are small (one row per month), so they are aligned with left joins on
(year, month) against the spine (KPI 1), and the three scenarios are emitted from the
aligned row in one pass with ``inline`` rather than three scans of it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions.dates import add_months, history_scope, previous_month
from readership.sources.schemas import KPI_COLUMNS

# scenario label -> (year offset of the source rows, value column per KPI)
MONTHLY = {k: k for k in KPI_COLUMNS}
YEAR_TO_DATE = {
    "search_review_ctr": "ytd_search_review_ctr", "wau": "ytd_wau", "logged_in_users": "ytd_logged_in_users",
    "aff_revenue": "ytd_aff_revenue", "epc": "ytd_epc", "net_adds": "ytd_net_adds",
    "readers": "ytd_readers", "pv": "ytd_pv", "sessions": "ytd_sessions",
    "sessions_per_reader": "ytd_sessions_per_reader", "pages_per_session": "ytd_pages_per_session",
    "pclicks": "ytd_pclicks", "total_ctr": "ytd_total_ctr",
}
ACTUALS, PRIOR_YEAR, YTD, FORECAST = "actuals", "prior year", "YTD averages", "forecast"

SCORECARD_COLUMNS = ["year", "month", "metric_type", *KPI_COLUMNS, "month_year"]


def align_metrics(spine: DataFrame, frames: list[DataFrame], keys: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Left-join each one-row-per-month frame onto the spine."""
    return reduce(lambda acc, f: acc.join(f, list(keys), "left"), frames, spine)


def scenarios(wide: DataFrame, year: int) -> DataFrame:
    """Actuals and YTD rows of ``year`` and last year's rows moved to ``year`` as prior year."""
    def entry(label: str, offset: int, cols: dict[str, str]):
        keep = F.col("year") == F.lit(year - offset)
        return F.struct(
            keep.alias("keep"), (F.col("year") + F.lit(offset)).cast("bigint").alias("year"),
            F.col("month").cast("bigint").alias("month"), F.lit(label).alias("metric_type"),
            *[F.col(src).cast("double").alias(k) for k, src in cols.items()],
        )
    rows = wide.select(F.inline(F.array(
        entry(ACTUALS, 0, MONTHLY), entry(PRIOR_YEAR, 1, MONTHLY), entry(YTD, 0, YEAR_TO_DATE))))
    return rows.where("keep").drop("keep")


def stack_forecast(rows: DataFrame, forecast: DataFrame) -> DataFrame:
    """Append labelled forecast rows and the ``month_year`` key."""
    planned = forecast.where(F.col("metric_type").isNotNull()).select(
        F.col("year").cast("bigint"), F.col("month").cast("bigint"), "metric_type",
        *[F.col(k).cast("double") for k in KPI_COLUMNS])
    out = rows.unionByName(planned)
    return out.withColumn("month_year", F.make_date("year", "month", F.lit(1)))


def scope_periods(as_of: dt.date, scope: str) -> list[tuple[dt.date, dt.date]]:
    """The ``[start, end)`` periods of whole months that a scope needs.

    The last complete month needs its year so far and the same month a year earlier.
    """
    if scope == "previous_month":
        start, end = previous_month(as_of)
        return [(start.replace(month=1), end), (add_months(start, -12), add_months(end, -12))]
    if scope == "history":
        return [history_scope(as_of)]
    raise ValueError(f"unknown scope {scope!r}; use 'previous_month' or 'history'")
