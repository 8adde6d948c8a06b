"""The monthly business scorecard and its inputs.

Every fact table is cut to the days its scope needs before it is aggregated: by default the
last complete month with its year so far and the same month a year earlier, or every month
from 1 January of the year before it. Then each KPI is reduced to one row per month and the rows are
aligned, split into scenarios and stored partitioned by ``month_year``. The run stops before
any of this when an activity week has no single fiscal-calendar row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.functions.dates import as_date, previous_month
from readership.operators import kpis
from readership.operators.forecast import MODEL_LABEL, fit_trend_season, forecast_months, to_long, to_wide
from readership.operators.scorecard import (
    SCORECARD_COLUMNS, align_metrics, scenarios, scope_periods, stack_forecast,
)
from readership.plans.monthly import check_calendar
from readership.plans.weekly import AS_OF
from readership.session import shared_dir, store_path
from readership.sources.schemas import KPI_COLUMNS
from readership.sources.sinks import replace_partitioned
from readership.sources.tables import load

Period = tuple[dt.date, dt.date]
SCORECARD_TABLE = "monthly_scorecard"
SCORECARD_DDL = (
    "year bigint, month bigint, metric_type string, search_review_ctr double, wau double, logged_in_users double, "
    "aff_revenue double, epc double, net_adds double, readers double, pv double, sessions double, "
    "sessions_per_reader double, pages_per_session double, pclicks double, total_ctr double, month_year date"
)

FACT_DATES = {
    "click_facts": "date", "pageviews": "date", "reader_activity": "date", "page_revenue": "date",
    "subscriber_snapshots": "snapshot_date",
}


def scoped(spark: SparkSession, root: str, name: str, periods: list[Period]) -> DataFrame:
    """Rows of a fact table with dates in one of the periods, plain ranges pushed to the scan."""
    col = F.col(FACT_DATES[name])
    inside = [(col >= F.lit(lo)) & (col < F.lit(hi)) for lo, hi in periods]
    return load(spark, root, name).where(reduce(or_, inside, F.lit(False)))


def fiscal_periods(calendar: DataFrame, periods: list[Period]) -> list[Period]:
    """The days of the fiscal months that bear the numbers of the periods' calendar months.

    Fiscal months begin and end some days off the calendar months, and weekly counts need
    whole weeks. The calendar gives one row with the bounds of all periods.
    """
    number = F.col("fiscal_year") * 12 + F.col("fiscal_month")
    bounds = []
    for lo, hi in periods:
        inside = (number >= lo.year * 12 + lo.month) & (number < hi.year * 12 + hi.month)
        week = F.when(inside, F.col("fiscal_week_end_date"))
        bounds += [F.min(week), F.max(week)]
    ends = calendar.agg(*bounds).first()
    return [(first - dt.timedelta(days=6), last + dt.timedelta(days=1))
            for first, last in zip(ends[::2], ends[1::2]) if first]


def kpi_frames(spark: SparkSession, root: str, periods: list[Period]) -> DataFrame:
    """All thirteen KPIs and their year-to-date forms, one row per month of the spine."""
    calendar = load(spark, root, "fiscal_calendar")
    weeks = fiscal_periods(calendar, periods)
    clicks = scoped(spark, root, "click_facts", periods)
    spine = kpis.search_review_ctr(clicks).drop("num_pclicks", "num_pv")
    wau = kpis.fiscal_month_means(kpis.weekly_wau(scoped(spark, root, "pageviews", weeks), calendar),
                                  "num_wau", "wau", "ytd_wau")
    logged = kpis.fiscal_month_means(
        kpis.weekly_logged_in(scoped(spark, root, "reader_activity", weeks), calendar),
        "num_logged_in", "logged_in_users", "ytd_logged_in_users")
    revenue = kpis.affiliate_revenue(scoped(spark, root, "page_revenue", periods)).drop("pclicks", "ytd_pclicks")
    adds = kpis.net_adds(scoped(spark, root, "subscriber_snapshots", periods)).drop("first_of_month", "last_of_month")
    engagement = kpis.reader_engagement(scoped(spark, root, "pageviews", periods))
    ctr = kpis.total_ctr(clicks).drop("pv", "ytd_pv")
    return align_metrics(spine, [wau, logged, revenue, adds, engagement, ctr])


def scorecard(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF, scope: str = "previous_month") -> DataFrame:
    """Scorecard rows (not stored) for the reporting date ``as_of``."""
    as_of = as_date(as_of)
    check_calendar(spark, root)
    months = kpi_frames(spark, root, scope_periods(as_of, scope))
    last = previous_month(as_of)[0]
    if scope == "previous_month":
        months = months.where(F.col("month") == last.month)
    return stack_forecast(scenarios(months, last.year), load(spark, root, "kpi_forecast")).select(*SCORECARD_COLUMNS)


def monthly_scorecard(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF, scope: str = "previous_month",
                      store: str | None = None) -> DataFrame:
    """Compute the scorecard, replace the stored table partitioned by month, and read it back."""
    path = store or store_path(spark, root, SCORECARD_TABLE if scope == "previous_month"
                               else f"{SCORECARD_TABLE}_{scope}")
    replace_partitioned(scorecard(spark, root, as_of, scope), path, "month_year")
    return spark.read.schema(SCORECARD_DDL).parquet(path).select(*SCORECARD_COLUMNS)


def scorecard_history_scope(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The scorecard over every complete month from 1 January of the year before the last complete month."""
    return monthly_scorecard(spark, root, as_of, scope="history")


def kpi_forecast_model(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF, horizon: int = 12,
                       first: dt.date | str = dt.date(1900, 1, 1)) -> DataFrame:
    """Forecast rows for the ``horizon`` months after the last complete month before ``as_of``.

    Figures that the forecast table already has stay; the model fills the others. It is trained on the monthly KPI values of every complete month since ``first``
    (monthly figures only; year-to-date forms are not modelled).
    """
    as_of = as_date(as_of)
    shared_dir(spark)
    wide = kpi_frames(spark, root, [(as_date(first), as_of.replace(day=1))])
    # one row per month, read several times by the fit: materialise it once
    monthly = wide.select("year", "month", *KPI_COLUMNS).checkpoint(eager=True)
    learned = to_wide(forecast_months(fit_trend_season(to_long(monthly)), horizon))
    planned = (load(spark, root, "kpi_forecast").where(F.col("metric_type") == MODEL_LABEL).groupBy("year", "month")
               .agg(*[F.max(k).alias(f"planned_{k}") for k in KPI_COLUMNS]))
    return learned.join(planned, ["year", "month"], "left").select(
        "year", "month", "metric_type", *[F.coalesce(f"planned_{k}", k).alias(k) for k in KPI_COLUMNS])
