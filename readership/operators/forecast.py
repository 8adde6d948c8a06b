"""Monthly KPI forecasts learned from past actuals.

Each KPI series is modelled as a linear trend over the month index plus a level per
calendar month (a month-of-year effect). The slope is the within-month least-squares
estimate (values and month indexes demeaned within each calendar month), so a seasonal
pattern cannot leak into the trend; each month's level is then its mean minus the
trend at its mean month index. With less than a year of data the slope falls back to
a plain regression. All of it is grouped aggregates over the (KPI, month) rows, so the
training data is reduced by partial aggregation and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.sources.schemas import KPI_COLUMNS

MODEL_LABEL = "forecast"


def month_index(year: str = "year", month: str = "month"):
    return F.col(year) * F.lit(12) + F.col(month) - F.lit(1)


def to_long(wide: DataFrame, kpis: tuple[str, ...] = KPI_COLUMNS) -> DataFrame:
    """(year, month, kpi, value) rows from one-column-per-KPI monthly rows."""
    cast = wide.select("year", "month", *[F.col(k).cast("double").alias(k) for k in kpis])
    return cast.unpivot(["year", "month"], list(kpis), "kpi", "value").where(F.col("value").isNotNull())


def fit_trend_season(long: DataFrame) -> DataFrame:
    """Per KPI: slope, overall level, last month index and a level per calendar month."""
    t = long.withColumn("t", month_index().cast("double"))
    by_month = t.groupBy("kpi", "month").agg(F.avg("t").alias("tm"), F.avg("value").alias("ym"))
    d = (t.join(by_month, ["kpi", "month"])
          .withColumn("dt", F.col("t") - F.col("tm")).withColumn("dy", F.col("value") - F.col("ym")))
    within = F.try_divide(F.sum(F.col("dt") * F.col("dy")), F.sum(F.col("dt") * F.col("dt")))
    fit = d.groupBy("kpi").agg(
        F.coalesce(within, F.regr_slope("value", "t"), F.lit(0.0)).alias("slope"),
        F.avg("t").alias("t_mean"), F.avg("value").alias("mean"), F.max("t").alias("last_t"))
    levels = (by_month.join(fit.select("kpi", "slope"), "kpi")
                      .groupBy("kpi")
                      .agg(F.map_from_entries(F.collect_list(F.struct(
                          "month", F.col("ym") - F.col("slope") * F.col("tm")))).alias("levels")))
    return fit.withColumn("level", F.col("mean") - F.col("slope") * F.col("t_mean")).join(levels, "kpi", "left")


def forecast_months(params: DataFrame, horizon: int = 12) -> DataFrame:
    """(year, month, kpi, value) for the ``horizon`` months after each KPI's last actual month."""
    steps = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = F.col("last_t") + F.col("step")
    month = (t % F.lit(12) + F.lit(1)).cast("bigint")
    level = F.coalesce(F.element_at(F.col("levels"), month), F.col("level"))
    return steps.select(F.floor(t / F.lit(12)).cast("bigint").alias("year"), month.alias("month"), "kpi",
                        (level + F.col("slope") * t).alias("value"))


def to_wide(long: DataFrame, label: str = MODEL_LABEL, kpis: tuple[str, ...] = KPI_COLUMNS) -> DataFrame:
    """One row per (year, month) with a column per KPI, in the forecast table's layout."""
    wide = long.groupBy("year", "month").pivot("kpi", list(kpis)).agg(F.first("value"))
    return wide.select("year", "month", F.lit(label).alias("metric_type"),
                       *[F.col(k).cast("double").alias(k) for k in kpis])
