"""The weekly business review: nine figures per fiscal week, each against last week and last year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.functions.arith import ratio, relative_change
from readership.functions.dates import week_end
from readership.operators import kpis
from readership.operators.scorecard import align_metrics
from readership.sources.tables import load

METRICS = ["wau", "logged_in_users", "pv", "sessions", "pclicks", "total_ctr", "aff_revenue", "epc",
           "subscriber_accounts"]
WEEK, YEAR = 7, 364  # days; 52 whole weeks keep the weekday


def per_week(df: DataFrame, *figures: Column) -> DataFrame:
    return df.groupBy(week_end("date").alias("week_end")).agg(*figures)


def weekly_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row per fiscal week that has pageviews, with a column per metric.

    Every source is reduced to one row per week before the joins.
    """
    calendar = load(spark, root, "fiscal_calendar")
    traffic = per_week(load(spark, root, "pageviews"), F.count_distinct("user_id").alias("wau"),
                       F.count_distinct("pageview_id").alias("pv"),
                       F.count_distinct("user_id", "session_index").alias("sessions"))
    readers = kpis.weekly_logged_in(load(spark, root, "reader_activity"), calendar).select(
        "week_end", F.col("num_logged_in").alias("logged_in_users"))
    clicks = per_week(load(spark, root, "click_facts"), F.sum("num_pclicks").alias("pclicks"),
                      ratio(F.sum("num_pclicks"), F.sum("num_pv")).alias("total_ctr"))
    revenue = per_week(load(spark, root, "page_revenue"), F.sum("affiliate_earnings").alias("aff_revenue"),
                       ratio(F.sum("affiliate_earnings"), F.sum("product_clicks")).alias("epc"))
    accounts = kpis.product_accounts(load(spark, root, "subscriber_snapshots")).withColumnRenamed(
        "snapshot_date", "week_end")
    return align_metrics(kpis.fiscal_weeks(traffic, calendar), [readers, clicks, revenue, accounts], ("week_end",))


def weekly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Each metric of each fiscal week, with its value a week and 52 weeks earlier and the changes."""
    keys = ["week_end", "fiscal_year", "fiscal_week"]
    rows = (weekly_figures(spark, root).select(*keys, *[F.col(m).cast("double").alias(m) for m in METRICS])
            .unpivot(keys, METRICS, "metric", "value"))
    days = Window.partitionBy("metric").orderBy(F.unix_date("week_end"))

    def earlier(by: int) -> Column:
        return F.max("value").over(days.rangeBetween(-by, -by))

    return (rows.withColumn("last_week", earlier(WEEK)).withColumn("last_year", earlier(YEAR))
                .withColumn("week_change", relative_change("value", "last_week"))
                .withColumn("year_change", relative_change("value", "last_year")))
