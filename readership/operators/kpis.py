"""Monthly KPIs with year-to-date forms.

Each KPI first aggregates its fact table to one row per month (or fiscal week), which
is where the only large shuffle happens; year-to-date values are then windows over that
small monthly result. Year to date always combines monthly totals: sums are summed,
ratios are ratios of running sums, and distinct counts are never recounted over the year.
The ``ytd`` window uses the default RANGE frame, so it covers every month up to and
including the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readership.functions.arith import ratio
from readership.functions.dates import week_end, year_month

SEARCH_CHANNEL = "Search"
REVIEW_CONTENT = "Review"
ANON = "anon"
NET_ADD_ENTITLEMENT = "Gearlab"
NET_ADD_TYPES = ("Gearlab_Only", "Digital_Multi-product")


def ytd(year: str = "year", month: str = "month"):
    return Window.partitionBy(year).orderBy(month)


def _running(col: str, year: str = "year", month: str = "month"):
    return F.sum(col).over(ytd(year, month))


def monthly_sums(df: DataFrame, date: str, sums: dict[str, str], keys: list[str] | None = None) -> DataFrame:
    """Sum columns per calendar (year, month) [and keys]; NULLs ignored, NULL if all NULL."""
    keys = keys or []
    return (df.select(*year_month(date), *keys, *sums.values())
              .groupBy("year", "month", *keys)
              .agg(*[F.sum(src).alias(name) for name, src in sums.items()]))


def click_through(click_facts: DataFrame, channel: str | None = None, content: str | None = None) -> DataFrame:
    """Monthly product clicks and pageviews, optionally for one entry channel and content type."""
    df = click_facts
    if channel is not None:
        df = df.where(F.col("session_channel_1") == F.lit(channel))
    if content is not None:
        df = df.where(F.col("content_type_1") == F.lit(content))
    return monthly_sums(df, "date", {"pclicks": "num_pclicks", "pv": "num_pv"})


def search_review_ctr(click_facts: DataFrame) -> DataFrame:
    """KPI 1: clicks per pageview of Search traffic on Review content, monthly and YTD."""
    m = click_through(click_facts, SEARCH_CHANNEL, REVIEW_CONTENT)
    return m.select(
        "year", "month", F.col("pclicks").alias("num_pclicks"), F.col("pv").alias("num_pv"),
        ratio("pclicks", "pv").alias("search_review_ctr"),
        ratio(_running("pclicks"), _running("pv")).alias("ytd_search_review_ctr"),
    )


def total_ctr(click_facts: DataFrame) -> DataFrame:
    """KPIs 12-13: product clicks and clicks per pageview over all traffic, monthly and YTD."""
    m = click_through(click_facts)
    return m.select(
        "year", "month", "pclicks", "pv", ratio("pclicks", "pv").alias("total_ctr"),
        _running("pclicks").alias("ytd_pclicks"), _running("pv").alias("ytd_pv"),
        ratio(_running("pclicks"), _running("pv")).alias("ytd_total_ctr"),
    )


def fiscal_weeks(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach the fiscal calendar to per-week counts keyed by ``week_end``.

    Counts are computed before the join, so both sides hold one row per week.
    """
    cal = calendar.select("fiscal_year", "fiscal_month", "fiscal_week",
                          F.col("fiscal_week_end_date").alias("week_end"))
    return counts.join(cal, "week_end", "inner")


def weekly_wau(pageviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact distinct users per Monday-to-Sunday week that the fiscal calendar lists."""
    counts = (pageviews.select(week_end("date").alias("week_end"), "user_id")
                       .groupBy("week_end").agg(F.count_distinct("user_id").alias("num_wau")))
    return fiscal_weeks(counts, calendar).select("fiscal_year", "fiscal_month", "fiscal_week", "week_end",
                                                 "num_wau")


def weekly_logged_in(reader_activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct logged-in (typed, not anonymous) and anonymous readers per fiscal week."""
    t = F.col("reader_type")
    logged = F.when(t.isNotNull() & (t != F.lit(ANON)), F.col("user_id"))
    anon = F.when(t == F.lit(ANON), F.col("user_id"))
    counts = (reader_activity.select(week_end("date").alias("week_end"), logged.alias("logged"), anon.alias("anon"))
                             .groupBy("week_end")
                             .agg(F.count_distinct("logged").alias("num_logged_in"),
                                  F.count_distinct("anon").alias("num_anon")))
    return fiscal_weeks(counts, calendar).select("fiscal_year", "fiscal_month", "fiscal_week", "week_end",
                                                 "num_logged_in", "num_anon")


def fiscal_month_means(weekly: DataFrame, value: str, monthly: str, to_date: str) -> DataFrame:
    """Mean of a weekly value per fiscal month, and over the fiscal year's weeks so far."""
    m = (weekly.groupBy("fiscal_year", "fiscal_month")
               .agg(F.sum(value).alias("__s"), F.count(value).alias("__n")))
    w = ytd("fiscal_year", "fiscal_month")
    return m.select(
        F.col("fiscal_year").alias("year"), F.col("fiscal_month").alias("month"),
        ratio("__s", "__n").alias(monthly),
        ratio(F.sum("__s").over(w), F.sum("__n").over(w)).alias(to_date),
    )


def affiliate_revenue(page_revenue: DataFrame) -> DataFrame:
    """KPIs 4-5: affiliate revenue and earnings per product click, monthly and YTD."""
    m = monthly_sums(page_revenue, "date", {"aff_revenue": "affiliate_earnings", "pclicks": "product_clicks"})
    return m.select(
        "year", "month", F.col("aff_revenue").cast("decimal(28,2)").alias("aff_revenue"), "pclicks",
        ratio("aff_revenue", "pclicks").alias("epc"),
        _running("aff_revenue").cast("decimal(28,2)").alias("ytd_aff_revenue"),
        _running("pclicks").alias("ytd_pclicks"),
        ratio(_running("aff_revenue"), _running("pclicks")).alias("ytd_epc"),
    )


def daily_accounts(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """Subscriber accounts per snapshot day and keys, summed over the other columns."""
    return (snapshots.groupBy("snapshot_date", *keys)
                     .agg(F.sum("subscriber_accounts").cast("bigint").alias("subscriber_accounts")))


def product_accounts(snapshots: DataFrame, entitlement: str = NET_ADD_ENTITLEMENT,
                     types: tuple[str, ...] = NET_ADD_TYPES) -> DataFrame:
    """Accounts with the product per snapshot day, over the given subscriber types."""
    return daily_accounts(
        snapshots.where((F.col("financial_entitlement") == F.lit(entitlement))
                        & F.col("subscriber_type").isin(*types)), [])


def net_adds(snapshots: DataFrame, entitlement: str = NET_ADD_ENTITLEMENT,
             types: tuple[str, ...] = NET_ADD_TYPES) -> DataFrame:
    """KPI 6: last day's minus first day's accounts per month; YTD sum.

    The accounts are a stock, so a month takes the daily totals of its earliest and
    latest snapshot days (``min_by``/``max_by``) rather than summing over days.
    """
    daily = product_accounts(snapshots, entitlement, types)
    m = (daily.select(*year_month("snapshot_date"), "snapshot_date", "subscriber_accounts")
              .groupBy("year", "month")
              .agg(F.min_by("subscriber_accounts", "snapshot_date").alias("first_of_month"),
                   F.max_by("subscriber_accounts", "snapshot_date").alias("last_of_month")))
    m = m.withColumn("net_adds", F.col("last_of_month") - F.col("first_of_month"))
    return m.withColumn("ytd_net_adds", _running("net_adds").cast("bigint"))


def engagement_counts(pageviews: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Readers, pageviews and (user, session) pairs per calendar month [and keys]."""
    keys = keys or []
    return (pageviews.select(*year_month("date"), *keys, "user_id", "pageview_id", "session_index")
                     .groupBy("year", "month", *keys)
                     .agg(F.count_distinct("user_id").alias("readers"),
                          F.count_distinct("pageview_id").alias("pv"),
                          F.count_distinct("user_id", "session_index").alias("sessions")))


def reader_engagement(pageviews: DataFrame) -> DataFrame:
    """KPIs 7-11 monthly, with year-to-date forms built from the monthly counts."""
    m = engagement_counts(pageviews)
    w = ytd()
    return m.select(
        "year", "month", "readers", "pv", "sessions",
        ratio("sessions", "readers").alias("sessions_per_reader"),
        ratio("pv", "sessions").alias("pages_per_session"),
        F.avg("readers").over(w).alias("ytd_readers"),
        F.sum("pv").over(w).alias("ytd_pv"),
        F.sum("sessions").over(w).alias("ytd_sessions"),
        ratio(F.sum("sessions").over(w), F.sum("readers").over(w)).alias("ytd_sessions_per_reader"),
        ratio(F.sum("pv").over(w), F.sum("sessions").over(w)).alias("ytd_pages_per_session"),
    )
