"""Landing-page attribution reports over tracker events and the channel table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.functions.arith import ratio
from readership.functions.dates import as_date
from readership.operators.attribution import (
    channel_traffic, clicks_per_pageview, event_rows, join_pageviews, landed_with_clicks, product_events,
    product_window, referral_rows, refine_channel, session_landing, sum_clicks,
)
from readership.session import shared_dir
from readership.sources.tables import load

REFERRAL_LO = dt.date(2022, 11, 24)
REFERRAL_HI = dt.date(2022, 11, 28)
PARENT_REFERRAL = "Parent Site Referral"


def landed_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Every (product-site event, pageview) pair with its session's landing pageview and URL."""
    shared_dir(spark)
    ev = product_events(load(spark, root, "page_events"))
    return session_landing(join_pageviews(event_rows(ev), load(spark, root, "pageviews")).checkpoint())


def session_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Every product-site pageview with its session's landing pageview id and landing URL."""
    return landed_pageviews(spark, root).select(
        "date", "pageview_id", "agent_id", "session_channel_3", "session_index", "agent_day_session_pageview_index",
        "first_session_pv", "first_session_url")


def landing_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each landed pageview with the channel refined by its session's landing URL."""
    return landed_pageviews(spark, root).select(
        "date", "pageview_id", "agent_id", "session_index", "first_session_url", "session_channel_3",
        refine_channel().alias("session_channel_4"))


def product_clicks_per_pageview(spark: SparkSession, root: str) -> DataFrame:
    """Outbound product clicks per day and pageview, from the nested interaction lists."""
    return clicks_per_pageview(product_events(load(spark, root, "page_events")))


def landing_summary(rows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Sessions, pageviews and product clicks per landing URL of landed rows (NULL its own group).

    Both parts are grouped on (url is NULL, url with NULL as '') so they can be joined on
    plain keys; the click part first reduces rows to distinct (url, date, pageview), so a
    pageview's clicks count once per landing URL however often its rows repeat.
    """
    key = [F.col("first_session_url").isNull().alias("__null"),
           F.coalesce(F.col("first_session_url"), F.lit("")).alias("__url")]
    keyed = rows.select(*key, "first_session_url", "agent_id", "session_index", "date", "pageview_id")
    counts = (keyed.groupBy("__null", "__url")
                   .agg(F.first("first_session_url").alias("first_session_url"),
                        F.count_distinct("agent_id", "session_index").alias("sessions"),
                        F.count_distinct("pageview_id").alias("pageviews")))
    clicked = (keyed.select("__null", "__url", "date", "pageview_id").distinct()
                    .join(clicks, ["date", "pageview_id"], "inner")
                    .groupBy("__null", "__url").agg(F.sum("num_pclicks").alias("__clicks")))
    return (counts.join(clicked, ["__null", "__url"], "left")
                  .select("first_session_url", "sessions", "pageviews",
                          F.coalesce(F.col("__clicks"), F.lit(0)).cast("bigint").alias("product_clicks")))


def landing_url_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, pageviews and outbound product clicks brought by each landing URL, over all events."""
    return landing_summary(*landed_with_clicks(product_events(load(spark, root, "page_events")), load(spark, root, "pageviews")))


def landing_page_engagement(spark: SparkSession, root: str, lo: dt.date | str = REFERRAL_LO,
                            hi: dt.date | str = REFERRAL_HI) -> DataFrame:
    """Per landing URL in ``[lo, hi]``: sessions, pageviews, product clicks and per-session rates.

    Sessions and landing rows are taken among the window's joined rows, as in the
    referral report; clicks are those of the window's events.
    """
    rows, clicks = referral_rows(load(spark, root, "page_events"), load(spark, root, "pageviews"),
                                 as_date(lo), as_date(hi))
    out = landing_summary(rows, clicks)
    return out.select("*", ratio("pageviews", "sessions").alias("pages_per_session"),
                      ratio("product_clicks", "sessions").alias("clicks_per_session"))


def interaction_element_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and element name: interactions and distinct pageviews having one."""
    ev = product_events(load(spark, root, "page_events"))
    items = ev.select("date", "pageview_id", F.explode("interactions").alias("x"))
    named = items.select("date", "pageview_id", F.col("x.module.element.name").alias("element_name"))
    return (named.where(F.col("element_name").isNotNull())
                 .groupBy("date", "element_name")
                 .agg(F.count(F.lit(1)).alias("interactions"), F.count_distinct("pageview_id").alias("pageviews")))


def late_page_events(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: events matched to their pageview, found on another day, or unknown.

    The channel table is reduced to one row per pageview id with its set of days (a set
    bounded by the calendar), so each event joins at most one row and is never counted twice.
    """
    ev = product_events(load(spark, root, "page_events")).select("date", "pageview_id")
    days = (load(spark, root, "pageviews").groupBy("pageview_id")
            .agg(F.collect_set("date").alias("__days")))
    joined = ev.join(days, "pageview_id", "left")
    matched = F.coalesce(F.array_contains("__days", F.col("date")), F.lit(False))
    known = F.col("__days").isNotNull()
    return (joined.groupBy("date")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_if(matched).alias("matched"),
                       F.count_if(known & ~matched).alias("other_day"),
                       F.count_if(~known).alias("unknown_id")))


def referral_traffic(spark: SparkSession, root: str, lo: dt.date | str = REFERRAL_LO,
                     hi: dt.date | str = REFERRAL_HI) -> DataFrame:
    """Distinct pageviews and product clicks per day and refined channel in ``[lo, hi]``."""
    rows, clicks = referral_rows(load(spark, root, "page_events"), load(spark, root, "pageviews"),
                                 as_date(lo), as_date(hi))
    return channel_traffic(rows, clicks).orderBy(F.col("date"), F.col("session_channel_4").asc_nulls_first())


def parent_referral_traffic(spark: SparkSession, root: str, lo: dt.date | str = REFERRAL_LO,
                            hi: dt.date | str = REFERRAL_HI) -> DataFrame:
    """The referral report over sessions tracked as parent-site referrals only."""
    rows, clicks = referral_rows(load(spark, root, "page_events"), load(spark, root, "pageviews"),
                                 as_date(lo), as_date(hi),
                                 pageview_filter=F.col("session_channel_2") == F.lit(PARENT_REFERRAL))
    return channel_traffic(rows, clicks).orderBy(F.col("date"), F.col("session_channel_4").asc_nulls_first())


def referral_fanout_check(spark: SparkSession, root: str, lo: dt.date | str = REFERRAL_LO,
                          hi: dt.date | str = REFERRAL_HI) -> DataFrame:
    """Per day in ``[lo, hi]``: how far the referral report's joins repeat pageviews and clicks.

    The report attaches clicks by pageview id alone, so repeated rows and ids used on several
    days count clicks more than once; ``extra_clicks`` says how many. Rows are counted per
    (day, id) before the clicks are attached, so repeats never multiply in the join.
    """
    events, pageviews = product_window(load(spark, root, "page_events"), load(spark, root, "pageviews"),
                                       as_date(lo), as_date(hi))
    shared_dir(spark)
    events = event_rows(events).select("date", "pageview_id", "num_pclicks").checkpoint()
    rows = join_pageviews(events, pageviews).groupBy("date", "pageview_id").agg(F.count("*").alias("n"))
    clicks = sum_clicks(events).withColumnRenamed("date", "click_date")
    own = F.when(F.col("click_date") == F.col("date"), F.col("num_pclicks"))
    days = (rows.join(clicks, "pageview_id", "left").groupBy("date")
                .agg(F.sum("n").alias("row_count"), F.count_distinct("pageview_id").alias("pageviews"),
                     F.coalesce(F.sum(F.col("n") * F.col("num_pclicks")), F.lit(0)).alias("attached_clicks"),
                     F.coalesce(F.sum(own), F.lit(0)).alias("own_clicks")))
    return days.withColumn("extra_clicks", F.col("attached_clicks") - F.col("own_clicks"))


def refined_channel_sessions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and refined channel: sessions (agent, session pairs), pageviews and landing URLs.

    Shows how much traffic the newsletter and email campaign tags move out of the
    tracked channels each day.
    """
    rows = landed_pageviews(spark, root).withColumn("session_channel_4", refine_channel())
    return (rows.groupBy("date", "session_channel_4")
                .agg(F.count_distinct("agent_id", "session_index").alias("sessions"),
                     F.count_distinct("pageview_id").alias("pageviews"),
                     F.count_distinct("first_session_url").alias("landing_urls")))


def related_pages(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """For every page, the ``most`` pages that were opened in the same sessions most often.

    A page is the URL without query and fragment. ``share`` is the part of the page's sessions that
    also had the related page. Pages that occur together equally often are ranked by name.

    A session counts for each pair of its pages, so its pages are joined with themselves. Only distinct
    pages take part, which keeps long automated sessions from repeating pairs.
    """
    rows = join_pageviews(event_rows(product_events(load(spark, root, "page_events"))), load(spark, root, "pageviews"))
    page = F.regexp_extract("url_raw", r"^[^?#]*", 0).alias("page")
    shared_dir(spark)
    opened = (rows.where("agent_id is not null and url_raw is not null").select("agent_id", "session_index", page)
                  .distinct().checkpoint())
    sessions = opened.groupBy("page").agg(F.count("*").alias("sessions"))
    together = (opened.join(opened.withColumnRenamed("page", "related_page"), ["agent_id", "session_index"])
                      .where("page <> related_page").groupBy("page", "related_page").agg(F.count("*").alias("sessions_together")))
    order = Window.partitionBy("page").orderBy(F.desc("sessions_together"), "related_page")
    ranked = together.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
    return ranked.join(sessions, "page").select(
        "page", "rank", "related_page", "sessions_together", ratio("sessions_together", "sessions").alias("share"))


# Reference queries (DuckDB).

_EVENTS_SQL = """
SELECT CAST(timezone('UTC', _pt) AS DATE) AS date, pageview_id, agent_id, url.raw AS url_raw, interactions
FROM page_events WHERE source_app LIKE '%gearlab%'
"""

_LANDED_SQL = f"""
ev AS ({_EVENTS_SQL}),
j AS (
  SELECT e.date, e.pageview_id, e.agent_id, e.url_raw, p.session_channel_3, p.session_index,
         p.agent_day_session_pageview_index
  FROM ev e JOIN pageviews p ON p.date = e.date AND p.pageview_id = e.pageview_id),
l AS (
  SELECT *,
    first_value(pageview_id) OVER s AS first_session_pv, first_value(url_raw) OVER s AS first_session_url
  FROM j
  WINDOW s AS (PARTITION BY agent_id, session_index
               ORDER BY agent_day_session_pageview_index, date, pageview_id, url_raw NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
"""

SESSION_LANDING_SQL = f"""
WITH {_LANDED_SQL}
SELECT date, pageview_id, agent_id, session_channel_3, session_index, agent_day_session_pageview_index,
  first_session_pv, first_session_url FROM l
"""

LANDING_CHANNEL_ATTRIBUTION_SQL = f"""
WITH {_LANDED_SQL}
SELECT date, pageview_id, agent_id, session_index, first_session_url, session_channel_3,
  CASE WHEN first_session_url LIKE '%the-morning%' THEN 'The Morning'
       WHEN first_session_url LIKE '%edit_ufn_%' THEN 'UFN Emails' ELSE session_channel_3 END AS session_channel_4
FROM l
"""

_CLICKS_SQL = """
SELECT date, pageview_id, sum(n) AS num_pclicks FROM (
  SELECT e.date, e.pageview_id, CASE WHEN x.module.element.name LIKE '%outbound_product%' THEN 1 ELSE 0 END AS n
  FROM ev e, unnest(e.interactions) AS t(x))
GROUP BY 1, 2 HAVING sum(n) > 0
"""

PRODUCT_CLICKS_PER_PAGEVIEW_SQL = f"""
WITH ev AS ({_EVENTS_SQL})
SELECT date, pageview_id, CAST(num_pclicks AS BIGINT) AS num_pclicks FROM ({_CLICKS_SQL})
"""

LANDING_URL_CLICKS_SQL = f"""
WITH {_LANDED_SQL},
c AS ({_CLICKS_SQL}),
a AS (
  SELECT first_session_url, count(DISTINCT CASE WHEN agent_id IS NOT NULL THEN agent_id || '|' || session_index END)
    AS sessions, count(DISTINCT pageview_id) AS pageviews FROM l GROUP BY 1),
k AS (
  SELECT d.first_session_url, sum(c.num_pclicks) AS clicks
  FROM (SELECT DISTINCT first_session_url, date, pageview_id FROM l) d
  JOIN c ON c.date = d.date AND c.pageview_id = d.pageview_id GROUP BY 1)
SELECT a.first_session_url, a.sessions, a.pageviews, CAST(coalesce(k.clicks, 0) AS BIGINT) AS product_clicks
FROM a LEFT JOIN k ON k.first_session_url IS NOT DISTINCT FROM a.first_session_url
"""

INTERACTION_ELEMENT_COUNTS_SQL = f"""
WITH ev AS ({_EVENTS_SQL})
SELECT e.date, x.module.element.name AS element_name, count(*) AS interactions, count(DISTINCT e.pageview_id) AS pageviews
FROM ev e, unnest(e.interactions) AS t(x)
WHERE x.module.element.name IS NOT NULL
GROUP BY 1, 2
"""

LATE_PAGE_EVENTS_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
f AS (
  SELECT e.date,
    EXISTS (SELECT 1 FROM pageviews p WHERE p.pageview_id = e.pageview_id AND p.date = e.date) AS m,
    EXISTS (SELECT 1 FROM pageviews p WHERE p.pageview_id = e.pageview_id) AS k
  FROM ev e)
SELECT date, count(*) AS events, count(*) FILTER (WHERE m) AS matched,
  count(*) FILTER (WHERE k AND NOT m) AS other_day, count(*) FILTER (WHERE NOT k) AS unknown_id
FROM f GROUP BY 1
"""


def _referral_sql(extra_filter: str) -> str:
    return f"""
WITH ev AS (
  SELECT * FROM ({_EVENTS_SQL}) WHERE date BETWEEN DATE '2022-11-24' AND DATE '2022-11-28'),
j AS (
  SELECT e.date, e.pageview_id, e.agent_id, e.url_raw, p.session_channel_3, p.session_index,
         p.agent_day_session_pageview_index
  FROM ev e JOIN pageviews p ON p.date = e.date AND p.pageview_id = e.pageview_id
  WHERE p.date BETWEEN DATE '2022-11-24' AND DATE '2022-11-28' {extra_filter}),
l AS (
  SELECT *, first_value(url_raw) OVER (PARTITION BY agent_id, session_index
      ORDER BY agent_day_session_pageview_index, date, pageview_id, url_raw NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_session_url
  FROM j),
r AS (
  SELECT *, CASE WHEN first_session_url LIKE '%the-morning%' THEN 'The Morning'
       WHEN first_session_url LIKE '%edit_ufn_%' THEN 'UFN Emails' ELSE session_channel_3 END AS session_channel_4
  FROM l),
c AS ({_CLICKS_SQL})
SELECT r.date, r.session_channel_4, count(DISTINCT r.pageview_id) AS num_pv,
  CAST(sum(c.num_pclicks) AS BIGINT) AS num_pclicks
FROM r LEFT JOIN c ON c.pageview_id = r.pageview_id
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""


REFINED_CHANNEL_SESSIONS_DAILY_SQL = f"""
WITH {_LANDED_SQL}
SELECT date, CASE WHEN first_session_url LIKE '%the-morning%' THEN 'The Morning'
       WHEN first_session_url LIKE '%edit_ufn_%' THEN 'UFN Emails' ELSE session_channel_3 END AS session_channel_4,
  count(DISTINCT CASE WHEN agent_id IS NOT NULL THEN (agent_id, session_index) END) AS sessions,
  count(DISTINCT pageview_id) AS pageviews, count(DISTINCT first_session_url) AS landing_urls
FROM l GROUP BY 1, 2
"""

LANDING_PAGE_ENGAGEMENT_SQL = f"""
WITH ev AS (
  SELECT * FROM ({_EVENTS_SQL}) WHERE date BETWEEN DATE '2022-11-24' AND DATE '2022-11-28'),
j AS (
  SELECT e.date, e.pageview_id, e.agent_id, e.url_raw, p.session_index, p.agent_day_session_pageview_index
  FROM ev e JOIN pageviews p ON p.date = e.date AND p.pageview_id = e.pageview_id
  WHERE p.date BETWEEN DATE '2022-11-24' AND DATE '2022-11-28'),
l AS (
  SELECT *, first_value(url_raw) OVER (PARTITION BY agent_id, session_index
      ORDER BY agent_day_session_pageview_index, date, pageview_id, url_raw NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_session_url
  FROM j),
c AS ({_CLICKS_SQL}),
a AS (
  SELECT first_session_url, count(DISTINCT CASE WHEN agent_id IS NOT NULL THEN (agent_id, session_index) END)
    AS sessions, count(DISTINCT pageview_id) AS pageviews FROM l GROUP BY 1),
k AS (
  SELECT d.first_session_url, sum(c.num_pclicks) AS clicks
  FROM (SELECT DISTINCT first_session_url, date, pageview_id FROM l) d
  JOIN c ON c.date = d.date AND c.pageview_id = d.pageview_id GROUP BY 1)
SELECT a.first_session_url, a.sessions, a.pageviews, CAST(coalesce(k.clicks, 0) AS BIGINT) AS product_clicks,
  CAST(a.pageviews AS DOUBLE) / nullif(a.sessions, 0) AS pages_per_session,
  CAST(coalesce(k.clicks, 0) AS DOUBLE) / nullif(a.sessions, 0) AS clicks_per_session
FROM a LEFT JOIN k ON k.first_session_url IS NOT DISTINCT FROM a.first_session_url
"""

REFERRAL_TRAFFIC_SQL = _referral_sql("")
PARENT_REFERRAL_TRAFFIC_SQL = _referral_sql("AND p.session_channel_2 = 'Parent Site Referral'")

RELATED_PAGES_SQL = f"""
WITH {_LANDED_SQL},
o AS (
  SELECT DISTINCT agent_id, session_index, regexp_replace(url_raw, '[?#].*$', '', 's') AS page
  FROM l WHERE agent_id IS NOT NULL AND url_raw IS NOT NULL),
s AS (SELECT page, count(*) AS sessions FROM o GROUP BY 1),
t AS (
  SELECT a.page, b.page AS related_page, count(*) AS sessions_together
  FROM o a JOIN o b ON a.agent_id = b.agent_id AND a.session_index = b.session_index AND a.page <> b.page GROUP BY 1, 2)
SELECT t.page, row_number() OVER (PARTITION BY t.page ORDER BY sessions_together DESC, related_page) AS rank,
  related_page, sessions_together, CAST(sessions_together AS DOUBLE) / sessions AS share
FROM t JOIN s ON s.page = t.page
QUALIFY rank <= 10
"""
