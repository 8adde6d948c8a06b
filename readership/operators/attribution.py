"""Landing-page attribution of tracker events.

Tracker events (one per pageview, with the page URL and a nested list of interactions)
are joined to the channel table on pageview id and day. A session's landing row is its
first pageview; the landing URL then refines the tracked channel, and outbound product
clicks are counted from the interaction lists.

The landing row is found with an aggregate (``min`` of an ordering struct per session),
which combines partially on the map side, and is joined back to the rows. A heavy
session therefore never has to be sorted and buffered in one task; adaptive execution
splits skewed join partitions. Callers checkpoint the joined rows first: the aggregate and
the join back both read them, and the two largest tables are joined only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.functions.dates import utc_date, utc_day_range
from readership.functions.text import count_matching, like_rules
from readership.session import shared_dir

PRODUCT_APPS = "%gearlab%"  # source_app pattern of the product site (case-sensitive)
PRODUCT_CLICK = "%outbound_product%"  # element-name pattern of an outbound product click
ELEMENT_NAME = "module.element.name"

# landing-URL pattern -> refined channel, first match wins
URL_CHANNEL_RULES = [
    ("%the-morning%", "The Morning"),
    ("%edit_ufn_%", "UFN Emails"),
]

SESSION = ["agent_id", "session_index"]


def product_events(events: DataFrame, apps: str = PRODUCT_APPS) -> DataFrame:
    """Events of the product site's apps, with their UTC day as ``date``."""
    return events.where(F.col("source_app").like(apps)).withColumn("date", utc_date("_pt"))


def in_days(column: str, lo: dt.date | None, hi: dt.date | None) -> Column:
    if lo is None and hi is None:
        return F.lit(True)
    return F.col(column).between(F.lit(lo), F.lit(hi))


def event_rows(events: DataFrame, pattern: str = PRODUCT_CLICK) -> DataFrame:
    """What the landing reports need of each event: ids, URL and its number of product clicks."""
    return events.select("date", "pageview_id", "agent_id", F.col("url.raw").alias("url_raw"),
                         click_counts(events, pattern).alias("num_pclicks"))


def join_pageviews(events: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Each (event row, pageview) pair with equal pageview id and day; repeats multiply."""
    pv = pageviews.select("date", "pageview_id", "session_index", "agent_day_session_pageview_index",
                          "session_channel_3")
    return events.drop("num_pclicks").join(pv, ["date", "pageview_id"], "inner")


def landing_order() -> Column:
    """Orders the rows of a session; ``p`` and ``u`` of the least one are its landing pageview and URL.

    The landing row has the least in-session position, then the earliest day, then the
    least pageview id, then the least URL with NULL last.
    """
    return F.struct(
        F.col("agent_day_session_pageview_index").alias("i"), F.col("date").alias("d"),
        F.col("pageview_id").alias("p"), F.col("url_raw").isNull().alias("n"), F.col("url_raw").alias("u"),
    )


def session_landing(rows: DataFrame, session: list[str] = SESSION) -> DataFrame:
    """Add ``first_session_pv`` and ``first_session_url`` of each row's session. A NULL agent is one session key."""
    keyed = [F.col(k).isNull().alias(f"__null_{k}") for k in session]
    keyed += [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"__key_{k}") for k in session]
    key_cols = [f"__null_{k}" for k in session] + [f"__key_{k}" for k in session]
    with_key = rows.select("*", *keyed)
    first = (with_key.groupBy(*key_cols)
                     .agg(F.min(landing_order()).alias("__first"))
                     .select(*key_cols, F.col("__first.p").alias("first_session_pv"),
                             F.col("__first.u").alias("first_session_url")))
    return with_key.join(first, key_cols, "inner").drop(*key_cols)


def refine_channel(url: str = "first_session_url", fallback: str = "session_channel_3",
                   rules: list[tuple[str, str]] = URL_CHANNEL_RULES) -> Column:
    """The first landing-URL rule that matches, else the tracked channel (NULL URL matches none)."""
    return like_rules(url, rules, F.col(fallback))


def click_counts(events: DataFrame, pattern: str = PRODUCT_CLICK) -> Column:
    return count_matching("interactions", ELEMENT_NAME, pattern)


def sum_clicks(rows: DataFrame) -> DataFrame:
    """Clicks per (date, pageview_id) of event rows; only positive counts appear."""
    return (rows.groupBy("date", "pageview_id")
                .agg(F.sum("num_pclicks").cast("bigint").alias("num_pclicks"))
                .where(F.col("num_pclicks") > 0))


def clicks_per_pageview(events: DataFrame, pattern: str = PRODUCT_CLICK) -> DataFrame:
    """Outbound product clicks per (date, pageview_id) of events; only positive counts appear."""
    return sum_clicks(events.select("date", "pageview_id", click_counts(events, pattern).alias("num_pclicks")))


def channel_traffic(rows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per (date, session_channel_4): distinct pageviews and the clicks of their ids.

    Each row takes every click row of its pageview id, whatever the click day.
    """
    per_id = clicks.select("pageview_id", "num_pclicks")
    return (rows.select("date", "session_channel_4", "pageview_id")
                .join(per_id, "pageview_id", "left")
                .groupBy("date", "session_channel_4")
                .agg(F.count_distinct("pageview_id").alias("num_pv"),
                     F.sum("num_pclicks").cast("bigint").alias("num_pclicks")))


def product_window(events: DataFrame, pageviews: DataFrame, lo: dt.date | None,
                   hi: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """The product site's events and the pageviews of the days in ``[lo, hi]``."""
    return product_events(events.where(utc_day_range("_pt", lo, hi))), pageviews.where(in_days("date", lo, hi))


def referral_rows(events: DataFrame, pageviews: DataFrame, lo: dt.date | None, hi: dt.date | None,
                  pageview_filter: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Attributed rows and click rows of the product site's events in ``[lo, hi]``."""
    ev, pv = product_window(events, pageviews, lo, hi)
    if pageview_filter is not None:
        pv = pv.where(pageview_filter)
    landed, clicks = landed_with_clicks(ev, pv)
    return landed.withColumn("session_channel_4", refine_channel()), clicks


def landed_with_clicks(events: DataFrame, pageviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Joined rows with their session's landing row, and clicks per (date, pageview_id).

    The nested events are read once: their few columns in use are kept for both results.
    """
    shared_dir(events.sparkSession)
    rows = event_rows(events).checkpoint()
    return session_landing(join_pageviews(rows, pageviews).checkpoint()), sum_clicks(rows)
