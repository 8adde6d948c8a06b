"""The streaming reports over stored tables.

Each function reads a table under ``root`` as a file stream, processes every file that has
arrived since the last run, and returns the current report. Progress and results are kept
under ``store``: a later run with the same ``store`` handles only new files. Without one, the
run starts afresh in a new folder of the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from readership.plans.referral import REFERRAL_TRAFFIC_SQL
from readership.session import shared_dir
from readership.sources.tables import load
from readership.streaming import jobs


def _files(root: str, name: str) -> str:
    """The files of a table, as a pattern: a stream reads a single file only by pattern."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def _fresh_store(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/stream-{uuid.uuid4().hex}"


def daily_pageviews_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct pageviews and rows per day and channel, kept current from pageview files."""
    return jobs.daily_pageviews_stream(spark, _files(root, "pageviews"), store or _fresh_store(spark),
                                       state_partitions=spark.sparkContext.defaultParallelism)


def product_clicks_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Outbound product clicks per day, kept current from tracker-event files."""
    return jobs.product_clicks_stream(spark, _files(root, "page_events"), store or _fresh_store(spark),
                                      state_partitions=spark.sparkContext.defaultParallelism)


def weekly_active_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Estimated weekly active users per channel, kept current from pageview files."""
    return jobs.weekly_active_stream(spark, _files(root, "pageviews"), store or _fresh_store(spark),
                                     state_partitions=spark.sparkContext.defaultParallelism)


def referral_traffic_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Referral traffic by refined channel, kept current from tracker-event files."""
    return jobs.referral_traffic_stream(spark, _files(root, "page_events"), load(spark, root, "pageviews"),
                                        store or _fresh_store(spark), state_partitions=spark.sparkContext.defaultParallelism)


def subscriber_weekly_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Weekly distinct subscribers, kept current from entitlement loads."""
    return jobs.subscriber_weekly_upsert(spark, _files(root, "entitlements"), load(spark, root, "pageviews"),
                                         store or _fresh_store(spark))


# Reference queries (DuckDB) for the final state of each stream.

DAILY_PAGEVIEWS_STREAM_SQL = """
SELECT date, session_channel_2, count(DISTINCT pageview_id) AS pageviews, count(*) AS row_count
FROM pageviews GROUP BY 1, 2
"""

_CLICKS = ("len(list_filter(coalesce(interactions, []), "
           "lambda x: coalesce(x.module.element.name LIKE '%outbound_product%', false)))")

PRODUCT_CLICKS_STREAM_SQL = f"""
SELECT CAST(timezone('UTC', _pt) AS DATE) AS date, CAST(sum({_CLICKS}) AS BIGINT) AS product_clicks,
  count(DISTINCT CASE WHEN {_CLICKS} > 0 THEN pageview_id END) AS pageviews_with_clicks
FROM page_events WHERE source_app LIKE '%gearlab%' GROUP BY 1
"""


def _referral_over_event_days() -> str:
    bounds = ("(SELECT {f}(CAST(timezone('UTC', _pt) AS DATE)) FROM page_events WHERE source_app LIKE '%gearlab%')")
    return (REFERRAL_TRAFFIC_SQL.replace("DATE '2022-11-24'", bounds.format(f="min"))
                                .replace("DATE '2022-11-28'", bounds.format(f="max")))


REFERRAL_TRAFFIC_STREAM_SQL = _referral_over_event_days()
