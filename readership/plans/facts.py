"""One clean row per pageview with everything the reports ask of it, stored by day.

The channel table, user types, entitlements and clicks all bear on a (day, pageview id). They are
stacked and reduced in one aggregation, so each source is moved once and repeated rows vanish. Only
the landing URL is joined, as it also depends on the session.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.operators.attribution import landed_with_clicks, product_events, refine_channel
from readership.operators.entitlements import PRODUCT, classify_entitlements
from readership.plans.referral import _LANDED_SQL, _CLICKS_SQL
from readership.plans.subscribers import CLASSIFY_ENTITLEMENTS_SQL
from readership.session import store_path
from readership.sources.tables import load
from readership.sources.versioned import VersionedTable

FACT_TABLE = "pageview_facts"
FACT_DDL = (
    "date date, pageview_id string, user_id string, session_index bigint, agent_day_session_pageview_index bigint, "
    "session_channel_1 string, session_channel_2 string, session_channel_3 string, session_channel_4 string, "
    "first_session_url string, user_type_2 string, subscriber_type string, num_pclicks bigint"
)
_TEXTS = ["user_id", "session_channel_1", "session_channel_2", "session_channel_3"]


def pageview_facts(spark: SparkSession, root: str, product: str = PRODUCT) -> DataFrame:
    """One row per day and pageview id; of differing rows the first in session order counts, NULL last."""
    pageviews = load(spark, root, "pageviews")
    landed, clicks = landed_with_clicks(product_events(load(spark, root, "page_events")), pageviews)
    ranked = [F.struct(F.col(c).isNull().alias("unknown"), F.col(c).alias("value")).alias(c) for c in _TEXTS]
    views = pageviews.select("date", "pageview_id", F.struct("session_index", "agent_day_session_pageview_index", *ranked).alias("view"))
    types = load(spark, root, "pageview_user_types").select("date", "pageview_id", "user_type_2")
    subscribers = classify_entitlements(load(spark, root, "entitlements"), product).select(
        F.col("dt").alias("date"), "pageview_id", F.col("user_type").alias("subscriber_type"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [views, types, subscribers, clicks])
    known = stacked.groupBy("date", "pageview_id").agg(*[F.min(c).alias(c) for c in ("view", "user_type_2", "subscriber_type", "num_pclicks")])
    texts = [F.col(f"view.{c}.value").alias(c) for c in _TEXTS]
    rows = known.where("view is not null").select(
        "date", "pageview_id", "view.session_index", "view.agent_day_session_pageview_index", *texts, "user_type_2", "subscriber_type",
        F.coalesce("num_pclicks", F.lit(0)).alias("num_pclicks"))
    urls = landed.groupBy("date", "pageview_id", "session_index").agg(F.min("first_session_url").alias("first_session_url"))
    return rows.join(urls, ["date", "pageview_id", "session_index"], "left").withColumn("session_channel_4", refine_channel())


def pageview_fact_table(spark: SparkSession, root: str, product: str = PRODUCT, store: str | None = None) -> DataFrame:
    """Store the pageview facts partitioned by day and return them; days change hands in one step."""
    table = VersionedTable(store or store_path(spark, root, FACT_TABLE), FACT_DDL, "date")
    return table.read(spark, table.refresh(pageview_facts(spark, root, product).hint("rebalance", "date")))


# Reference query (DuckDB).

PAGEVIEW_FACT_TABLE_SQL = f"""
WITH {_LANDED_SQL},
c AS ({_CLICKS_SQL}),
f AS (
  SELECT * FROM pageviews QUALIFY row_number() OVER (
    PARTITION BY date, pageview_id ORDER BY session_index, agent_day_session_pageview_index, user_id NULLS LAST,
      session_channel_1 NULLS LAST, session_channel_2 NULLS LAST, session_channel_3 NULLS LAST) = 1),
u AS (
  SELECT f.*,
    (SELECT min(first_session_url) FROM l WHERE l.date = f.date AND l.pageview_id = f.pageview_id AND l.session_index = f.session_index)
      AS first_session_url,
    (SELECT min(user_type_2) FROM pageview_user_types t WHERE t.date = f.date AND t.pageview_id = f.pageview_id) AS user_type_2,
    (SELECT min(user_type) FROM ({CLASSIFY_ENTITLEMENTS_SQL}) e WHERE e.dt = f.date AND e.pageview_id = f.pageview_id) AS subscriber_type,
    (SELECT min(num_pclicks) FROM c WHERE c.date = f.date AND c.pageview_id = f.pageview_id) AS num_pclicks
  FROM f)
SELECT date, pageview_id, user_id, session_index, agent_day_session_pageview_index, session_channel_1, session_channel_2, session_channel_3,
  CASE WHEN first_session_url LIKE '%the-morning%' THEN 'The Morning'
       WHEN first_session_url LIKE '%edit_ufn_%' THEN 'UFN Emails' ELSE session_channel_3 END AS session_channel_4,
  first_session_url, user_type_2, subscriber_type, CAST(coalesce(num_pclicks, 0) AS BIGINT) AS num_pclicks
FROM u
"""
