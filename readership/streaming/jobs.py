"""Streaming jobs that keep reports current as files arrive.

Each job reads a folder of Parquet files as a stream (by default, all new files in one micro-batch),
keeps its progress in a checkpoint folder and stores its output under ``store``. Running
a job again with the same folders resumes after the last committed batch.

* Daily pageviews, daily product clicks and weekly active users are stateful streaming
  aggregations (deduplication state or sketches) written as change logs
  (:mod:`readership.streaming.changelog`).
* The weekly subscriber counts land each batch and recount the weeks that it affected
  (:mod:`readership.streaming.recount`).
* The referral report also depends on rows of other days. A stateful aggregation keeps a table of
  sessions, which tells the days that new rows change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.functions.dates import week_end
from readership.operators.attribution import (
    click_counts, event_rows, join_pageviews, landing_order, product_events, refine_channel, sum_clicks,
)
from readership.operators.audience import DEFAULT_RSD, active_users
from readership.operators.entitlements import PRODUCT, classify_entitlements
from readership.plans.weekly import SERIES, TOTAL_LABELS
from readership.sources.schemas import declared_schema
from readership.sources.sinks import read_table
from readership.streaming.changelog import ChangeLog, last_batch, run_update_log
from readership.streaming.recount import (
    BATCH, RecountSink, file_stream, land_batch, latest_rows, run_available, store_recount,
)


def _paths(store: str, name: str) -> tuple[str, str, str]:
    return f"{store}/{name}/landed", f"{store}/{name}/result", f"{store}/{name}/_checkpoint"


def read_result(spark: SparkSession, store: str, name: str, columns: list[str], ddl: str) -> DataFrame:
    """The result table of a land-and-recount job, or an empty frame before its first batch."""
    result = read_table(spark, _paths(store, name)[1], ddl + ", _batch bigint, _filled boolean")
    if result is None:
        return spark.createDataFrame([], ddl)
    return latest_rows(result, columns[0]).select(*columns)


def _in(col: str, values: list):
    return F.col(col).isin(values)


# -- daily pageviews per channel (exact, native streaming state) ----------------------------

MEASURE_DDL = "measure string, value bigint"


def _measures(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One column per measure from (keys, measure, value) rows; a missing measure is 0."""
    return df.groupBy(*keys).agg(*[
        F.coalesce(F.max(F.when(F.col("measure") == F.lit(n), F.col("value"))), F.lit(0)).cast("bigint").alias(n)
        for n in names])


def daily_pageviews_stream(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None,
                           state_partitions: int | None = None) -> DataFrame:
    """Distinct pageviews and rows per day and channel, kept current from a pageview file stream.

    One streaming query aggregates two branches of the same input: every row (row count)
    and the rows left after dropping repeated (day, channel, pageview) keys (distinct
    pageviews). Without a watermark no late row is dropped; the deduplication state holds
    the keys already seen.
    """
    changes, _, ckpt = _paths(store, "daily_pageviews")
    rows = file_stream(spark, source, declared_schema("pageviews"), files_per_batch).select(
        "date", "session_channel_2", "pageview_id")
    first_seen = rows.dropDuplicates(["date", "session_channel_2", "pageview_id"]).select(
        "date", "session_channel_2", F.lit("pageviews").alias("measure"))
    every = rows.select("date", "session_channel_2", F.lit("row_count").alias("measure"))
    totals = (first_seen.unionByName(every).groupBy("date", "session_channel_2", "measure")
                        .agg(F.count(F.lit(1)).alias("value")))
    log = ChangeLog(changes, f"date date, session_channel_2 string, {MEASURE_DDL}",
                    ["date", "session_channel_2", "measure"], ["value"])
    run_update_log(totals, log, ckpt, state_partitions)
    return _measures(log.latest(spark), ["date", "session_channel_2"], ["pageviews", "row_count"])


# -- daily outbound product clicks (exact, native streaming state) -------------------------


def product_clicks_stream(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None,
                          state_partitions: int | None = None) -> DataFrame:
    """Outbound product clicks and pageviews with clicks per day, from a tracker-event file stream."""
    changes, _, ckpt = _paths(store, "product_clicks")
    ev = product_events(file_stream(spark, source, declared_schema("page_events"), files_per_batch))
    counted = ev.select("date", "pageview_id", click_counts(ev).alias("n"))
    clicks = counted.select("date", F.lit("product_clicks").alias("measure"), F.col("n").alias("v"))
    clicked = (counted.where(F.col("n") > 0).dropDuplicates(["date", "pageview_id"])
                      .select("date", F.lit("pageviews_with_clicks").alias("measure"), F.lit(1).cast("bigint").alias("v")))
    totals = clicks.unionByName(clicked).groupBy("date", "measure").agg(F.sum("v").cast("bigint").alias("value"))
    log = ChangeLog(changes, f"date date, {MEASURE_DDL}", ["date", "measure"], ["value"])
    run_update_log(totals, log, ckpt, state_partitions)
    return _measures(log.latest(spark), ["date"], ["product_clicks", "pageviews_with_clicks"])


# -- weekly active users per channel (estimated, native streaming state) ------------------

def weekly_active_stream(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None,
                         rsd: float = DEFAULT_RSD, state_partitions: int | None = None) -> DataFrame:
    """Estimated distinct users per week and channel plus an 'All Channels' total.

    The counts are a streaming aggregation: each (week, channel) keeps a HyperLogLog++
    sketch in the state store, so a late row of any earlier week updates its sketch (no
    watermark, nothing is dropped) and each batch costs in proportion to its own rows.
    Each batch's updated estimates are appended as that batch's partition of a change log
    (rewritten whole if the batch is replayed); the current value of a key is its estimate
    from the latest batch.

    ``state_partitions`` sets the number of state-store partitions when the checkpoint is
    first created (Spark then keeps it for the life of the checkpoint); by default the
    session's ``spark.sql.shuffle.partitions`` is used.
    """
    changes, _, ckpt = _paths(store, "weekly_active")
    rows = file_stream(spark, source, declared_schema("pageviews"), files_per_batch).select(
        week_end("date").alias("week_end"), "session_channel_2", "user_id")
    both = rows.select("week_end", "user_id", F.explode(F.array(
        F.struct(F.col("session_channel_2").alias("channel"), F.lit(False).alias("is_total")),
        F.struct(F.lit(TOTAL_LABELS[1]).alias("channel"), F.lit(True).alias("is_total")))).alias("g"))
    counts = (both.groupBy("week_end", F.col("g.channel").alias("session_channel_2"), F.col("g.is_total").alias("is_total"))
                  .agg(F.approx_count_distinct("user_id", rsd).alias("users")))

    log = ChangeLog(changes, "week_end date, session_channel_2 string, is_total boolean, users bigint",
                    ["week_end", "session_channel_2", "is_total"], ["users"])
    run_update_log(counts.select("week_end", "session_channel_2", "is_total", "users"), log, ckpt, state_partitions)
    return log.latest(spark).select("week_end", "session_channel_2", "users")


# -- referral traffic by refined channel (exact) ----------------------------------------

REFERRAL_DDL = "date date, session_channel_4 string, num_pv bigint, num_pclicks bigint"
LANDED_DDL = ("date date, pageview_id string, agent_id string, url_raw string, session_index bigint, "
              "agent_day_session_pageview_index bigint, session_channel_3 string, num_pclicks bigint")
SESSION_KEY = "to_json(struct(agent_id, session_index))"


def session_table(store: str) -> ChangeLog:
    """For each day, the sessions and pageview ids with rows on it: landing URL and clicks as last updated."""
    return ChangeLog(f"{store}/referral_traffic/sessions", "date date, kind string, key string, first_session_url string, num_pclicks bigint",
                     ["date", "kind", "key"], ["first_session_url", "num_pclicks"])


def _session_updates(landed: DataFrame) -> DataFrame:
    """Running landing URL, days and clicks of sessions and pageview ids, one row per day.

    Rows without a day are clicks, which count on every day that has their pageview id.
    """
    pageview = F.struct(F.lit("pageview").alias("kind"), F.col("pageview_id").alias("key"))
    session = F.struct(F.lit("session").alias("kind"), F.expr(SESSION_KEY).alias("key"))
    keys = F.when(F.col("date").isNull(), F.array(pageview)).otherwise(F.array(pageview, session))
    keyed = landed.select("date", "num_pclicks", landing_order().alias("landing"), F.explode(keys).alias("k"))
    first = F.min(F.when(F.col("date").isNotNull(), F.col("landing")))
    known = keyed.groupBy("k.kind", "k.key").agg(
        first.alias("landing"), F.collect_set("date").alias("days"), F.sum("num_pclicks").alias("num_pclicks"))
    return known.select(F.explode("days").alias("date"), "kind", "key", F.col("landing.u").alias("first_session_url"), "num_pclicks")


def referral_traffic_stream(spark: SparkSession, source: str, pageviews: DataFrame, store: str,
                            files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """The refined-channel report kept current from a tracker-event file stream.

    ``pageviews`` is the static channel table. New events are joined to the pageviews of their days and
    landed. A stateful aggregation then updates the sessions and pageview ids that they touch, and no
    others: a late event may give a session another landing URL, or a pageview more clicks, and either
    changes every day that has rows of it. Only those days are counted anew, from their own rows.
    """
    land, result, ckpt = _paths(store, "referral_traffic")

    def land_events(batch: DataFrame, batch_id: int) -> None:
        events = event_rows(product_events(batch))
        days = [r[0] for r in events.select("date").distinct().collect()]
        rows = join_pageviews(events, pageviews.where(_in("date", days)))
        clicks = sum_clicks(events).select("pageview_id", "num_pclicks")
        land_batch(rows.unionByName(clicks, allowMissingColumns=True), land, batch_id, "date")

    run_available(file_stream(spark, source, declared_schema("page_events"), files_per_batch), land_events, ckpt)
    landed = read_table(spark, land, LANDED_DDL)
    if landed is None:
        return spark.createDataFrame([], REFERRAL_DDL)
    sessions = session_table(store)
    updates = _session_updates(file_stream(spark, land, landed.schema))
    run_update_log(updates, sessions, f"{ckpt}-sessions", state_partitions, sort="date", compact=False)

    days, last = sessions.changed(spark, "date", since=last_batch(read_table(spark, result, f"{BATCH} long")))
    if days:
        now = sessions.latest(spark, _in("date", days))
        landing = now.where("kind = 'session'").select("date", "key", "first_session_url")
        clicks = now.where("kind = 'pageview'").select("date", F.col("key").alias("pageview_id"), "num_pclicks")
        rows = landed.where(_in("date", days)).drop("num_pclicks").withColumn("key", F.expr(SESSION_KEY))
        counts = (rows.join(landing, ["date", "key"]).join(clicks, ["date", "pageview_id"])
                      .groupBy("date", refine_channel().alias("session_channel_4"))
                      .agg(F.count_distinct("pageview_id").alias("num_pv"), F.sum("num_pclicks").alias("num_pclicks")))
        store_recount(spark, counts, result, "date", days, last)
    return read_result(spark, store, "referral_traffic", ["date", "session_channel_4", "num_pv", "num_pclicks"],
                       REFERRAL_DDL)


# -- weekly subscriber counts merged as entitlement loads arrive (exact) ------------------

SUBSCRIBER_UPSERT_DDL = "week_end date, user_type string, session_channel_2 string, sub_count bigint"


def subscriber_weekly_upsert(spark: SparkSession, source: str, pageviews: DataFrame, store: str,
                             product: str = PRODUCT, files_per_batch: int | None = None) -> DataFrame:
    """Weekly distinct subscribers with totals, recounting only the weeks each load touches."""
    land, result, ckpt = _paths(store, "subscriber_weekly")

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        return classify_entitlements(batch, product).withColumn("week_end", week_end("dt"))

    def recount(landed: DataFrame, weeks: list) -> DataFrame:
        days = [week - dt.timedelta(days=back) for week in weeks for back in range(7)]
        ut = landed.select("user_type", "pageview_id", "dt").distinct()
        pv = pageviews.where(_in("date", days)).select("date", "pageview_id", "user_id", "session_channel_2")
        base = ut.withColumnRenamed("dt", "date").join(pv, ["pageview_id", "date"], "inner").select(
            week_end("date").alias("week_end"), "user_type", "session_channel_2", "user_id")
        return active_users(base.where(_in("week_end", weeks)), "week_end", SERIES, TOTAL_LABELS, "user_id")

    sink = RecountSink(land, result, "week_end", prepare, recount)
    run_available(file_stream(spark, source, declared_schema("entitlements"), files_per_batch), sink, ckpt)
    return read_result(spark, store, "subscriber_weekly", ["week_end", "user_type", "session_channel_2", "sub_count"],
                       SUBSCRIBER_UPSERT_DDL)
