"""Reader counts from stored daily summaries.

A summary holds a HyperLogLog sketch of the readers of one day, per segment where a report needs it.
Sketches of several days merge into one of the whole period, in which a reader counts once. So a
report over weeks reads a few kilobytes a day and segment instead of the pageviews, and only days
that are new or named in ``reload`` are read from the sources. With ``2^SKETCH_BITS`` registers the
standard error is 0.8%.

Without a ``store`` the summaries of a run go to a new folder and are not used again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.functions.arith import ratio
from readership.functions.dates import as_date, is_monday, week_end, weekly_window
from readership.operators.audience import active_users
from readership.plans.weekly import AS_OF, HISTORY_COLUMNS, SERIES, TOTAL_LABELS, weekly_history
from readership.session import shared_dir
from readership.sources.tables import load
from readership.sources.versioned import VersionedTable

SKETCH_BITS = 14
DAILY_DDL = "date date, readers binary"
SEGMENT_DDL = "date date, week_end date, user_type string, session_channel_2 string, readers binary"


def _merged(sketches: str | Column = "readers") -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0))


def _table(spark: SparkSession, store: str | None, ddl: str) -> VersionedTable:
    return VersionedTable(store or f"{shared_dir(spark)}/summaries-{uuid4().hex}", ddl, "date")


def _missing(table: VersionedTable, spark: SparkSession, days: Iterable[dt.date], reload: Iterable[dt.date | str]) -> list[dt.date]:
    return sorted((set(days) - table.keys(spark)) | {as_date(day) for day in reload})


def rolling_active_users(spark: SparkSession, root: str, store: str | None = None, reload: Iterable[dt.date | str] = ()) -> DataFrame:
    """Estimated readers of each day, of the 7 and of the 28 days up to it, and their ratio ``stickiness``."""
    pageviews = load(spark, root, "pageviews")
    summaries = _table(spark, store, DAILY_DDL)
    new = _missing(summaries, spark, [r.date for r in pageviews.select("date").distinct().collect()], reload)
    if new:
        daily = pageviews.where(F.col("date").isin(new)).groupBy("date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("readers"))
        summaries.refresh(daily, new)
    stored = summaries.read(spark)
    last = F.max("date")
    calendar = stored.agg(F.min("date").alias("first"), last.alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("date"))
    counted = stored.select("readers", F.posexplode(F.sequence("date", F.date_add("date", 27))).alias("age", "date")).groupBy("date").agg(
        _merged(F.when(F.col("age") == 0, F.col("readers"))).alias("dau"), _merged(F.when(F.col("age") < 7, F.col("readers"))).alias("wau"),
        _merged().alias("mau"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("dau", "wau", "mau")]
    return calendar.join(counted, "date", "left").select("date", *counts).withColumn("stickiness", ratio("dau", "mau"))


def weekly_active_history_approx(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF, store: str | None = None,
                                 reload: Iterable[dt.date | str] = ()) -> DataFrame:
    """The weekly history report with readers estimated from the summaries of its 91 days.

    A summary holds the readers of one day's user-type rows by the week and channel of their pageviews.
    """
    as_of = as_date(as_of)
    if not is_monday(as_of):
        return weekly_history(spark.createDataFrame([], "week_end date, user_type string, session_channel_2 string, sub_count bigint"))
    lo, hi = weekly_window(as_of)
    summaries = _table(spark, store, SEGMENT_DDL)
    new = _missing(summaries, spark, [lo + dt.timedelta(days=n) for n in range((hi - lo).days + 1)], reload)
    if new:
        typed = load(spark, root, "pageview_user_types").where(F.col("date").isin(new)).select(
            "date", "pageview_id", "user_id", F.col("user_type_2").alias("user_type"))
        pageviews = load(spark, root, "pageviews").select("pageview_id", week_end("date").alias("week_end"), "session_channel_2")
        daily = typed.join(pageviews, "pageview_id", "left").groupBy("date", "week_end", *SERIES).agg(
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("readers"))
        summaries.refresh(daily, new)
    window = summaries.read(spark).where(F.col("date").between(F.lit(lo), F.lit(hi)))
    return weekly_history(active_users(window, "week_end", SERIES, TOTAL_LABELS, "readers", count=_merged())).select(*HISTORY_COLUMNS)
