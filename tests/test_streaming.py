"""Streaming jobs: the final state equals the batch report, and a restart does not double count."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from readership.plans import referral as batch_referral
from readership.sources.tables import load
from readership.streaming import jobs, reports
from readership.streaming.changelog import ChangeLog
from readership.streaming.recount import land_batch
from tests.compare import assert_same, data_root, duck
from tests.frames import D, table


def _write_files(df_list, folder):
    """Write each frame as one file; modification times follow list order."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(df_list):
        part = os.path.join(folder, f"part-{i:03d}")
        df.coalesce(1).write.mode("overwrite").parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"batch-{i:03d}.parquet")
                os.replace(os.path.join(part, f), target)
                os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def _pv(d, pid, user, ch):
    return (d, pid, user, 1, 1, "Search", ch, "Google")


def test_daily_pageviews_resume_with_late_rows(spark, tmp_path):
    src = str(tmp_path / "src")
    store = str(tmp_path / "store")
    b1 = table(spark, "pageviews", [_pv(D(2022, 1, 1), "a", "u1", "Direct"), _pv(D(2022, 1, 1), "a", "u1", "Direct")])
    b2 = table(spark, "pageviews", [_pv(D(2022, 1, 2), "b", "u2", None)])
    _write_files([b1, b2], src)
    jobs.daily_pageviews_stream(spark, src, store)
    # a late row of the first day arrives after the first run stopped
    b3 = table(spark, "pageviews", [_pv(D(2022, 1, 1), "c", "u3", "Direct"), _pv(D(2022, 1, 2), "b", "u2", None)])
    _write_files([b1, b2, b3], src)
    out = jobs.daily_pageviews_stream(spark, src, store)
    got = sorted((r.date, r.session_channel_2, r.pageviews, r.row_count) for r in out.collect())
    assert got == [(D(2022, 1, 1), "Direct", 2, 3), (D(2022, 1, 2), None, 1, 2)]


def test_referral_stream_matches_batch_report(spark, tmp_path):
    root = data_root("sf0.001")
    events = load(spark, root, "page_events")
    days = events.where(F.col("source_app").like("%gearlab%")).select(F.to_date("_pt").alias("d"))
    lo, hi = days.agg(F.min("d"), F.max("d")).first()
    pieces = events.randomSplit([1.0, 1.0, 1.0], seed=7)
    src = str(tmp_path / "src")
    _write_files(pieces, src)
    out = jobs.referral_traffic_stream(spark, src, load(spark, root, "pageviews"), str(tmp_path / "store"), files_per_batch=1)
    want = batch_referral.referral_traffic(spark, root, lo, hi)
    assert sorted(out.collect()) == sorted(want.collect())


def test_referral_stream_touches_only_changed_sessions(spark, tmp_path):
    """A late event moves its session to another channel on all its days; other sessions are not read again."""
    day = lambda n: D(2022, 3, n)
    pageviews = table(spark, "pageviews", [(day(n), f"p{user}{n}", user, 1, n, "Email", "Email", "Other") for user in "abc" for n in (1, 2, 3)])

    def event(user, n, url, clicks=0):
        click = {"module": {"element": {"name": "outbound_product_link"}}}
        return (dt.datetime(2022, 3, n, 12), f"p{user}{n}", user, "gearlab-web", (url,), [click] * clicks)

    src, store = str(tmp_path / "src"), str(tmp_path / "store")
    first = table(spark, "page_events", [event(user, n, "/home", 1) for user in "abc" for n in (2, 3)])
    late = table(spark, "page_events", [event("a", 1, "/x?the-morning")])
    _write_files([first], src)
    run = lambda: sorted(map(tuple, jobs.referral_traffic_stream(spark, src, pageviews, store).collect()))
    assert run() == [(day(2), "Other", 3, 3), (day(3), "Other", 3, 3)]
    _write_files([first, late], src)
    assert run() == [(day(1), "The Morning", 1, None), (day(2), "Other", 2, 2), (day(2), "The Morning", 1, 1),
                     (day(3), "Other", 2, 2), (day(3), "The Morning", 1, 1)]
    updates = spark.read.parquet(jobs.session_table(store).path).where("_batch = 1")
    assert {(r.kind, r.key) for r in updates.collect()} == {("session", '{"agent_id":"a","session_index":1}'), ("pageview", "pa1")}
    assert run() == run()


def test_weekly_active_stream_within_error(spark, tmp_path):
    root = data_root("sf0.001")
    pv = load(spark, root, "pageviews")
    src = str(tmp_path / "src")
    _write_files(pv.randomSplit([1.0, 1.0], seed=3), src)
    out = {(r.week_end, r.session_channel_2): r.users
           for r in jobs.weekly_active_stream(spark, src, str(tmp_path / "store"), files_per_batch=1).collect()}
    from readership.functions.dates import week_end
    base = pv.select(week_end("date").alias("w"), "session_channel_2", "user_id")
    exact = {(r.w, r.session_channel_2): r.n for r in
             base.groupBy("w", "session_channel_2").agg(F.count_distinct("user_id").alias("n")).collect()}
    exact.update({(r.w, "All Channels"): r.n for r in
                  base.groupBy("w").agg(F.count_distinct("user_id").alias("n")).collect()})
    assert set(out) == set(exact)
    assert all(abs(out[k] - v) <= max(2, 0.04 * v) for k, v in exact.items())


@pytest.mark.parametrize("report,sql", [
    (reports.daily_pageviews_stream, reports.DAILY_PAGEVIEWS_STREAM_SQL),
    (reports.product_clicks_stream, reports.PRODUCT_CLICKS_STREAM_SQL),
    (reports.referral_traffic_stream, reports.REFERRAL_TRAFFIC_STREAM_SQL),
])
def test_stored_tables_are_streamed_whole(spark, report, sql):
    assert_same(report(spark, data_root("odd")), duck(data_root("odd")), sql)


def test_table_of_many_files_is_streamed(spark, tmp_path):
    root = str(tmp_path / "tables")
    rows = load(spark, data_root("odd"), "pageviews")
    rows.repartition(5).write.parquet(f"{root}/pageviews.parquet")
    assert_same(reports.daily_pageviews_stream(spark, root), duck(data_root("odd")), reports.DAILY_PAGEVIEWS_STREAM_SQL)


def test_compacted_log_keeps_the_latest_values(spark, tmp_path):
    log = ChangeLog(str(tmp_path / "log"), "day string, n bigint", ["day"], ["n"])
    assert log.latest(spark).count() == 0
    log.compact(spark)
    for batch, rows in enumerate([[("a", 1), ("b", 5), (None, 7)], [("a", 2)], [("b", 6), ("c", 1)]]):
        land_batch(spark.createDataFrame(rows, "day string, n bigint"), log.path, batch)
        if batch < 2:
            log.compact(spark)
            log.compact(spark)
    # batches before the compaction are not read again, so a changed one makes no difference
    land_batch(spark.createDataFrame([(None, 99)], "day string, n bigint"), log.path, 0)
    assert sorted(map(tuple, log.latest(spark).collect()), key=repr) == [("a", 2), ("b", 6), ("c", 1), (None, 7)]
