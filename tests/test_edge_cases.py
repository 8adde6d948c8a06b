"""Hand-made cases for the semantics that a tidy rewrite could change."""

import datetime as dt

import pytest

from readership.functions.dates import week_end
from readership.operators import kpis
from readership.operators.attribution import channel_traffic, clicks_per_pageview, refine_channel
from readership.operators.taxonomy import content_taxonomy
from readership.operators.trends import period_change
from readership.plans import scorecard
from tests.frames import D, table, write_root


def test_week_boundary(spark):
    df = spark.createDataFrame([(D(2022, 12, 25),), (D(2022, 12, 26),)], "d date")
    got = [r[0] for r in df.select(week_end("d")).collect()]
    assert got == [D(2022, 12, 25), D(2023, 1, 1)]


def _series(spark, values, weeks=None):
    weeks = weeks or [D(2022, 1, 2) + dt.timedelta(days=7 * i) for i in range(len(values))]
    return spark.createDataFrame([(w, "sub", "Direct", v) for w, v in zip(weeks, values)],
                                 "week_end date, user_type string, session_channel_2 string, sub_count bigint")


def test_missing_week_compares_with_previous_observed(spark):
    weeks = [D(2022, 1, 2), D(2022, 1, 9), D(2022, 1, 23)]
    out = period_change(_series(spark, [10, 20, 25], weeks), ["user_type", "session_channel_2"], "week_end",
                        "sub_count").orderBy("week_end").collect()
    assert out[2].last_wk_sub_count == 20 and out[2].last_wk_change == 5
    assert abs(out[2].last_wk_percent_change - 0.25) < 1e-12
    assert out[0].last_wk_sub_count is None and out[0].last_wk_percent_change is None


def test_ytd_wau_is_mean_of_weeks(spark):
    weekly_rows = spark.createDataFrame(
        [(2022, 1, 1, 10), (2022, 1, 2, 20), (2022, 2, 3, 60)],
        "fiscal_year bigint, fiscal_month bigint, fiscal_week bigint, num_wau bigint")
    out = kpis.fiscal_month_means(weekly_rows, "num_wau", "monthly_wau", "ytd_wau").orderBy("month").collect()
    assert [(r.monthly_wau, r.ytd_wau) for r in out] == [(15.0, 15.0), (60.0, 30.0)]


def test_net_adds_first_and_last_day(spark):
    snaps = table(spark, "subscriber_snapshots", [
        (D(2022, 1, 1), "Gearlab", "Gearlab_Only", "domestic", 60),
        (D(2022, 1, 1), "Gearlab", "Digital_Multi-product", "international", 40),
        (D(2022, 1, 31), "Gearlab", "Gearlab_Only", "domestic", 110),
        (D(2022, 2, 1), "Gearlab", "Gearlab_Only", "domestic", 115),
        (D(2022, 2, 28), "Gearlab", "Gearlab_Only", "domestic", 120),
        (D(2022, 2, 28), "News", "Gearlab_Only", "domestic", 999),
    ])
    out = kpis.net_adds(snaps).orderBy("month").collect()
    assert [(r.net_adds, r.ytd_net_adds) for r in out] == [(10, 10), (5, 15)]


def test_session_pairs_do_not_collide(spark):
    pv = table(spark, "pageviews", [
        (D(2022, 1, 3), "p1", "u1", 11, 1, None, None, None),
        (D(2022, 1, 3), "p2", "u11", 1, 1, None, None, None),
    ])
    assert kpis.engagement_counts(pv).collect()[0].sessions == 2


def test_taxonomy_rules(spark):
    pages = table(spark, "page_catalog", [("CL12", "Review"), ("PO3", "Post"), ("123", None), ("ÉD12", "Home")])
    got = {(r.cms_id, r.content_type_3): (r.content_type_2, r.content_type_1) for r in content_taxonomy(pages).collect()}
    assert got[("CL", "Collective")] == ("Non-Core Review", "Review")
    assert got[("PO", "Blog")] == ("Blog", "Blog")
    assert got[(None, None)] == ("Other", "Other")
    assert got[("D", "Home")] == ("Site Navigation", "Site Navigation")


def test_url_wildcard_and_null_url(spark):
    df = spark.createDataFrame(
        [("https://x.example/a?utm=editXufnY", "Google"), ("https://x.example/the-morning", "Direct"), (None, "Bing")],
        "first_session_url string, session_channel_3 string")
    assert [r[0] for r in df.select(refine_channel()).collect()] == ["UFN Emails", "The Morning", "Bing"]


def test_no_clicks_gives_null_clicks(spark):
    events = spark.createDataFrame(
        [(D(2022, 11, 24), "p1", []), (D(2022, 11, 24), "p2", None)],
        "date date, pageview_id string, interactions array<struct<module:struct<element:struct<name:string>>>>")
    rows = spark.createDataFrame([(D(2022, 11, 24), "Email", "p1"), (D(2022, 11, 24), "Email", "p2")],
                                 "date date, session_channel_4 string, pageview_id string")
    out = channel_traffic(rows, clicks_per_pageview(events)).collect()
    assert [(r.num_pv, r.num_pclicks) for r in out] == [(2, None)]


def test_january_run_reports_december_as_actuals(spark, tmp_path):
    cal = [(D(y, 12, 5) + dt.timedelta(days=7 * i), y, 12, 49 + i) for y in (2021, 2022) for i in range(5)]
    cal = [(d - dt.timedelta(days=d.weekday() + 1 if d.weekday() < 6 else 0), *rest) for d, *rest in cal]
    root = write_root(spark, str(tmp_path), {
        "click_facts": [(D(2022, 12, 5), "RE1", "Search", "Review", 3, 30), (D(2021, 12, 7), "RE1", "Search", "Review", 5, 10)],
        "pageviews": [(D(2022, 12, 5), "p1", "u1", 1, 1, "Search", "Organic Search", "Google")],
        "fiscal_calendar": cal,
        "kpi_forecast": [(2023, 1, "forecast", *[1.0] * 13), (2023, 2, None, *[1.0] * 13)],
    })
    for scope in ("previous_month", "history"):
        out = {(r.year, r.month, r.metric_type): r for r in scorecard.scorecard(spark, root, D(2023, 1, 9), scope).collect()}
        assert sorted(out) == [(2022, 12, "YTD averages"), (2022, 12, "actuals"), (2022, 12, "prior year"), (2023, 1, "forecast")]
        assert out[2022, 12, "actuals"].search_review_ctr == 0.1 and out[2022, 12, "actuals"].pv == 1.0
        assert out[2022, 12, "prior year"].search_review_ctr == 0.5


def test_event_days_are_utc_whatever_the_session_zone(spark):
    from readership.plans import referral
    from tests.compare import assert_same, data_root, duck
    root = data_root("odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(referral.referral_traffic(spark, root), duck(root), referral.REFERRAL_TRAFFIC_SQL)
        assert_same(referral.product_clicks_per_pageview(spark, root), duck(root),
                    referral.PRODUCT_CLICKS_PER_PAGEVIEW_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
