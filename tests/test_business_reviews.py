"""Weekly and monthly reviews, reader cohorts and click audits on small inputs worked out by hand."""

import datetime as dt
from decimal import Decimal

from readership.plans import quality, referral, scorecard, weekly_review
from tests.frames import D, write_root

CLICK = ((("outbound_product_link",),),)


def _event(day, pageview, clicks=0):
    return (dt.datetime.combine(day, dt.time(12), dt.timezone.utc), pageview, "u1", "gearlab-web", None, [CLICK] * clicks)


def _view(day, pageview, user="u1"):
    return (day, pageview, user, 1, 1, "Search", "Organic Search", "Google")


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_fanout_counts_repeated_and_reused_pageviews(spark, tmp_path):
    first, second = D(2022, 11, 24), D(2022, 11, 25)
    root = write_root(spark, str(tmp_path), {
        "page_events": [_event(first, "p1", 1), _event(first, "p1", 1), _event(second, "p1"), _event(second, "p2", 3)],
        "pageviews": [_view(first, "p1"), _view(second, "p1"), _view(second, "p2")],
    })
    assert _rows(referral.referral_fanout_check(spark, root), "date") == [(first, 2, 1, 4, 2, 2), (second, 2, 2, 5, 3, 2)]
    report = referral.referral_traffic(spark, root).groupBy("date").sum("num_pclicks")
    assert _rows(report, "date") == [(first, 4), (second, 5)]


def test_click_sources_are_compared_per_month(spark, tmp_path):
    root = write_root(spark, str(tmp_path), {
        "page_events": [_event(D(2022, 1, 31), "p1", 2)],
        "click_facts": [(D(2022, 1, 1), "RE1", None, None, 3, 9), (D(2022, 1, 1), "RE1", None, None, 1, 9)],
        "page_revenue": [(D(2022, 2, 1), "RE1", Decimal("1.00"), 3), (D(2022, 1, 1), "RE1", None, None)],
    })
    assert _rows(quality.product_click_agreement(spark, root), "year", "month") == [
        (2022, 1, 2, 4, None, -0.5, None), (2022, 2, None, None, 3, None, None)]


def test_weekly_review_compares_with_last_week_and_last_year(spark, tmp_path):
    root = write_root(spark, str(tmp_path), {
        "fiscal_calendar": [(D(2021, 1, 10), 2021, 1, 2), (D(2022, 1, 2), 2022, 1, 1), (D(2022, 1, 9), 2022, 1, 2),
                            (D(2022, 1, 16), 2022, 1, 3)],
        "pageviews": [_view(D(2021, 1, 4), "a"), _view(D(2022, 1, 2), "b"), _view(D(2022, 1, 2), "c", "u2"),
                      _view(D(2022, 1, 3), "d"), _view(D(2022, 1, 9), "e", "u2"), _view(D(2022, 1, 9), "f", "u3")],
        "page_revenue": [(D(2022, 1, 5), "RE1", Decimal("6.00"), 4), (D(2021, 1, 5), "RE1", Decimal("2.00"), 0)],
        "subscriber_snapshots": [(D(2022, 1, 9), "Gearlab", "Gearlab_Only", "domestic", 7),
                                 (D(2022, 1, 8), "Gearlab", "Gearlab_Only", "domestic", 5)],
    })
    rows = weekly_review.weekly_scorecard(spark, root).collect()
    assert len(rows) == 3 * 9
    week = {r.metric: tuple(r)[4:] for r in rows if r.week_end == D(2022, 1, 9)}
    assert week["wau"] == (3.0, 2.0, 1.0, 0.5, 2.0)
    assert week["aff_revenue"] == (6.0, None, 2.0, None, 2.0)
    assert week["epc"] == (1.5, None, None, None, None)
    assert week["subscriber_accounts"][0] == 7.0 and week["total_ctr"] == (None,) * 5


def _clicks(day, clicks, views):
    return (day, "RE1", "Search", "Review", clicks, views)


def test_scorecard_of_a_month_has_last_year_and_the_year_so_far(spark, tmp_path):
    root = write_root(spark, str(tmp_path), {
        "fiscal_calendar": [(D(2022, 11, 6), 2022, 11, 45)],
        "click_facts": [_clicks(D(2021, 11, 3), 1, 2), _clicks(D(2021, 10, 3), 9, 9), _clicks(D(2022, 1, 3), 1, 10),
                        _clicks(D(2022, 11, 3), 2, 10), _clicks(D(2022, 12, 3), 9, 9)],
        "pageviews": [_view(D(2022, 10, 31), "a"), _view(D(2022, 11, 6), "b", "u2")],
    })
    rows = {r.metric_type: r for r in scorecard.scorecard(spark, root, D(2022, 12, 26)).collect()}
    assert {k: (r.month_year, r.search_review_ctr) for k, r in rows.items()} == {
        "actuals": (D(2022, 11, 1), 0.2), "prior year": (D(2022, 11, 1), 0.5), "YTD averages": (D(2022, 11, 1), 0.15)}
    assert rows["actuals"].wau == 2.0 and rows["actuals"].readers == 1.0  # a fiscal week can start in October


def test_forecast_fills_only_what_the_plan_lacks(spark, tmp_path):
    months = [D(2021 + i // 12, i % 12 + 1, 5) for i in range(24)]
    root = write_root(spark, str(tmp_path), {
        "click_facts": [_clicks(m, 10 * (i + 1), 1000) for i, m in enumerate(months)],
        "kpi_forecast": [(2023, 1, "forecast", *[None] * 11, 999.0, None), (2023, 2, "budget", *[None] * 11, 1.0, None)],
    })
    rows = scorecard.kpi_forecast_model(spark, root, D(2023, 1, 9), horizon=2).orderBy("month").collect()
    assert [(r.year, r.month, r.metric_type) for r in rows] == [(2023, 1, "forecast"), (2023, 2, "forecast")]
    assert rows[0].pclicks == 999.0 and abs(rows[1].pclicks - 260) < 1e-6 and abs(rows[0].total_ctr - 0.25) < 1e-9
