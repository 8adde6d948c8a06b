"""Sketch estimates stay within their stated error; the forecast model recovers a known series."""

import math

from readership.operators.forecast import fit_trend_season, forecast_months


def _within(est, exact):
    return abs(est - exact) <= max(2, 0.04 * exact)


def test_forecast_recovers_trend_and_season(spark):
    # a made-up series: linear trend plus a month-of-year effect that sums to zero over a year
    season = [math.sin(2 * math.pi * m / 12) for m in range(12)]
    rows = [(2020 + t // 12, t % 12 + 1, "pv", 100.0 + 2.0 * (t + 2020 * 12) + 5 * season[t % 12]) for t in range(36)]
    long = spark.createDataFrame(rows, "year bigint, month bigint, kpi string, value double")
    out = {(r.year, r.month): r.value for r in forecast_months(fit_trend_season(long), 6).collect()}
    for t in range(36, 42):
        want = 100.0 + 2.0 * (t + 2020 * 12) + 5 * season[t % 12]
        assert abs(out[(2020 + t // 12, t % 12 + 1)] - want) < 1e-6
