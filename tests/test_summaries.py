"""Reader counts from stored daily summaries, against exact counts."""

import datetime as dt
from collections import defaultdict

from readership.plans import summaries
from readership.sources.tables import load
from tests.compare import data_root
from tests.frames import D, write_root


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.04 * exact)


def test_rolling_counts(spark):
    root = data_root("sf0.01")
    readers = defaultdict(set)
    for r in load(spark, root, "pageviews").select("date", "user_id").distinct().collect():
        readers[r.date] |= {r.user_id} - {None}
    found = {r.date: r for r in summaries.rolling_active_users(spark, root).collect()}
    assert set(found) == {min(readers) + dt.timedelta(days=n) for n in range((max(readers) - min(readers)).days + 1)}
    for day, row in found.items():
        for days, value in ((1, row.dau), (7, row.wau), (28, row.mau)):
            assert close(value, len(set().union(*(readers.get(day - dt.timedelta(days=n), set()) for n in range(days)))))
        assert row.stickiness == (row.dau / row.mau if row.mau else None)


def test_only_new_and_named_days_are_read(spark, tmp_path):
    view = lambda day, user: (D(2022, 1, day), f"p{day}{user}", user, 1, 1, "Search", "Direct", "Google")
    root, store = str(tmp_path / "sources"), str(tmp_path / "store")
    run = lambda **more: {r.date.day: (r.dau, r.wau) for r in summaries.rolling_active_users(spark, root, store, **more).collect()}
    write_root(spark, root, {"pageviews": [view(1, "a"), view(3, "b"), view(3, None), view(4, None)]})
    assert run() == {1: (1, 1), 2: (0, 1), 3: (1, 2), 4: (0, 2)}
    write_root(spark, root, {"pageviews": [view(1, "a"), view(1, "z"), view(3, "b"), view(5, "a")]})
    assert run() == {1: (1, 1), 2: (0, 1), 3: (1, 2), 4: (0, 2), 5: (1, 2)}  # the first day is not read again
    assert run(reload=["2022-01-01"])[1] == (2, 2)
    write_root(spark, root, {})
    assert summaries.rolling_active_users(spark, root).count() == 0
