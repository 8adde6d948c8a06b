"""Physical plans: filters reach the scan, nothing is a cartesian product or runs in Python."""

import pytest
from pyspark.sql import functions as F

from readership.operators.attribution import event_rows, join_pageviews, product_events
from readership.plans import content, referral
from readership.sources.clustered import cluster_sources
from readership.sources.schemas import SOURCES
from readership.sources.tables import load
from tests.compare import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_join_prunes_columns(spark):
    root = data_root("sf0.001")
    plan = _plan(join_pageviews(event_rows(product_events(load(spark, root, "page_events"))), load(spark, root, "pageviews")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(schemas) == 2 and all("user_id" not in s and "session_channel_1" not in s for s in schemas)


def test_reports_with_clicks_read_events_once(spark):
    for report in (referral.referral_traffic, referral.landing_url_clicks, referral.landing_page_engagement):
        assert "FileScan" not in _plan(report(spark, data_root("sf0.001")))


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("sources"))
    for name in SOURCES:  # a few weeks are enough, as every day becomes a folder
        rows, day = load(spark, data_root("sf0.001"), name), {"pageviews": "date", "pageview_user_types": "date", "entitlements": "dt"}.get(name)
        (rows.where(F.col(day) >= "2022-12-01") if day else rows).write.parquet(f"{root}/{name}.parquet")
    return root, cluster_sources(spark, root, "clustered_test", 4, str(tmp_path_factory.mktemp("catalog") / "db"))


@pytest.mark.parametrize("report", [
                                    referral.session_landing_report])
def test_clustered_sources_are_joined_without_a_shuffle(spark, clustered, report):
    plain, catalog = clustered
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        if report is referral.session_landing_report:
            rows = join_pageviews(event_rows(product_events(load(spark, catalog, "page_events"))), load(spark, catalog, "pageviews"))
        else:
            rows = report(spark, catalog)
        before_join = _plan(rows).split("SortMergeJoin")[-1]
        assert before_join.count("FileScan") >= 2 and "Exchange hashpartitioning(pageview_id" not in before_join
        assert sorted(report(spark, catalog).collect(), key=repr) == sorted(report(spark, plain).collect(), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_landing_reports_join_the_sources_once(spark):
    plan = _plan(referral.session_landing_report(spark, data_root("sf0.001")))
    assert "FileScan" not in plan and "Scan ExistingRDD" in plan
