"""Stored tables: partition refresh, whole-table replacement and the day-partitioned load."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from readership.plans import content, quality
from readership.plans.quality import SchemaMismatchError, source_schema_check
from readership.sources.schemas import SOURCES
from readership.sources.sinks import read_table, refresh_partitions
from readership.sources.versioned import VersionedTable
from tests.compare import data_root
from tests.frames import D


def _weeks(spark, rows):
    return spark.createDataFrame(rows, "week_end date, v bigint")


def test_refresh_keeps_other_partitions_and_ignores_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    refresh_partitions(_weeks(spark, [(D(2022, 1, 2), 1), (D(2022, 1, 9), 2)]), path, "week_end")
    refresh_partitions(_weeks(spark, [(D(2022, 1, 9), 3)]), path, "week_end")
    refresh_partitions(_weeks(spark, []), path, "week_end")
    got = sorted((r.week_end, r.v) for r in read_table(spark, path, "week_end date, v bigint").collect())
    assert got == [(D(2022, 1, 2), 1), (D(2022, 1, 9), 3)]


def test_versioned_partitions_change_in_one_step(spark, tmp_path, monkeypatch):
    weeks = VersionedTable(str(tmp_path / "t"), "week_end date, v bigint", "week_end")
    read = lambda: sorted(map(tuple, weeks.read(spark).collect()))
    assert read() == [] and weeks.keys(spark) == set()
    a, b, c = D(2022, 1, 2), D(2022, 1, 9), D(2022, 1, 16)
    weeks.refresh(_weeks(spark, [(a, 1), (a, 2), (b, 3)]))
    fresh = weeks.read(spark, weeks.refresh(_weeks(spark, [(b, 4), (c, 5)])))
    assert sorted(map(tuple, fresh.collect())) == [(b, 4), (c, 5)] and read() == [(a, 1), (a, 2), (b, 4), (c, 5)]
    reader = weeks.read(spark)

    # rows are written, but the run stops before the partitions change hands
    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "_versions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            weeks.refresh(_weeks(spark, [(a, 9), (b, 9)]))
    assert read() == [(a, 1), (a, 2), (b, 4), (c, 5)]

    # without keys an empty result changes nothing; with a key it empties the partition
    assert weeks.read(spark, weeks.refresh(_weeks(spark, []))).count() == 0
    weeks.refresh(_weeks(spark, [(a, 7)]), [a, c])
    assert read() == [(a, 7), (b, 4)] and weeks.keys(spark) == {a, b, c}
    assert sorted(map(tuple, reader.collect())) == [(a, 1), (a, 2), (b, 4), (c, 5)]  # an earlier reader keeps its version


def test_content_dimension_replaces_whole_table(spark, tmp_path):
    store = str(tmp_path / "dim")
    a = content.content_dimension(spark, data_root("sf0.001"), store=store).count()
    b = content.content_dimension(spark, data_root("sf0.001"), store=store).count()
    assert a == b == spark.read.parquet(store).count()


def test_daily_load_reload_is_idempotent(spark, tmp_path):
    root = data_root("odd")
    store = str(tmp_path / "pv")
    once = quality.pageview_daily_load(spark, root, store=store)
    first = sorted(once.collect(), key=repr)
    day = min(r.date for r in first)
    quality.load_pageviews_by_day(spark, f"{root}/pageviews.parquet", store, days=[day])
    twice = sorted(quality.pageview_daily_load(spark, root, store=store).collect(), key=repr)
    assert len(first) == spark.read.parquet(f"{root}/pageviews.parquet").count()
    assert twice == first


def test_schema_check_fails_on_a_wrong_type(spark, tmp_path):
    root = data_root("sf0.001")
    for name in SOURCES:
        shutil.copy(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    ok = source_schema_check(spark, str(tmp_path))
    assert ok.where("declared_type IS NOT NULL AND NOT matches").count() == 0
    bad = spark.read.parquet(f"{root}/page_catalog.parquet").withColumn("page_type", F.lit(1))
    os.remove(tmp_path / "page_catalog.parquet")
    bad.write.parquet(str(tmp_path / "page_catalog.parquet"))
    with pytest.raises(SchemaMismatchError):
        source_schema_check(spark, str(tmp_path))
    report = source_schema_check(spark, str(tmp_path), fail=False)
    row = report.where("table_name = 'page_catalog' AND column_name = 'page_type'").first()
    assert (row.declared_type, row.found_type, row.matches) == ("string", "int", False)


@pytest.mark.parametrize("fault", ["missing", "other type", "other type, no rows"])
@pytest.mark.parametrize("name", ["a", "z"])
def test_schema_check_reads_every_file(spark, tmp_path, fault, name):
    """One bad file among several is found wherever it sorts."""
    good = spark.read.parquet(f"{data_root('sf0.001')}/page_catalog.parquet")
    folder = tmp_path / "page_catalog.parquet"
    good.coalesce(1).write.parquet(str(folder))
    bad = good.drop("page_type") if fault == "missing" else good.withColumn("page_type", F.lit(1))
    rows = bad.toArrow()
    pq.write_table(rows.slice(0, 0 if "no rows" in fault else len(rows)), folder / f"{name}.parquet")
    found = quality.schema_mismatches(spark, {"page_catalog": str(folder)})
    assert len(found) == 1 and found[0].startswith("page_catalog.page_type")
