"""Data-quality audits, schema validation and the partitioned pageview load."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from readership.functions.arith import relative_change
from readership.operators.attribution import clicks_per_pageview, product_events
from readership.operators.kpis import monthly_sums
from readership.session import store_path
from readership.sources.schemas import DECLARED_DDL, SOURCES, declared_schema
from readership.sources.tables import load, load_found, stored_files, table_path
from readership.sources.versioned import VersionedTable

PAGEVIEW_TABLE = "pageviews_by_day"


def pageview_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows, distinct rows (NULLs equal), repeated rows and distinct pageview ids."""
    pv = load(spark, root, "pageviews")
    whole = F.struct(*[F.col(c) for c in pv.columns])
    daily = (pv.groupBy("date")
               .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole).alias("distinct_rows"),
                    F.count_distinct("pageview_id").alias("distinct_ids")))
    return daily.select("date", "row_count", "distinct_rows",
                        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"), "distinct_ids")


def product_click_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per month: product clicks by the tracker, the click facts and the revenue table, and their gaps.

    Each source is summed per month on its own; a source without values in a month gives NULL.
    """
    tracker = clicks_per_pageview(product_events(load(spark, root, "page_events")))
    sources = [monthly_sums(tracker, "date", {"tracker_clicks": "num_pclicks"}),
               monthly_sums(load(spark, root, "click_facts"), "date", {"fact_clicks": "num_pclicks"}),
               monthly_sums(load(spark, root, "page_revenue"), "date", {"revenue_clicks": "product_clicks"})]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    return (months.groupBy("year", "month")
                  .agg(*[F.sum(c).alias(c) for c in ("tracker_clicks", "fact_clicks", "revenue_clicks")])
                  .withColumn("tracker_gap", relative_change("tracker_clicks", "fact_clicks"))
                  .withColumn("revenue_gap", relative_change("revenue_clicks", "fact_clicks")))


def pageview_id_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Pageview ids seen on two or more days."""
    pv = load(spark, root, "pageviews")
    ids = (pv.groupBy("pageview_id")
             .agg(F.count_distinct("date").alias("dates"), F.count(F.lit(1)).alias("row_count"),
                  F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return ids.where(F.col("dates") >= 2)


def unmatched_user_type_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Per day: user-type rows, those whose pageview id is absent from the channel table, their users."""
    ut = load(spark, root, "pageview_user_types")
    known = load(spark, root, "pageviews").select("pageview_id").distinct().withColumn("__known", F.lit(True))
    j = ut.join(known, "pageview_id", "left")
    unmatched = F.col("__known").isNull()
    return (j.groupBy("date")
             .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(unmatched).alias("unmatched"),
                  F.count_distinct(F.when(unmatched, F.col("user_id"))).alias("unmatched_users")))


def _type_name(dtype) -> str:
    name = dtype.simpleString().lower()
    return "timestamp" if name == "timestamp_ntz" else name


class SchemaMismatchError(RuntimeError):
    """Raised when a source lacks a declared column or stores it with another type."""


def file_schemas(spark: SparkSession, path: str) -> list[StructType]:
    """The distinct schemas of a table's files, read from their footers in parallel; files without rows count too."""

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = []
            for uri in batch.column(0).to_pylist():
                store, file = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                schemas.append(from_arrow_schema(pq.read_schema(file, filesystem=store)).json())
            yield pa.RecordBatch.from_arrays([pa.array(schemas, pa.string())], ["found"])

    files = stored_files(spark, path).select("path")
    return [StructType.fromJson(json.loads(r.found)) for r in files.mapInArrow(footers, "found string").distinct().collect()]


def schema_mismatches(spark: SparkSession, paths: dict[str, str]) -> list[str]:
    """Declared columns that some file lacks or stores with another type (file footers only)."""
    out = set()
    for name, path in paths.items():
        for schema in file_schemas(spark, path):
            found = {f.name: _type_name(f.dataType) for f in schema.fields}
            for f in declared_schema(name).fields:
                if found.get(f.name) != _type_name(f.dataType):
                    out.add(f"{name}.{f.name}: declared {_type_name(f.dataType)}, found {found.get(f.name)}")
    return sorted(out)


def schema_report(found_tables: dict[str, DataFrame]) -> DataFrame:
    """Declared against found column types of every source, with NULL counts of found columns.

    Each table is scanned once by a single aggregation whose one row is turned into one
    report row per column with ``inline``.
    """
    parts = []
    for name, found_df in found_tables.items():
        declared = {f.name: _type_name(f.dataType) for f in declared_schema(name).fields}
        found = {f.name: _type_name(f.dataType) for f in found_df.schema.fields}
        columns = [*declared, *[c for c in found if c not in declared]]
        entries = [F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit(declared.get(c)).cast("string").alias("declared_type"),
            F.lit(found.get(c)).cast("string").alias("found_type"),
            (F.count_if(F.col(f"`{c}`").isNull()) if c in found else F.lit(None)).cast("bigint").alias("null_rows"),
        ) for c in columns]
        parts.append(found_df.select(F.inline(F.array(*entries))))
    report = reduce(DataFrame.unionByName, parts)
    matches = F.coalesce(F.col("declared_type") == F.col("found_type"), F.lit(False))
    return report.select("table_name", "column_name", "declared_type", "found_type", matches.alias("matches"),
                         "null_rows")


def source_schema_check(spark: SparkSession, root: str, fail: bool = True) -> DataFrame:
    """The schema report; raises :class:`SchemaMismatchError` first when a declared column is wrong.

    The check reads only file footers, so a bad source stops the run before any data is scanned.
    """
    if fail:
        bad = schema_mismatches(spark, {name: table_path(root, name) for name in SOURCES})
        if bad:
            raise SchemaMismatchError("; ".join(bad))
    return schema_report({name: load_found(spark, root, name) for name in SOURCES})


def pageviews_by_day(store: str) -> VersionedTable:
    return VersionedTable(store, DECLARED_DDL["pageviews"], "date")


def load_pageviews_by_day(spark: SparkSession, source: str, store: str, days: list | None = None) -> None:
    """Load pageview files into a table partitioned by ``date``.

    Only the days present in the input (or listed in ``days``) are replaced, so reloading
    a day's files, or all files, leaves the same table; late rows land in their own day.
    Rows are dealt by day before the write; a large day is split over several tasks and small
    ones share a task, so each day gets few files of even size.
    """
    df = spark.read.schema(declared_schema("pageviews")).parquet(source)
    if days is not None:
        df = df.where(F.col("date").isin(days))
    pageviews_by_day(store).refresh(df.hint("rebalance", "date"), days)


def pageview_daily_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the pageview files into the day-partitioned table and return the stored rows."""
    path = store or store_path(spark, root, PAGEVIEW_TABLE)
    load_pageviews_by_day(spark, table_path(root, "pageviews"), path)
    return pageviews_by_day(path).read(spark)


# Reference queries (DuckDB).

PAGEVIEW_DUPLICATES_SQL = """
WITH d AS (SELECT date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM pageviews) GROUP BY 1),
a AS (SELECT date, count(*) AS row_count, count(DISTINCT pageview_id) AS distinct_ids FROM pageviews GROUP BY 1)
SELECT a.date, a.row_count, d.distinct_rows, a.row_count - d.distinct_rows AS repeated_rows, a.distinct_ids
FROM a JOIN d ON d.date = a.date
"""

PAGEVIEW_ID_REUSE_SQL = """
SELECT pageview_id, count(DISTINCT date) AS dates, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM pageviews GROUP BY 1 HAVING count(DISTINCT date) >= 2
"""

UNMATCHED_USER_TYPE_PAGEVIEWS_SQL = """
WITH u AS (
  SELECT t.*, NOT EXISTS (SELECT 1 FROM pageviews p WHERE p.pageview_id = t.pageview_id) AS um
  FROM pageview_user_types t)
SELECT date, count(*) AS row_count, count(*) FILTER (WHERE um) AS unmatched,
  count(DISTINCT CASE WHEN um THEN user_id END) AS unmatched_users
FROM u GROUP BY 1
"""

PAGEVIEW_DAILY_LOAD_SQL = """
SELECT date, pageview_id, user_id, session_index, agent_day_session_pageview_index, session_channel_1,
  session_channel_2, session_channel_3 FROM pageviews
"""
