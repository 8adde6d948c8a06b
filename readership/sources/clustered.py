"""Sources stored in a catalog, laid out for joins on the pageview id.

The reports match pageviews, tracker events, user types and entitlements by pageview id. Stored in
buckets of that id, these tables are joined bucket by bucket, and none of them is shuffled. Tables
with a day to select by are also partitioned by it, so a report reads only the days it asks for.
Afterwards ``catalog:<database>`` is the root to give to the reports.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from readership.sources.schemas import SOURCES
from readership.sources.tables import CATALOG, load

#: Tables joined by pageview id, with the day column that partitions them.
BUCKETED = {"pageviews": "date", "page_events": None, "pageview_user_types": "date", "entitlements": "ingest_date"}


def cluster_sources(spark: SparkSession, root: str, database: str, buckets: int, location: str | None = None) -> str:
    """Store all sources of ``root`` in ``database``, replacing its tables, and return the root to read them by.

    ``buckets`` decides how many tasks join two tables. Choose it for the largest table: its size
    over that of one task, some hundred megabytes.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name in SOURCES:
        rows = load(spark, root, name)
        writer = rows.write
        if name in BUCKETED:
            writer = rows.repartition(buckets, "pageview_id").write.bucketBy(buckets, "pageview_id").sortBy("pageview_id")
            if BUCKETED[name]:
                writer = writer.partitionBy(BUCKETED[name])
        writer.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
    return f"{CATALOG}{database}"
