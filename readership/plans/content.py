"""Content taxonomy reports over the CMS page catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.functions.arith import ratio
from readership.functions.dates import year_month
from readership.operators.taxonomy import classify_pages, content_taxonomy
from readership.session import store_path
from readership.sources.sinks import replace_table
from readership.sources.tables import load

CONTENT_TABLE = "content_dimension"
DIMENSION_COLUMNS = ["cms_id", "content_type_3", "content_type_2", "content_type_1"]


def content_dimension(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the stored content dimension and return it ordered by its upper levels."""
    dim = content_taxonomy(load(spark, root, "page_catalog"))
    path = store or store_path(spark, root, CONTENT_TABLE)
    replace_table(dim, path)
    return spark.read.schema(dim.schema).parquet(path).orderBy("content_type_1", "content_type_2")


def taxonomy_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pages listed with two or more distinct page types."""
    cat = load(spark, root, "page_catalog").where(F.col("ga_id").isNotNull() & F.col("page_type").isNotNull())
    types = (cat.select("ga_id", "page_type").distinct()
                .groupBy("ga_id")
                .agg(F.count(F.lit(1)).alias("n_types"), F.array_sort(F.collect_list("page_type")).alias("page_types")))
    return types.where(F.col("n_types") >= 2)


def content_type_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages and catalog rows per taxonomy branch."""
    rows = classify_pages(load(spark, root, "page_catalog"))
    return (rows.groupBy("content_type_1", "content_type_2", "content_type_3")
                .agg(F.count_distinct("ga_id").alias("pages"), F.count(F.lit(1)).alias("row_count")))


def revenue_by_content_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly earnings, clicks and earnings per click by the earning page's level-1 type.

    A page id listed under several level-1 types counts once under each; an id absent
    from the catalog has a NULL type. The catalog side is reduced to distinct
    (ga_id, content_type_1) before the join, so the join cannot multiply revenue rows
    by repeated catalog rows.
    """
    types = (classify_pages(load(spark, root, "page_catalog"))
             .select(F.col("ga_id").alias("page_id"), "content_type_1").distinct())
    rev = load(spark, root, "page_revenue")
    joined = rev.join(types, "page_id", "left")
    return (joined.select(*year_month("date"), "content_type_1", "affiliate_earnings", "product_clicks")
                  .groupBy("year", "month", "content_type_1")
                  .agg(F.sum("affiliate_earnings").cast("decimal(28,2)").alias("earnings"),
                       F.sum("product_clicks").cast("bigint").alias("clicks"))
                  .withColumn("epc", ratio("earnings", "clicks")))


# Reference queries (DuckDB).


TAXONOMY_CONFLICTS_SQL = """
SELECT ga_id, count(DISTINCT page_type) AS n_types, list_sort(list(DISTINCT page_type)) AS page_types
FROM page_catalog WHERE ga_id IS NOT NULL AND page_type IS NOT NULL
GROUP BY ga_id HAVING count(DISTINCT page_type) >= 2
"""
