"""Reading source tables.

Sources are Parquet tables named ``<root>/<name>.parquet``, or tables of a catalog database. Declared sources are read
with their declared schema, so a file whose column has another type fails the read
instead of silently changing a report. Column pruning and predicate pushdown reach the
Parquet scan because every report expresses its work with DataFrame operations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.sources.schemas import DECLARED_DDL, declared_schema


#: A root that names a catalog database instead of a folder: ``catalog:<database>``.
CATALOG = "catalog:"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``, with its declared schema when it has one."""
    if root.startswith(CATALOG):
        table = spark.table(f"{root.removeprefix(CATALOG)}.{name}")
        return table.select(declared_schema(name).names) if name in DECLARED_DDL else table
    reader = spark.read
    if name in DECLARED_DDL:
        reader = reader.schema(declared_schema(name))
    return reader.parquet(table_path(root, name))


def load_found(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def date_range(column: str | Column, lo: dt.date, hi: dt.date) -> Column:
    """Inclusive date range as a plain predicate, so it is pushed to the scan."""
    c = F.col(column) if isinstance(column, str) else column
    return c.between(F.lit(lo), F.lit(hi))


def partition_scan(df: DataFrame, column: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows whose date column lies in ``[lo, hi]``; prunes partitions of partitioned tables."""
    return df.where(date_range(column, lo, hi))


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of a table's files, from the storage's listing alone."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
