"""Small hand-made inputs for the edge-case tests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from readership.sources.schemas import DECLARED_DDL

D = dt.date


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DECLARED_DDL[name])


def write_root(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write hand-made tables as ``<folder>/<name>.parquet``; every other source is empty."""
    for name in DECLARED_DDL:
        table(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
