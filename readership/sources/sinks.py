"""Writing report tables.

* ``replace_table``        - replace a whole table.
* ``replace_partitioned``  - replace a whole table, partitioned by a column.
* ``refresh_partitions``   - replace only the partitions present in the data; other
  stored partitions survive and empty data changes nothing (dynamic overwrite).
* ``read_table``           - read a stored table, if there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def replace_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def replace_partitioned(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(column).parquet(path))


def refresh_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite the partitions of ``columns`` that ``df`` holds and keep all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns).parquet(path))


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a stored table, or ``None`` when nothing has been stored there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def stored_partition_values(spark: SparkSession, path: str, column: str) -> set:
    """Values of partition ``column`` already stored at ``path`` (reads file listings only)."""
    df = read_table(spark, path)
    if df is None or column not in df.columns:
        return set()
    return {r[0] for r in df.select(column).distinct().collect()}
