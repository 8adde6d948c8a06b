"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.session import shared_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """The column as text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's checkpoint folder and read it from there.

    Later uses neither recompute it nor depend on the executors that made it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return batch.column(batch.schema.get_field_index(column)).to_pylist()


def encoded(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8."""
    return batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one holds about ``most_bytes``, or a single row beyond it."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
