"""Exactly-once incremental reports over file streams.

``RecountSink`` is a ``foreachBatch`` sink for reports with exact distinct counts, whose
state cannot be reduced to a running aggregate:

1. the micro-batch (after a per-report preparation) is written to a landing table as
   the partition of its batch id, sorted by the report key so Parquet statistics prune
   later reads by key; rewriting a batch id replaces its own files, so a batch replayed
   after a failure lands once;
2. the key values (days or weeks) the batch touched are read back from its partition;
3. the report is recounted from the landed rows of those keys;
4. the recounted rows are written to the result table as the partition of the batch id.
   Nothing stored earlier is rewritten, so a stop at any moment loses no rows; a read takes
   each key's rows from its latest batch.

Late rows are never dropped: they touch an older key, which is recounted. The stream's
checkpoint records which batches are committed, so a restarted query resumes with the
first uncommitted batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.session import shared_dir
from readership.sources.sinks import read_table, refresh_partitions

BATCH = "_batch"
FILLED = "_filled"


def land_batch(df: DataFrame, path: str, batch_id: int, key: str | None = None) -> None:
    """Write one micro-batch as the landing partition of ``batch_id`` (idempotent)."""
    out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if key is not None:
        out = out.sortWithinPartitions(key)
    refresh_partitions(out, path, BATCH)


def store_recount(spark: SparkSession, fresh: DataFrame, path: str, key: str, keys: list, batch_id: int) -> None:
    """Write the recounted rows of ``keys`` as the partition of their batch; older ones stay.

    A key without rows is stored as one row that says so, which hides its older rows.
    """
    touched = spark.createDataFrame([(k,) for k in keys], f"{key} {fresh.schema[key].dataType.simpleString()}")
    land_batch(touched.join(fresh.withColumn(FILLED, F.lit(True)), key, "left"), path, batch_id)


def latest_rows(stored: DataFrame, key: str) -> DataFrame:
    """The rows that each key's latest batch has stored."""
    newest = stored.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    return stored.join(newest, [key, BATCH]).where(F.col(FILLED)).drop(BATCH, FILLED)


class RecountSink:
    """Land each micro-batch, then recount the report keys it touched."""

    def __init__(self, land_path: str, result_path: str, key: str,
                 prepare: Callable[[DataFrame, int], DataFrame],
                 recount: Callable[[DataFrame, list], DataFrame]):
        self.land_path = land_path
        self.result_path = result_path
        self.key = key
        self.prepare = prepare
        self.recount = recount

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        prepared = self.prepare(batch, batch_id)
        schema = prepared.schema.add(BATCH, "long")
        land_batch(prepared, self.land_path, batch_id, self.key)
        landed = read_table(spark, self.land_path, schema)
        if landed is None:
            return
        touched = [r[0] for r in landed.where(F.col(BATCH) == F.lit(batch_id)).select(self.key).distinct().collect()
                   if r[0] is not None]
        if touched:
            scope = landed.drop(BATCH).where(F.col(self.key).isin(touched))
            store_recount(spark, self.recount(scope, touched), self.result_path, self.key, touched, batch_id)


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(sink)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def file_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream in arrival (modification time) order.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
