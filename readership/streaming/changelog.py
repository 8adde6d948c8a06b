"""Stateful streaming aggregates written as an append-only change log.

A streaming aggregation in update mode emits, per micro-batch, the keys whose values
changed. ``run_update_log`` writes those rows as the partition of the batch id (a
replayed batch rewrites its own partition, so nothing is counted twice) and
``ChangeLog.latest`` returns, for every key, the value from the latest batch that updated it.
``ChangeLog.compact`` stores those values after a run, so that later reads start from there
instead of from the first batch.
The per-batch cost follows the batch, not the history; the state store carries what
the aggregation needs to remember.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.sources.sinks import read_table
from readership.streaming.recount import BATCH, land_batch


@contextmanager
def session_conf(spark: SparkSession, key: str, value) -> Iterator[None]:
    """Set a session setting for the duration of a block (no change when ``value`` is None)."""
    if value is None:
        yield
        return
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def run_update_log(aggregate: DataFrame, changes: ChangeLog, checkpoint: str, state_partitions: int | None = None,
                   sort: str | None = None, compact: bool = True) -> None:
    """Run a streaming aggregation over all available input, appending each batch's updates.

    With ``sort``, each batch's rows are sorted by that column, so that reads of some of its values skip the rest.
    A log that is only read that way needs no compaction.

    ``state_partitions`` sets the number of state-store partitions when the checkpoint is
    first created (Spark keeps it for the life of the checkpoint); by default the
    session's ``spark.sql.shuffle.partitions`` is used.
    """
    def append(updated: DataFrame, batch_id: int) -> None:
        land_batch(updated, changes.path, batch_id, sort)

    spark = aggregate.sparkSession
    with session_conf(spark, "spark.sql.shuffle.partitions", state_partitions):
        query = (aggregate.writeStream.outputMode("update").foreachBatch(append)
                          .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()  # the query took over the setting when it started
    if compact:
        changes.compact(spark)


def last_batch(rows: DataFrame | None) -> int:
    """The highest batch number of stored rows, -1 if there are none."""
    last = rows.agg(F.max(BATCH)).first()[0] if rows is not None else None
    return -1 if last is None else last


@dataclass(frozen=True)
class ChangeLog:
    """The log at ``path`` with the columns ``ddl``: ``values`` by ``keys``."""

    path: str
    ddl: str
    keys: list[str]
    values: list[str]

    def _read(self, spark: SparkSession, path: str) -> DataFrame | None:
        return read_table(spark, path, f"{self.ddl}, {BATCH} long")

    def changed(self, spark: SparkSession, column: str, since: int) -> tuple[list, int]:
        """The values of ``column`` that batches after ``since`` have updated, and the last batch."""
        log = self._read(spark, self.path)
        if log is None:
            return [], since
        news = log.where(F.col(BATCH) > since)
        return sorted(r[0] for r in news.select(column).distinct().collect()), max(since, last_batch(news))

    def latest(self, spark: SparkSession, rows: Column | None = None) -> DataFrame:
        """For each key, the values written by the latest batch that updated it; on demand only of some ``rows``."""
        log, stored = self._read(spark, self.path), self._read(spark, f"{self.path}-compacted")
        if log is None:
            return spark.createDataFrame([], self.ddl)
        last = last_batch(stored)
        if last >= 0:
            log = log.where(F.col(BATCH) > last).unionByName(stored.where(F.col(BATCH) == last))
        if rows is not None:
            log = log.where(rows)
        return log.groupBy(*self.keys).agg(*[F.max_by(v, BATCH).alias(v) for v in self.values])

    def compact(self, spark: SparkSession) -> None:
        """Store the current values under the number of the last batch, unless they are already.

        Later reads start from there. Older files stay, but are not read again.
        """
        last = last_batch(self._read(spark, self.path))
        if last > last_batch(self._read(spark, f"{self.path}-compacted")):
            land_batch(self.latest(spark), f"{self.path}-compacted", last)
