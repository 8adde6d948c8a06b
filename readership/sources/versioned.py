"""Stored tables whose partitions are replaced in one step.

Every refresh writes its rows into a folder of its own and then adds one small file to the list of
versions. That file names the partitions which the refresh replaces, and only with it do they
change hands: readers see a refresh whole or not at all, and a run that stops before leaves the
table as it was. A partition can also be replaced by nothing. Refreshes of different partitions may
run at the same time. Folders of replaced partitions stay until the storage's own clean-up.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readership.sources.sinks import read_table, refresh_partitions


@dataclass(frozen=True)
class VersionedTable:
    """The table at ``path`` with the columns ``ddl``, partitioned by ``key``, which is never null."""

    path: str
    ddl: str
    key: str

    def _versions(self, spark: SparkSession) -> dict:
        """For each partition ever stored, the latest version: number, run and whether it has rows."""
        key = StructType.fromDDL(self.ddl)[self.key].dataType.simpleString()
        versions = read_table(spark, f"{self.path}/versions", f"key {key}, number bigint, filled boolean, run string")
        if versions is None:
            return {}
        return {r.key: r.last for r in versions.groupBy("key").agg(F.max(F.struct("number", "run", "filled")).alias("last")).collect()}

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.ddl)
        rows = spark.read.schema(f"{self.ddl}, run string").option("basePath", f"{self.path}/data").parquet(*folders)
        return rows.select(StructType.fromDDL(self.ddl).names)

    def refresh(self, rows: DataFrame, keys: list | None = None) -> str:
        """Replace partitions by ``rows`` and return the run, by which :meth:`read` finds these rows.

        The partitions of ``keys`` are replaced even if ``rows`` has nothing for them; without
        ``keys``, only those that ``rows`` holds.
        """
        spark, run = rows.sparkSession, uuid4().hex
        folder = f"{self.path}/data/run={run}"
        refresh_partitions(rows, folder, self.key)
        stored = read_table(spark, folder, self.ddl)
        filled = {r[0] for r in stored.select(self.key).distinct().collect()} if stored is not None else set()
        number = 1 + max((v.number for v in self._versions(spark).values()), default=0)
        replaced = [(key, number, key in filled) for key in sorted(filled | set(keys or []))]
        if replaced:
            kind = StructType.fromDDL(self.ddl)[self.key].dataType.simpleString()
            entries = spark.createDataFrame(replaced, f"key {kind}, number bigint, filled boolean")
            entries.coalesce(1).write.parquet(f"{self.path}/versions/run={run}")
        return run

    def read(self, spark: SparkSession, run: str | None = None) -> DataFrame:
        """The current rows, or those of one ``run``. Only folders of current partitions are read."""
        return self._rows(spark, [f"{self.path}/data/run={v.run}/{self.key}={key}" for key, v in self._versions(spark).items()
                                  if v.filled and run in (None, v.run)])

    def keys(self, spark: SparkSession) -> set:
        """Partitions that were stored, those without rows too."""
        return set(self._versions(spark))
