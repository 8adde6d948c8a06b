"""Source tables: declared schemas, readers and writers."""

from readership.sources.schemas import DECLARED_DDL, KPI_COLUMNS, SOURCES, declared_schema
from readership.sources.sinks import (
    read_table, refresh_partitions, replace_partitioned, replace_table, stored_partition_values,
)
from readership.sources.tables import date_range, load, load_found, partition_scan, table_path

__all__ = [
    "DECLARED_DDL", "KPI_COLUMNS", "SOURCES", "declared_schema", "date_range", "load",
    "load_found", "partition_scan", "table_path", "read_table", "refresh_partitions",
    "replace_partitioned", "replace_table", "stored_partition_values",
]
