"""Bulk copy of the order database to an external relational database, and reading it back.

Tables are written parents first (the order of ``tables.TABLE_ORDER``), so
that foreign keys in the target database hold after every step. Reads use
a numeric key column and bounds to split the query into parallel ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..tables import TABLE_ORDER
from .tables_io import TableStore


def write_database(store: TableStore, url: str, properties: dict[str, str], schema: str | None = None,
                   mode: str = "append", batch_size: int = 10000, writers: int | None = None) -> list[str]:
    """Write every table of ``store`` to ``url``; returns the tables written, in order."""
    written = []
    for table in TABLE_ORDER:
        df = store.read(table)
        if writers:
            df = df.coalesce(writers)
        target = f"{schema}.{table}" if schema else table
        (df.write.mode(mode).option("batchsize", batch_size)
         .jdbc(url, target, properties=properties))
        written.append(table)
    return written


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], key: str,
               lower: int, upper: int, partitions: int) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric column ``key``."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
