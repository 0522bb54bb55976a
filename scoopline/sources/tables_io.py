"""The order database as a folder of Parquet snapshots, one folder per table.

Each write produces new segment folders and never overwrites a path that a
running plan reads. A table's snapshots are numbered files in its folder
``_snapshots``, each with the list of its segment folders; the last one
counts. An append adds a segment (cost grows with the batch, not the table)
and an overwrite starts a new list. Rows are counted while they are written,
and the list has the count of each segment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..tables import DATABASE_SCHEMAS
from .files import names_in, read_text, write_new


def write_counted(table: DataFrame, path: str) -> int:
    """Write a table as Parquet to a new folder; returns its number of rows, counted on the way."""
    seen = Observation()
    table.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return seen.get["rows"]


def save_tables(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Write each table to ``<root>/<name>``, which must be new; returns the number of rows of each."""
    return {name: write_counted(table, f"{root.rstrip('/')}/{name}") for name, table in tables.items()}


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _snapshots(self, table: str) -> list[int]:
        return sorted(int(name) for name in names_in(self.spark, f"{self.root}/{table}/_snapshots") if name.isdigit())

    def segments(self, table: str) -> dict[str, int]:
        """Segment folders of the last snapshot and the number of rows in each."""
        found = self._snapshots(table)
        if not found:
            return {}
        listed = read_text(self.spark, f"{self.root}/{table}/_snapshots/{found[-1]}").splitlines()
        return {name: int(rows) for name, rows in map(str.split, listed)}

    def read(self, table: str) -> DataFrame:
        segs = [f"{self.root}/{table}/{name}" for name in self.segments(table)]
        schema = DATABASE_SCHEMAS[table]
        if not segs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*segs)

    def _write_segment(self, table: str, df: DataFrame) -> dict[str, int]:
        name = f"seg-{uuid.uuid4().hex[:12]}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in DATABASE_SCHEMAS[table].fields]
        return {name: write_counted(df.select(*cols), f"{self.root}/{table}/{name}")}

    def _publish(self, table: str, segs: dict[str, int]) -> None:
        number = max(self._snapshots(table), default=0) + 1
        write_new(self.spark, f"{self.root}/{table}/_snapshots/{number}",
                  "\n".join(f"{name} {rows}" for name, rows in segs.items()))

    def reset(self, tables=None) -> None:
        """Make every table (or the given ones) empty, keeping its declared schema."""
        for t in tables or DATABASE_SCHEMAS:
            self._publish(t, self._write_segment(t, self.spark.createDataFrame([], DATABASE_SCHEMAS[t])))

    def overwrite(self, table: str, df: DataFrame) -> None:
        self._publish(table, self._write_segment(table, df))

    def append(self, table: str, df: DataFrame) -> int:
        """Add rows to a table; returns how many."""
        added = self._write_segment(table, df)
        self._publish(table, self.segments(table) | added)
        return sum(added.values())

    def rows(self, table: str) -> int:
        """Number of rows, as counted when they were written."""
        return sum(self.segments(table).values())
