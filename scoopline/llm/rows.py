"""Add computed columns to a table of texts without naming its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_columns(docs: DataFrame, text: str, schema: str, compute: Callable[[pa.Array], list[pa.Array]],
                group: int = 1000) -> DataFrame:
    """Append the columns of ``schema``, computed from groups of texts; columns of the same names are replaced.

    All other columns travel in one struct, so their names don't matter.
    """
    added = StructType.fromDDL(schema)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in added.names]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), group):
                part = batch.slice(at, group)
                yield pa.RecordBatch.from_arrays([part.column("row"), *compute(part.column("text"))],
                                                 ["row", *added.names])

    return rows.mapInArrow(run, StructType([rows.schema["row"], *added.fields])).select("row.*", *added.names)
