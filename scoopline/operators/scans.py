"""Skew-safe ordered computations within groups.

A plain ``Window.partitionBy(key)`` sends every row of one key to one task.
When a single branch or order may hold a third of all rows, that task
becomes the whole job. These helpers range-partition by ``(key, order)``
instead, so a hot key is split over many tasks, compute the ordered value
inside each partition, and stitch partitions together with a small table
of per-partition offsets (one row per key and partition).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_PID = "_scan_pid"


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _split(df: DataFrame, keys: list[str], order: list[str], n: int | None) -> DataFrame:
    """Deal rows into ranges and number the ranges.

    The result is stored: range boundaries are sampled anew each time a plan
    runs, so ranks and offsets must be computed from one and the same split.
    """
    parts = _partitions(df, n)
    return cut_lineage(df.repartitionByRange(parts, *[F.col(c) for c in keys + order])
                       .withColumn(_PID, F.spark_partition_id()), "scan-ranges")


def _with_offsets(rows: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-range values to the rows of each key and range; null keys are keys like any other."""
    match = [*keys, _PID]
    right = offsets.withColumnsRenamed({c: f"_right_{c}" for c in match})
    same = reduce(lambda x, y: x & y, [rows[c].eqNullSafe(right[f"_right_{c}"]) for c in match])
    return rows.join(right, same).drop(*[f"_right_{c}" for c in match])


def rank_within(df: DataFrame, keys: list[str], order: list[str], rank_col: str = "rank",
                size_col: str | None = None, n: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key, by ``order``.

    Equal order values get distinct consecutive positions. With
    ``size_col`` the group size is added too. Rows with equal keys and order
    values may land in either order, which never changes the value at a
    position.
    """
    split = _split(df, keys, order, n)
    local = Window.partitionBy(*keys, _PID).orderBy(*order)
    numbered = split.withColumn("_local_rank", F.row_number().over(local))
    counts = numbered.groupBy(*keys, _PID).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*keys)))
    cols = [*keys, _PID, "_offset"] + ([size_col] if size_col else [])
    out = _with_offsets(numbered, offsets.select(*cols), keys)
    return (out.withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("long"))
            .drop("_local_rank", "_offset", _PID))


def exact_medians(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Median of each of the columns ``values`` per key, nulls left out.

    The median of an even number of values is the mean of the middle two.
    """
    tall = df.unpivot(keys, values, "_measure", "_value").filter("_value is not null")
    ranked = rank_within(tall, [*keys, "_measure"], ["_value"], rank_col="_rank", size_col="_size")
    middle = ranked.filter("_rank between (_size + 1) div 2 and _size div 2 + 1")
    return middle.groupBy(*keys).agg(*(F.avg(F.when(F.col("_measure") == v, F.col("_value"))).alias(v) for v in values))


def running_max_before(df: DataFrame, keys: list[str], order: list[str], value: str,
                       out_col: str, n: int | None = None) -> DataFrame:
    """Add the largest ``value`` among rows of the same key strictly earlier by ``order``.

    Null when there is no earlier row. Each row's ``order`` values must be
    unique within its key.
    """
    split = _split(df, keys, order, n)
    local = (Window.partitionBy(*keys, _PID).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    with_local = split.withColumn("_local_max", F.max(value).over(local))
    part_max = split.groupBy(*keys, _PID).agg(F.max(value).alias("_part_max"))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.withColumn("_carry", F.max("_part_max").over(before)).drop("_part_max")
    out = _with_offsets(with_local, carry, keys)
    return (out.withColumn(out_col, _greatest_nullable(F.col("_local_max"), F.col("_carry")))
            .drop("_local_max", "_carry", _PID))


def _greatest_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))
