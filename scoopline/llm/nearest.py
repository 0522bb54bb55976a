"""Exact search for the vectors with the largest inner products, block by block."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoopline.llm.storage import stored
from scoopline.llm.vectors import matrix

BLOCK_ROWS = 512
SHARD_NUMBERS = 1 << 21
SLICE_NUMBERS = 1 << 22
LONG = (1 << 63) - 1


class Block(NamedTuple):
    """Some vectors that stand next to each other, with the extremes of every component."""

    ids: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray


def ranged_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Cut vectors into blocks of similar ones: ids, and values row by row.

    Vectors are ordered by their strongest component, so a block's extremes
    lie close together there. The id is part of the order, so that very many
    equal vectors are spread over several ranges.
    """
    strongest = F.array_max(F.transform("values", lambda x, i: F.struct(
        F.abs(x.cast("double")).alias("size"), F.signum(x).alias("sign"), i.alias("at"))))
    order = ["strongest.at", "strongest.sign", "strongest.size", "id"]
    ranges = vectors.withColumn("strongest", strongest).repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("id").to_numpy()]), pa.array([matrix(part.column("values"), width).ravel()])],
                    ["ids", "values"])

    return ranges.select("id", "values").mapInArrow(cut, "ids array<long>, values array<long>")


def best_in_blocks(query: np.ndarray, own: int, blocks: list[Block], bounds: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors; blocks are scored by falling bound until none can add to them."""
    ids, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
    for at in np.argsort(-bounds, kind="stable"):
        full = len(scores) == k
        if full and bounds[at] < scores[-1]:
            break
        found = blocks[at].rows @ query
        good = np.flatnonzero((blocks[at].ids != own) & ((found >= scores[-1]) if full else True))
        if len(good):
            ids, scores = np.append(ids, blocks[at].ids[good]), np.append(scores, found[good])
            order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))[:k]
            ids, scores = ids[order], scores[order]
    return ids, scores


def _answers(ids: np.ndarray, queries: np.ndarray, blocks: list[Block], k: int) -> pa.RecordBatch:
    """The best vectors of some blocks for each query."""
    low, high = np.stack([b.low for b in blocks]), np.stack([b.high for b in blocks])
    largest = max(-float(low.min()), float(high.max())) * max(-float(queries.min()), float(queries.max()))
    kind = float if abs(largest) * queries.shape[1] < 1 << 53 else object  # a double would round larger sums
    low, high, queries = (x.astype(kind) for x in (low, high, queries))
    blocks, rows = [b._replace(rows=b.rows.astype(kind)) for b in blocks], []
    for own, query in zip(ids, queries):
        bounds = np.maximum(low * query, high * query).sum(axis=1)
        found, scores = best_in_blocks(query, own, blocks, bounds, k)
        rows.append((np.full(len(found), own), found, np.clip(scores, -LONG - 1, LONG).astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["query_id", "id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, found without scoring all of them.

    Both tables have ``id`` (long) and ``values`` (array of long). Vectors are
    stored in blocks of similar ones. For each query, the extremes of a block's
    components bound its scores; blocks are scored by falling bound until the
    bound lies under the k-th best score. Every cell of a grid of some blocks and
    some queries is a piece of work of limited size.

    Returns query_id, rank (from 1), id and score. Ties go to the smaller id,
    and there are fewer than ``k`` rows only if there are fewer vectors. A
    query's own id is never among its results. Scores are exact; those beyond a
    long count as the largest long. Vectors that are null or hold nulls, and
    rows without an id, take no part; shorter vectors count as ending in zeros.
    Rows that repeat an id are found each by itself, but ask once, with the
    smallest vector. Other columns are ignored.
    """
    whole = "id is not null and not exists(values, x -> x is null)"
    vectors, queries = (df.select(F.col("id").cast("long").alias("id"), F.col("values").cast("array<long>")
                                  .alias("values")).where(whole) for df in (vectors, queries))
    queries = stored(queries.groupBy("id").agg(F.min("values").alias("values")), "search-queries")
    n_queries, widest_query = queries.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    n, widest = vectors.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    width = max(widest or 0, widest_query or 0, 1)
    shards = -(-n * width // SHARD_NUMBERS) or 1
    slices = -(-n_queries * width // SLICE_NUMBERS) or 1

    def spread(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.select(F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
                            F.lit(own == "slice").alias("asks"), "ids", "values")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, blocks = None, []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("shard", "slice", "asks")))
            for at, (shard, part, asks) in enumerate(keys):
                if cell != (shard, part):
                    cell, blocks = (shard, part), []
                ids = batch.column("ids")[at].values.to_numpy()
                rows = batch.column("values")[at].values.to_numpy().reshape(len(ids), width)
                if not asks:
                    blocks.append(Block(ids.copy(), rows.copy(), rows.min(axis=0), rows.max(axis=0)))
                elif blocks:
                    yield _answers(ids, rows, blocks, k)

    blocks = stored(ranged_blocks(vectors, width), "search-blocks")
    cells = spread(blocks, "shard", shards, "slice", slices).unionByName(
        spread(ranged_blocks(queries, width), "slice", slices, "shard", shards))
    found = stored(cells.repartition(min(shards * slices, 1 << 15), "shard", "slice")
                   .sortWithinPartitions("shard", "slice", "asks")
                   .mapInArrow(search, "query_id long, id long, score long"), "search-results")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
