"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.llm.storage import stored


def _reach(edges: DataFrame) -> DataFrame:
    """Add to each (node, peer) row the smallest node among the node and its peers.

    The minima are a table of their own, so that the join can split a node
    with very many peers over several tasks.
    """
    low = edges.groupBy("node").agg(F.min("peer").alias("low"))
    low = stored(low.select("node", F.least("node", "low").alias("low")), "component-minima")
    return edges.join(low, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("peer").alias("node"), F.col("node").alias("peer")))
    return (_reach(both).where("peer > node")
            .select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer"))
    near = _reach(down)
    moved = near.where("peer <> low").select(F.col("peer").alias("node"), F.col("low").alias("peer"))
    return moved.union(near.select("node", F.col("low").alias("peer"))).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label every node of an edge table (two long columns) with the smallest node it can reach.

    Returns (node, component) for nodes that have an edge to another node.
    Each pass hangs nodes onto the smallest node among their neighbours, first
    the larger ones, then the smaller ones, until every component is a star;
    the number of passes grows with the logarithm of its size. All state is
    in tables; the driver sees a row count and a checksum per pass.
    """
    src, dst = pairs.columns
    edges = stored(pairs.where(F.col(src) != F.col(dst))
                   .select(F.col(src).alias("node"), F.col(dst).alias("peer")), "component-edges")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "peer"))).first()
        if state == seen or state[0] == 0:
            return edges.withColumnRenamed("peer", "component")
        seen = state
        edges = stored(_small_star(stored(_large_star(edges), "component-large")), "component-small")
