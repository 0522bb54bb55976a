"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in few bits;
linked documents form components. Only distinct fingerprints are compared, so
thousands of copies of one text cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopline.llm.components import connected_components
from scoopline.llm.storage import stored

SLICE = 50_000
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: each bit is the majority of that bit over the hashes of all word shingles.

    Words are cut at ASCII white space and A-Z count as a-z. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SLICE):
        count = min(SLICE, total - at)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, count), repeat(SEED)), "<u8", count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """One row per document: its id and its fingerprint as a signed long (column ``simhash``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                      for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "simhash"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc_id long, simhash long")


def block_masks(max_bits: int, spare: int = 3, within: int = -1) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` bits agree under at least one.

    The 64 bits (or those set in ``within``) are cut into ``max_bits + spare``
    blocks. At most ``max_bits`` blocks can differ, so some ``spare`` blocks
    are equal; each mask covers one choice of ``spare`` blocks.
    """
    bits = [1 << k for k in range(64) if within >> k & 1]
    blocks = [sum(map(int, part)) for part in np.array_split(np.array(bits, object), max_bits + spare)]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keyed(prints: DataFrame, masks: Column) -> DataFrame:
    """One row per fingerprint and mask: the mask and the fingerprint's bits under it."""
    rows = prints.select("*", F.explode(masks).alias("mask"))
    return rows.withColumn("bits", F.col("simhash").bitwiseAND(F.col("mask")))


def _within(blocks: DataFrame, keys: list[str], max_bits: int) -> DataFrame:
    """Verified pairs of fingerprints that share a block."""
    left = blocks.select(*keys, F.col("simhash").alias("src"))
    right = blocks.select(*keys, F.col("simhash").alias("dst"))
    return (left.join(right, keys)
            .where((F.col("src") < F.col("dst"))
                   & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
            .select("src", "dst"))


def close_pairs(prints: DataFrame, max_bits: int, crowded: int = 1000) -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints, src below dst, that differ in at most ``max_bits`` bits.

    Fingerprints meet in blocks of equal bits and are then compared. A block
    of over ``crowded`` fingerprints is cut into blocks once more by the bits
    in which its members still differ. That leaves about ten free bits, so no
    task compares more than a few thousand fingerprints with each other.
    """
    masks = block_masks(max_bits)
    finer = F.create_map(*[x for m in masks for x in (
        F.lit(_signed(m)), F.array(*[F.lit(_signed(n)) for n in block_masks(max_bits, within=~m)]))])
    blocks = stored(_keyed(prints.select("simhash"), F.array(*[F.lit(_signed(m)) for m in masks])), "simhash-blocks")
    sizes = blocks.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = stored(blocks.join(stored(sizes, "simhash-block-sizes"), ["mask", "bits"]), "simhash-shared-blocks")
    split = _keyed(sized.where(F.col("size") > crowded)
                   .select("simhash", F.col("mask").alias("outer_mask"), F.col("bits").alias("outer_bits")),
                   finer[F.col("outer_mask")])
    return (_within(sized.where(F.col("size") <= crowded), ["mask", "bits"], max_bits)
            .union(_within(split, ["outer_mask", "outer_bits", "mask", "bits"], max_bits)).distinct())


def simhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, simhash (signed long) and
    component_id, the smallest doc_id of the component. Null texts count as
    empty and share fingerprint zero; repeated rows are returned as often as
    they came. Rows with a null id get a fingerprint and a component, but never name one
    unless the component has no other id (then component_id is null). Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs, doc_id, text, shingle), "simhash")
    distinct = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    labels = connected_components(close_pairs(distinct, max_bits))
    named = distinct.join(labels, distinct.simhash == labels.node, "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = stored(named.join(smallest, "component").select("simhash", "component_id"), "simhash-members")
    return prints.join(member, "simhash").select("doc_id", "simhash", "component_id")
