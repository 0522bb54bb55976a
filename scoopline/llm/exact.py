"""Exact duplicate documents by naming blocks of text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopline.llm.storage import stored

PLACE = ["doc_id", "version", "block"]


def _blocks(texts: DataFrame, size: int) -> DataFrame:
    """Cut each text into blocks of ``size`` bytes; an empty text is one empty block."""
    data = F.col("text").cast("binary")
    blocks = F.greatest(F.ceil(F.octet_length("text") / F.lit(size)), F.lit(1)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.substring(data, i * size + 1, F.lit(size)))
    return texts.select("doc_id", "version", blocks.alias("blocks"), F.posexplode(parts).alias("block", "content"))


def _named(rows: DataFrame) -> DataFrame:
    """Replace each content by a name: the first place (document, version, block) where it stands.

    Equal contents get equal names and different contents different names.
    Only what stands in several places is looked up; anything else is named
    by its own place.
    """
    place = F.struct(*PLACE)
    shared = (rows.groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places"))
              .where("places > 1").select("content", "first"))
    named = rows.join(stored(shared, "shared-blocks"), "content", "left")
    return stored(named.select(*PLACE, "blocks", F.coalesce("first", place).alias("name")), "block-names")


def _paired(names: DataFrame) -> DataFrame:
    """Join neighbouring names of a document into pairs; a last odd name is paired with null."""
    def side(odd: int) -> Column:
        return F.max(F.when(F.col("block") % 2 == odd, F.col("name")))

    half = F.floor(F.col("block") / 2).cast("int")
    return (names.groupBy("doc_id", "version", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"),
                          half.alias("next"))
            .agg(F.struct(side(0).alias("left"), side(1).alias("right")).alias("content"))
            .withColumnRenamed("next", "block"))


def text_identities(texts: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Give each (doc_id, version, text) row an ``identity`` that equal texts share and others do not.

    Blocks of text are named, then neighbouring names are paired and named
    again until each text has a single name. The identity is that name and
    the number of passes it took; passes grow with the logarithm of the
    longest text.
    """
    names, done, passes = _named(_blocks(texts, block_bytes)), [], 0
    longest = names.agg(F.max("blocks")).first()[0] or 1
    while True:
        done.append(names.where("blocks = 1")
                    .select("doc_id", "version", F.struct(F.lit(passes).alias("passes"), "name").alias("identity")))
        if longest == 1:
            return reduce(DataFrame.union, done).distinct()
        names, longest, passes = _named(_paired(names.where("blocks > 1"))), -(-longest // 2), passes + 1


def with_version(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``version``, a hash that tells apart rows that share an id but not a text."""
    return docs.withColumn("version", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find documents with equal texts; the one with the largest id is kept.

    Returns one row per input row: doc_id, version, keep_id, group_size, kept
    and text_sha256. A null text counts as empty. Rows that repeat both id
    and text are copies like any other, and one of them is kept. A null id
    is never chosen over another id. Other columns of ``docs`` are ignored;
    an empty table gives an empty result.
    """
    texts = with_version(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                     F.coalesce(F.col(text), F.lit("")).alias("text")))
    key = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("no_id"), "version"]
    rows = stored(texts.groupBy("doc_id", "version", F.sha2("text", 256).alias("text_sha256"))
                  .agg(F.count(F.lit(1)).alias("copies")), "text-rows")
    found = text_identities(texts)
    named = stored(rows.select("*", *key[:2]).join(found.select(*key, "identity"), ["id", "no_id", "version"]),
                   "text-identities")
    groups = named.groupBy("identity").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return (named.join(stored(groups, "text-groups"), "identity")
            .select("doc_id", "version", "keep_id", "group_size", "text_sha256", copy)
            .select("doc_id", "version", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))
