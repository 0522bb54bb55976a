"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir) and works on what the stage
before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopline.llm.exact import exact_duplicates, with_version
from scoopline.llm.packing import pack_documents
from scoopline.llm.personal import find_personal_data
from scoopline.llm.quality import fit_embeddings, learn, score_documents
from scoopline.llm.simhash import simhash_components
from scoopline.llm.storage import stored

MIN_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score, learned from the table ``labels``, reaches ``MIN_QUALITY``."""
    model = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), fit_embeddings)
    packed = docs.select(F.struct("*").alias("doc"), "text")
    return score_documents(packed, model).where(F.col("score") >= MIN_QUALITY).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("version").alias("text_version"))
    packed = with_version(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    same = packed["doc_id"].eqNullSafe(kept["id"]) & (packed["version"] == kept["text_version"])
    return (packed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "version"]).select("doc.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that SimHash links.

    Rows are told apart by a hash of id and text, so different texts under one
    id, or without an id, are judged each on its own. The smallest hash stays.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text", F.xxhash64("doc_id", "text").alias("row"))
    found = simhash_components(rows, doc_id="row", shingle=3, max_bits=2)
    dropped = found.where("doc_id > component_id").select(F.col("doc_id").alias("row"))
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and correct the number of characters."""
    found = find_personal_data(docs)
    new = {"text": F.col("masked"), "n_chars": F.char_length("masked").cast("long")}
    return found.select(*(new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens; one row per piece of a document."""
    return pack_documents(docs, "word_bpe_49k.json", window=4096, end_id=2)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
