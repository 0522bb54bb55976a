"""Named corpus jobs ``job(spark, folder)`` over the tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopline.llm.bpe import encode_documents
from scoopline.llm.exact import exact_duplicates
from scoopline.llm.language_model import score_texts
from scoopline.llm.nearest import nearest_vectors
from scoopline.llm.packing import pack_documents
from scoopline.llm.passages import remove_repeated_passages
from scoopline.llm.periods import collapse_runs
from scoopline.llm.personal import find_personal_data
from scoopline.llm.quality import fit_embeddings, fit_logistic, learn, score_documents
from scoopline.llm.simhash import simhash_components
from scoopline.llm.suffixes import remove_repeated_strings
from scoopline.llm.vectors import finite, whole_numbers
from scoopline.llm.whitening import whiten_vectors


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 3-word SimHash fingerprints are linked by at most 2 differing bits."""
    found = simhash_components(_documents(spark, folder), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays, and how many copies there are."""
    found = exact_duplicates(_documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left after removing passages of 50 words that an earlier document has."""
    found = remove_repeated_passages(_documents(spark, folder), min_words=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def string_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left after removing strings of 200 bytes that also stand elsewhere."""
    found = remove_repeated_strings(_documents(spark, folder), min_bytes=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; one row per piece of a document."""
    pieces = pack_documents(_documents(spark, folder), "word_bpe_49k.json", window=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of what form and checksum prove, and all spans."""
    found = find_personal_data(_documents(spark, folder).select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s["end"])), ",")

    certain = F.filter("spans", lambda s: s.certain)
    kinds = F.transform(certain, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def encode_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-pair ids of every document and of the text decoded from them."""
    found = encode_documents(_documents(spark, folder), "byte_bpe_50k.json")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counting rules and a calibrated n-gram model decide which documents are worth keeping."""
    docs = _documents(spark, folder)
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"), fit_logistic)
    found = score_documents(docs.select("doc_id", "text"), model, with_counts=True)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("score") >= 0.5)).alias("kept"), "score")


def _fold(folds: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document by learned embeddings; a fifth of the labels is never learned from."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn(docs, labels.where(_fold(5) != 0), fit_embeddings)
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents is never learned from."""
    found = score_texts(_documents(spark, folder), _fold(10) != 0)
    return found.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def _vectors(spark: SparkSession, folder: str, scale: int, offset: int = 0) -> DataFrame:
    """Usable rows of ``embeddings`` with their components as whole numbers."""
    found = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite(F.col("embedding")))
    return found.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), scale, offset).alias("values"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = _vectors(spark, folder, 1024)
    found = nearest_vectors(vectors, vectors.where("id % 100 = 0"), k=10)
    return found.withColumnRenamed("id", "vec_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector, one row each."""
    found = whiten_vectors(_vectors(spark, folder, 64, 1_000_000), components=32)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select(F.col("id").alias("vec_id"), "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document, its runs of repeating words, the one that repeats most often, and digests of runs and text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    most = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), most.alias("most")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
