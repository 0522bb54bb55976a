"""Quality of documents: counting rules, a calibrated linear model, and learned embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopline.llm.ngrams import BUCKETS, linear_scores, segments, sparse_rows, word_hashes
from scoopline.llm.repeats import binary
from scoopline.llm.rows import add_columns
from scoopline.llm.windows import span_hashes

Rows = list[tuple[np.ndarray, np.ndarray]]
REPEAT_WINDOW = 5
_SPACES = b" \t\n\v\f\r"
_IN_WORD = np.array([b not in _SPACES and b & 0xC0 != 0x80 for b in range(256)])
_SYMBOL = np.array([b in b"#*$%&|<>" for b in range(256)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(rows: Rows, labels: np.ndarray, epochs: int = 12, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Logistic regression by adaptive stochastic gradient steps, calibrated on every fifth row."""
    weights, past = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    order, held = np.random.default_rng(0), np.arange(len(rows)) % 5 == 0
    for _ in range(epochs):
        for k in order.permutation(np.flatnonzero(~held)):
            at, value = rows[k]
            slope = (labels[k] - sigmoid(weights[at] @ value)) * value
            past[at] += slope ** 2
            weights[at] += rate * slope / np.sqrt(past[at])
    scale, shift = _calibrate(np.array([weights[at] @ value for (at, value), h in zip(rows, held) if h]), labels[held])
    return weights * scale, shift


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn scores into log odds, fitted with softened labels."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    spread = scores.std() + 1e-9
    inputs = np.stack([scores / spread, np.ones(len(scores))], axis=1)
    found = np.zeros(2)  # from even odds the steps do not run away
    for _ in range(50):
        chance = sigmoid(inputs @ found)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        found += np.linalg.solve(bend, inputs.T @ (target - chance))
    return found[0] / spread, found[1]


def fit_embeddings(rows: Rows, labels: np.ndarray, size: int = 8, epochs: int = 8,
                   rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Vectors of n-grams, averaged per document, under a softmax over two classes.

    Vectors and output layer are learned together by stochastic gradient
    descent, with smaller steps for n-grams seen often. As the average is
    linear, what remains of a vector for scoring is its difference in log odds.
    """
    random = np.random.default_rng(0)
    vectors, past = random.normal(0, 0.1, (BUCKETS, size)), np.full(BUCKETS, 1e-8)
    output, bias = random.normal(0, 0.5, (size, 2)), np.zeros(2)
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            at, value = rows[k]
            document = value @ vectors[at]
            logits = document @ output + bias
            odds = np.exp(logits - logits.max())
            error = np.eye(2)[int(labels[k])] - odds / odds.sum()
            back = output @ error
            past[at] += value ** 2 * (back @ back)
            vectors[at] += np.outer(rate * value / np.sqrt(past[at]), back)
            output += rate / 10 * np.outer(document, error)
            bias += rate / 10 * error
    return vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]


def learn(docs: DataFrame, labels: DataFrame, fit: Callable[[Rows, np.ndarray], tuple[np.ndarray, float]],
          doc_id: str = "doc_id", text: str = "text", label: str = "quality", use: Column | None = None,
          max_rows: int = 3000) -> tuple[np.ndarray, float]:
    """Fit a model of ``label`` (0 or 1) on at most ``max_rows`` labelled documents, half of each class.

    The sample is drawn by a hash of the id, so it is the same at each run.
    Its classes may be mixed otherwise than all labels; the bias makes up for
    that, so a score means the same chance however many labels there are.
    ``use`` restricts the labels to learn from. Without labels of both
    classes the model gives every document the only class seen, or 1.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("id").isNotNull() & (F.lit(True) if use is None else use))
    half = max_rows // 2
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    undrawn = float(np.log(max(sizes.get(1, 0), half) / max(sizes.get(0, 0), half)))
    drawn = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(half)
             for value in (0, 1)]
    sample = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        F.broadcast(drawn[0].union(drawn[1])), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        table = pa.Table.from_batches(parts).sort_by("id")
        marks = table.column("label").to_numpy()
        if len(set(marks)) < 2:
            weights, bias = np.zeros(BUCKETS), 20.0 if marks[0] else -20.0
        else:
            texts = table.column("text").cast(pa.binary()).to_pylist()
            rows = [row for at in range(0, len(texts), 100) for row in sparse_rows(texts[at:at + 100])]
            weights, bias = fit(rows, marks)
            bias += undrawn
        weights[0] = 0
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()]), pa.array([float(bias)])],
                                         ["weights", "bias"])

    found = sample.select("id", "text", "label").repartition(1).mapInArrow(run, "weights binary, bias double").first()
    if found is None:
        return np.zeros(BUCKETS, np.float32), 20.0
    return np.frombuffer(found.weights, np.float32), found.bias


def text_counts(texts: list[bytes], hashes: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Counts that the rules look at, per text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    rows, starts = segments(np.fromiter(map(len, texts), np.int64, len(texts)))
    word_chars, symbols = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    if len(rows):
        word_chars[rows] = np.add.reduceat(_IN_WORD[data], starts, dtype=np.int64)
        symbols[rows] = np.add.reduceat(_SYMBOL[data], starts, dtype=np.int64)
    lines = [[line for line in text.split(b"\n") if line and not line.isspace()] for text in texts]
    return {"n_words": sizes, "word_chars": word_chars, "n_symbols": symbols,
            "n_dup_lines": np.array([len(own) - len(set(own)) for own in lines], np.int64),
            "n_repeat_words": _repeated_words(hashes, sizes)}


def _repeated_words(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Words in windows of five words that stand twice or more in their text."""
    out = np.zeros(len(sizes), np.int64)
    if len(hashes) < REPEAT_WINDOW:
        return out
    prints = span_hashes(hashes, (REPEAT_WINDOW,))[REPEAT_WINDOW]
    row = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(row[:len(prints)] == row[REPEAT_WINDOW - 1:])
    own = prints[inside] ^ (row[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ranked = np.sort(own)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if len(twice):
        near = np.minimum(np.searchsorted(twice, own), len(twice) - 1)
        covered = np.zeros(len(hashes), bool)
        for k in range(REPEAT_WINDOW):
            covered[inside[twice[near] == own] + k] = True
        out += np.bincount(row[covered], minlength=len(sizes))
    return out


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def score_documents(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text",
                    with_counts: bool = False) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row, and the counts of the rules if asked for.

    Null texts count as empty and get a score like any short text; repeated
    rows get equal scores. Columns of ``docs`` with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        weights, bias = shared.value
        texts = [t or b"" for t in binary(column)]
        hashes, sizes = word_hashes(texts)
        counts = text_counts(texts, hashes, sizes) if with_counts else {}
        return [*(pa.array(counts[c]) for c in COUNTS if with_counts),
                pa.array(sigmoid(linear_scores(texts, weights, hashes, sizes) + bias))]

    names = COUNTS if with_counts else []
    return add_columns(docs, text, "".join(f"{name} long, " for name in names) + "score double", compute)
