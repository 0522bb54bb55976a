"""A language model over a whole corpus: word counts and a class-factored maximum-entropy model."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopline.llm.ngrams import word_hashes
from scoopline.llm.repeats import binary
from scoopline.llm.storage import stored
from scoopline.llm.windows import mix

CLASSES = 64
COMMON_WORDS = 1 << 17
OWN_LEAVES = 30_000
BRANCHES = 32
TABLE_ROWS = 1 << 18
PARTS = 16
TRAINER_TOKENS = 1 << 22
STEP_TOKENS = 1 << 11
RATE = 0.2
SMOOTH = 0.1
END = np.uint64(0x51ED270B0A1F3C77)
# Features at each level of the tree: 0 the word before, 1 the two words before, 2 the one before the last (a skip).
FEATURES = ((0, 1, 2), (0, 1), (0,))
_NODE = np.uint64(0x9E3779B97F4A7C15)
_ROW = np.uint64(0xC2B2AE3D27D4EB4F)
_ALL = np.ones(BRANCHES, np.float32)
_SPACE = np.array([b in b" \t\n\v\f\r" for b in range(256)])


class Tokens(NamedTuple):
    """Tokens of some texts in a row: word hash, class, context features, and where each text starts and its length."""

    words: np.ndarray
    classes: np.ndarray
    contexts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def read_tokens(texts: list[bytes]) -> Tokens:
    """Lower-cased words with one end token per text.

    A word's class comes from its last three letters. The context of a token
    is made of the word before it, both words before it, and the one before the last.
    """
    texts = [text.lower() for text in texts]
    hashes, sizes = word_hashes(texts)
    data = np.frombuffer(b"\n\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    last = np.flatnonzero(space[1:] & ~space[:-1])
    second = np.where(space[last - 1], 0, data[last - 1])
    third = np.where(second > 0, data[last - 2], 0)
    ending = data[last].astype(np.uint32) | second.astype(np.uint32) << 8 | third.astype(np.uint32) << 16
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)
    words, classes = np.full(len(hashes) + len(sizes), END), np.zeros(len(hashes) + len(sizes), np.int64)
    words[at], classes[at] = hashes, 1 + (ending * np.uint32(2654435769) >> 8) % (CLASSES - 1)
    starts = np.cumsum(sizes + 1) - sizes - 1
    before, skip = (np.append(np.zeros(n, np.uint64), words)[:len(words)] for n in (1, 2))
    before[starts], skip[starts], skip[starts[sizes > 0] + 1] = 0, 0, 0
    return Tokens(words, classes, np.stack([before, mix(before, skip), mix(skip, skip)]), starts, sizes + 1)


class Tree(NamedTuple):
    """Leaves of words. A common word may have its own; all other words of a class share one.

    ``words`` are common words in order, ``own`` their leaves (-1: that of the
    class), ``shared`` the leaf of each class, and ``bias`` the log share of every branch at every node.
    """

    words: np.ndarray
    own: np.ndarray
    shared: np.ndarray
    bias: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words among the common ones, and whether they are there."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return place, self.words[place] == words

    def leaves(self, place: np.ndarray, known: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each token, and whether it is the word's own."""
        own = np.where(known, self.own[place], -1) if len(self.own) else np.full(len(place), -1)
        return np.where(own < 0, self.shared[classes], own), own >= 0


def plant(words: np.ndarray, classes: np.ndarray, often: np.ndarray, tokens: np.ndarray) -> Tree:
    """A tree of three levels, from common words and the number of tokens of each class.

    Words of one class stand side by side, the more frequent ones first, so
    that the upper branches part words by their endings.
    """
    first = np.lexsort((words, -often))[:OWN_LEAVES]
    rest = tokens - np.bincount(classes[first], often[first], CLASSES)
    order = np.lexsort((np.append(-often[first], np.ones(CLASSES)), np.append(classes[first], np.arange(CLASSES))))
    leaf = np.empty(len(order), np.int64)
    leaf[order] = np.arange(len(order)) * BRANCHES ** 3 // len(order)
    own = np.full(len(words), -1)
    own[first] = leaf[:len(first)]
    size = np.zeros(BRANCHES ** 3)
    size[leaf] = np.append(often[first], np.maximum(rest, 0)) + 0.5
    levels = [size.reshape(BRANCHES ** level, BRANCHES, -1).sum(axis=2) for level in range(3)]
    share = np.concatenate([x / np.maximum(x.sum(axis=1, keepdims=True), 0.5) for x in levels])
    return Tree(words, own, leaf[len(first):], np.log(np.maximum(share, 1e-35)).astype(np.float32))


def path(leaves: np.ndarray) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
    """Features, node and branch taken at each level on the way to the leaves."""
    yield FEATURES[0], np.zeros_like(leaves), leaves >> 10
    yield FEATURES[1], 1 + (leaves >> 10), leaves >> 5 & 31
    yield FEATURES[2], 33 + (leaves >> 5), leaves & 31


def table_rows(features: np.ndarray, node: np.ndarray) -> list[np.ndarray]:
    """Rows of the weight table for each feature at a node."""
    key = node.astype(np.uint64) * _NODE
    return [((feature ^ key) * _ROW >> np.uint64(46)).astype(np.int64) for feature in features]


def leaf_chances(weights: np.ndarray, bias: np.ndarray, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Log10 probability of each leaf in its context."""
    total, every = np.zeros(len(leaves)), np.arange(len(leaves))
    for features, node, branch in path(leaves):
        out = bias.take(node, axis=0)
        for row in table_rows(contexts[list(features)], node):
            out += weights.take(row, axis=0)
        total += out[every, branch]
        np.exp(out, out=out)
        total -= np.log(out @ _ALL)
    return total / np.log(10)


def _learn_step(weights: np.ndarray, past: np.ndarray, seen: np.ndarray, bias: np.ndarray, contexts: np.ndarray,
                leaves: np.ndarray) -> None:
    """One gradient step, smaller for rows already moved much; of tokens that share a row, the last one moves it."""
    every = np.arange(len(leaves))
    for features, node, branch in path(leaves):
        rows = table_rows(contexts[list(features)], node)
        before = [weights.take(row, axis=0) for row in rows]
        slope = bias.take(node, axis=0)
        for values in before:
            slope += values
        np.exp(slope, out=slope)
        slope *= (-1 / (slope @ _ALL))[:, None]
        slope[every, branch] += 1
        size = np.einsum("ij,ij->i", slope, slope) / BRANCHES
        for row, values in zip(rows, before):
            moved = past[row] + size
            past[row] = moved
            seen[row] += 1
            weights[row] = values + slope * (RATE / np.sqrt(moved))[:, None]


def count_words(texts: DataFrame) -> DataFrame:
    """Count every word: word (hash), class and n. Batches are counted before they are shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = read_tokens(binary(batch.column("text")))
            words, first, count = np.unique(tokens.words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(tokens.classes[first].astype(np.int32)), pa.array(count)],
                ["word", "class", "n"])

    found = texts.select("text").mapInArrow(run, "word long, class int, n long")
    return found.groupBy("word").agg(F.max("class").alias("class"), F.sum("n").alias("n"))


def train_weights(texts: DataFrame, tree: Tree, n_tokens: int) -> np.ndarray:
    """Weights of hashed word features, learned from all texts.

    Every task takes gradient steps on the texts it reads. A row of the table
    is then averaged over the tasks, each weighing as much as it moved the row; parts of
    the table are merged in tasks of their own. Tasks read some million tokens each, so that what they
    send stays in proportion to the texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tree)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        weights, seen = np.zeros((TABLE_ROWS, BRANCHES), np.float32), np.zeros(TABLE_ROWS, np.float32)
        past = np.full(TABLE_ROWS, 1e-2, np.float32)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                tokens = read_tokens(binary(batch.column("text").slice(begin, 1000)))
                leaves, _ = tree.leaves(*tree.find(tokens.words.view(np.int64)), tokens.classes)
                for at in range(0, len(leaves), STEP_TOKENS):
                    part = slice(at, at + STEP_TOKENS)
                    _learn_step(weights, past, seen, tree.bias, tokens.contexts[:, part], leaves[part])
        if seen.any():
            for part, (values, times) in enumerate(zip(np.split(weights, PARTS), np.split(seen, PARTS))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([values.astype(np.float16).tobytes()]),
                     pa.array([times.tobytes()])], ["part", "weights", "seen"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, weights, seen in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                times = np.frombuffer(seen.as_buffer(), np.float32)
                values = np.frombuffer(weights.as_buffer(), np.float16).reshape(-1, BRANCHES) * times[:, None]
                if part in total:
                    total[part][0] += values
                    total[part][1] += times
                else:
                    total[part] = [values, times.copy()]
        for part, (values, times) in total.items():
            mean = (values / np.maximum(times, 1)[:, None]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([mean.tobytes()])],
                                             ["part", "weights"])

    found = (texts.select("text").coalesce(max(1, -(-n_tokens // TRAINER_TOKENS)))
             .mapInArrow(learn, "part int, weights binary, seen binary").repartition(PARTS, "part")
             .mapInArrow(merge, "part int, weights binary").collect())
    table = b"".join(r["weights"] for r in sorted(found, key=lambda r: r["part"]))
    return np.frombuffer(table or bytes(2 * TABLE_ROWS * BRANCHES), np.float16).reshape(TABLE_ROWS, BRANCHES)


def _common(counts: DataFrame) -> tuple[int, pa.Table]:
    """The smallest count that at most ``COMMON_WORDS`` words reach, and those words with class and count."""
    level = F.floor(F.log2("n") * 8).cast("int")
    least, room = 1 << 62, COMMON_WORDS
    for row in sorted(counts.groupBy(level.alias("level")).agg(
            F.min("n").alias("least"), F.count(F.lit(1)).alias("words")).collect(), key=lambda r: -r["level"]):
        if row.words > room:
            break
        least, room = row.least, room - row.words
    return least, counts.where(F.col("n") >= least).select("word", "class", "n").toArrow().sort_by("word")


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``train`` holds.

    Words are leaves of a tree. A token's probability is the product of the
    branches taken, each a softmax over hashed features of the words before:
    single words, pairs and skips. The 30,000 most frequent words have leaves of their own;
    others share the leaf of their class, and in it have a share by their count
    (0.1 is added to each; one unseen word per class has count zero). Counts
    of common words are sent to all tasks; the rest meet their counts in a join.

    Returns one row per input row: doc_id, n_tokens (words and one end),
    n_known (tokens with a count), train_tokens, base_score (word counts
    alone) and score. Null texts count as empty and have an end token only.
    Repeated rows count each time. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       train.alias("train"))
    learned = rows.where("train")
    counts = stored(count_words(learned), "word-counts")
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        tokens[r["class"]], kinds[r["class"]] = r["n"], r["words"]
    least, common = _common(counts)
    words, classes, often = (common.column(c).to_numpy() for c in ("word", "class", "n"))
    tree = plant(words, classes, often, tokens)
    own = tree.own >= 0
    rest = tokens - np.bincount(classes[own], often[own], CLASSES)
    rest_size = np.log10(rest + SMOOTH * (kinds - np.bincount(classes[own], minlength=CLASSES) + 1))
    shared = docs.sparkSession.sparkContext.broadcast((
        tree, train_weights(learned, tree, int(tokens.sum())), np.append(np.log10(often + SMOOTH), 0), rest_size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights, log_count, rest_size = shared.value
        weights = weights.astype(np.float32)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                read = read_tokens(binary(part.column("text")))
                words = read.words.view(np.int64)
                place, known = tree.find(words)
                leaves, own = tree.leaves(place, known, read.classes)
                counted = np.where(known, log_count[place], np.log10(SMOOTH))
                score = np.where(own, 0, counted - rest_size[read.classes])
                for begin in range(0, len(words), STEP_TOKENS):
                    some = slice(begin, begin + STEP_TOKENS)
                    score[some] += leaf_chances(weights, tree.bias, read.contexts[:, some], leaves[some])
                rare = np.add.reduceat(~known, read.starts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(read.sizes), pa.array(read.sizes - rare),
                     *(pa.array(np.add.reduceat(x, read.starts)) for x in (counted, score)),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, rare)).astype(np.int32)),
                                              pa.array(words[~known]))],
                    ["doc_id", "n_tokens", "n_common", "counted", "score", "rare"])

    found = rows.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_common long, counted double, score double, rare array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    seen = (found.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"),
                                F.sum(F.log10(F.col("n") + SMOOTH) - F.log10(F.lit(SMOOTH))).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    whole = float(np.log10(tokens.sum() + SMOOTH * (kinds.sum() + 1)))
    return found.join(seen, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(tokens.sum())).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * whole).alias("base_score"), (F.col("score") + more).alias("score"))
