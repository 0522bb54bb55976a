"""Pack tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.llm.tokens import LibraryEncoder

BLOCK_TOKENS = 1 << 22
MAX_COMBINATIONS = 20_000
SETTLED = 0.05
UNUSED = 0.1


class Piece(NamedTuple):
    """A stretch of one document: id, tokens before it, its ids (little-endian 32 bit), tokens of the document."""

    doc_id: int | None
    start: int
    ids: memoryview
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * tokens]),
                self._replace(ids=self.ids[4 * tokens:], start=self.start + tokens))


def size(piece: Piece) -> int:
    return len(piece.ids) // 4


def combinations_filling(counts: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Pairs and triples of present lengths that fill a window exactly; a fixed draw if there are very many."""
    present = np.flatnonzero(counts)
    first, second = (x.ravel() for x in np.meshgrid(present, present, indexing="ij"))
    third = window - first - second
    good = (first >= second) & (second >= third) & (third >= 0)
    first, second, third = first[good], second[good], third[good]
    good = (third == 0) | (counts[third] > 0)
    found = np.stack([first, second, third], axis=1)[good]
    if len(found) > MAX_COMBINATIONS:
        found = np.random.default_rng(0).permutation(found)[:MAX_COMBINATIONS]
    return [tuple(x for x in lengths if x) for lengths in found.tolist()]


def repeat_counts(found: list[tuple[int, ...]], counts: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram of lengths.

    Errors count in tokens, so long pieces, which fit in few combinations, go
    first. Each combination in turn takes its best value, until the values settle.
    """
    left, weight = counts.astype(float).tolist(), (np.arange(len(counts)) ** 2.0).tolist()
    scale = [sum(lengths.count(x) * weight[x] for x in lengths) for lengths in found]
    times, moved = [0.0] * len(found), float("inf")
    while moved > SETTLED * counts.sum():
        moved = 0.0
        for at, lengths in enumerate(found):
            slope = 0.0
            for x in lengths:
                slope += left[x] * weight[x]
            step = max(slope / scale[at], -times[at])
            if step:
                times[at] += step
                moved += abs(step)
                for x in lengths:
                    left[x] -= step
    return np.array(times)


def full_windows(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows filled exactly by whole pieces, and the pieces left over.

    Combinations are used as often as planned, rounded, or once if that is
    less; those planned not at all are left out. What remains is planned
    again, until a plan fills no window.
    """
    waiting, full, before = defaultdict(list), [], -1
    for piece in pieces:
        waiting[size(piece)].append(piece)
    while len(full) > before:
        before = len(full)
        counts = np.zeros(window + 1, np.int64)
        for x, some in waiting.items():
            counts[x] = len(some)
        found = combinations_filling(counts, window)
        times = repeat_counts(found, counts)
        for at in np.argsort(-times, kind="stable"):
            if times[at] < UNUSED:
                break
            need = Counter(found[at])
            for _ in range(max(1, round(times[at]))):
                if any(len(waiting[x]) < n for x, n in need.items()):
                    break
                full.append([waiting[x].pop() for x in found[at]])
    return full, [p for x in sorted(waiting, reverse=True) for p in waiting[x]]


def fill_by_cutting(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill windows one after the other, cutting the piece that crosses each end; the last open window is returned."""
    full, current, room = [], [], window
    for piece in pieces:
        while size(piece) >= room:
            head, piece = piece.cut(room)
            full.append([*current, head])
            current, room = [], window
        if piece.ids:
            current.append(piece)
            room -= size(piece)
    return full, current


def close_last(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Deal the last tokens to sequences whose lengths are powers of two, which need no padding."""
    while total := sum(map(size, pieces)):
        (head, *more), pieces = fill_by_cutting(pieces, 1 << (total.bit_length() - 1))
        yield head
        pieces = [p for group in more for p in group] + pieces


def pack(documents: Iterator[Piece], window: int) -> Iterator[list[Piece]]:
    """Sequences of pieces, planned for a few million tokens at a time."""
    def blocks() -> Iterator[list[Piece]]:
        block, tokens = [], 0
        for piece in documents:
            block.append(piece)
            tokens += size(piece)
            if tokens >= BLOCK_TOKENS:
                yield block
                block, tokens = [], 0
        yield block

    left: list[Piece] = []
    for block in blocks():
        short = left
        for piece in block:
            while size(piece) >= window:
                head, piece = piece.cut(window)
                yield [head]
            if piece.ids:
                short.append(piece)
        if short:
            full, rest = full_windows(short, window)
            yield from full
            full, left = fill_by_cutting(rest, window)
            yield from full
    yield from close_last(left)


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   window: int = 4096, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``window`` tokens.

    Combinations of two or three documents that fill a window exactly (at most
    20,000 at a time) are weighed against the histogram of lengths by non-negative
    least squares and used as often as it says. What is left is packed greedily
    and cut at the ends of windows. Each task packs the documents it reads; its last
    tokens go to sequences of a power of two, so nothing is padded.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids (binary, little-endian 32 bit), doc_tokens, sequence_id
    and offset in the sequence. Each document ends with ``end_id``; null texts
    count as empty and give that id only. Repeated rows are packed as often as
    they come. Other columns are ignored. ``tokenizer`` names a file in
    ``folder`` (default: the environment variable TOKENIZER_DIR).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LibraryEncoder.load(tokenizer, folder)
        end = np.array([end_id], "<u4").tobytes()

        def documents() -> Iterator[Piece]:
            for batch in batches:
                ids = encoder.encode(batch.column(1))
                for key, data in zip(batch.column(0).to_pylist(), ids):
                    yield Piece(key, 0, memoryview(data + end), len(data) // 4 + 1)

        number, rows, held = TaskContext.get().partitionId() << 33, [], 0
        for sequence in pack(documents(), window):
            offset = 0
            for piece in sequence:
                rows.append((piece.doc_id, piece.start, size(piece), bytes(piece.ids), piece.doc_tokens, number, offset))
                offset += size(piece)
            number, held = number + 1, held + offset
            if held > BLOCK_TOKENS // 4:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit(""))).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64())
                                       for n, c in zip(names, zip(*rows))], names)
