"""Find stretches of text in which the same words come round again and again."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoopline.llm.repeats import binary, word_units
from scoopline.llm.rows import add_columns
from scoopline.llm.windows import span_hashes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def texts_with_repeats(units: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the texts in which some ``length`` words stand twice (rarely also others, by a hash collision)."""
    if len(units) < length:
        return np.empty(0, np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    inside = row[:len(row) - length + 1] == row[length - 1:]
    hashes = span_hashes(units, (length,))[length][inside] >> np.uint64(16)
    keys = np.sort(row[:len(inside)][inside].astype(np.uint64) << np.uint64(48) | hashes)
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)).astype(np.int64)


def sorted_suffixes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes so ordered that those with a common start are neighbours, and how many units neighbours share."""
    n, size = len(units), 1
    ranks = [np.unique(units, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() < n - 1:
        after = np.append(ranks[-1][size:] + 1, np.zeros(min(size, n), np.int64))
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        size *= 2
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 2, -1, -1):
        rank = np.append(ranks[level], -1)
        step = (rank[left] == rank[right]).astype(np.int64) << level
        left += step
        right += step
    return order, left - order[:-1]


def new_neighbours(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of positions that become neighbours as classes of suffixes unite, and the units they share.

    Classes unite by falling length of the common start, down to ``least``.
    Each keeps its positions in order; the smaller class moves into the larger.
    Pairs may come up again at a length under what they share.
    """
    classes: dict[int, list[int]] = {}
    at = np.flatnonzero(shared >= least)
    at = at[np.argsort(-shared[at], kind="stable")]
    edges = zip(shared[at].tolist(), order[at].tolist(), order[at + 1].tolist())
    owner: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := owner.setdefault(x, x)) != x:
            owner[x] = owner[up]
            x = up
        return x

    for common, group in groupby(edges, key=lambda edge: edge[0]):
        moved = []
        for _, one, other in group:
            small, large = sorted((find(one), find(other)), key=lambda x: len(classes.setdefault(x, [x])))
            positions = classes[large]
            for position in classes.pop(small):
                insort(positions, position)
                moved.append(position)
            owner[small] = large
        for position in moved:
            positions = classes[find(position)]
            here = bisect_left(positions, position)
            if here:
                yield positions[here - 1], position, common
            if here + 1 < len(positions):
                yield position, positions[here + 1], common


def find_runs(words: list[bytes], min_length: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of a text, by start and then period.

    The first words of a run come again one period later. Those two places are
    neighbours among all places that start with the same words, so every run
    shows up when they become neighbours.
    """
    number: dict[bytes, int] = {}
    units = [number.setdefault(word, len(number)) for word in words]
    n, starts = len(units), {}
    if n < min_length:
        return []
    for one, other, common in new_neighbours(*sorted_suffixes(np.array(units)), least_shared(min_length, min_repeats)):
        period, end = other - one, other + common
        long_enough = common + period >= max(min_length, min_repeats * period)
        if long_enough and (end == n or units[end] != units[end - period]):
            starts[period, end] = min(one, starts.get((period, end), one))
    return sorted(((start, end - start, period) for (period, end), start in starts.items()),
                  key=lambda run: (run[0], run[2]))


def least_shared(min_length: int, min_repeats: int) -> int:
    """Words that the shortest run shares with itself one period later."""
    longest = min_length // min_repeats
    return min(min_length - longest, (min_repeats - 1) * (longest + 1))


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, each run cut down to its first period."""
    if found:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        words = compress(words, kept)
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """Add two columns to ``docs``: ``runs``, and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of at least ``min_length`` words that repeats its first
    ``period`` words at least ``min_repeats`` times (2 or more), the last time
    perhaps in part; it is as long, and its period as short, as can be. Runs
    have start (number of the first word, from 0), length and period, all in
    words, which are cut at ASCII white space. Runs may overlap, and each is
    found in the text as it came. Null and empty texts have no runs and
    collapse to an empty text. Rows are judged one by one, so repeated rows and
    all other columns pass through; columns named runs or collapsed are replaced.
    """
    least = least_shared(min_length, min_repeats)

    def compute(texts: pa.Array) -> list[pa.Array]:
        data = [t or b"" for t in binary(texts)]
        repeating = set(texts_with_repeats(*word_units(data), least).tolist())
        runs, collapsed = [], []
        for row, words in enumerate(t.split() for t in data):
            found = find_runs(words, min_length, min_repeats) if row in repeating else []
            runs.append([dict(zip(RUN.names, run)) for run in found])
            collapsed.append(collapse(words, found))
        return [pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.string())]

    return add_columns(docs, text, "runs array<struct<start:long,length:long,period:long>>, collapsed string", compute)
