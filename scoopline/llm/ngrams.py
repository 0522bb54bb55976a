"""Hashed word and character n-grams of texts, and linear scores over them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import xxhash

from scoopline.llm.windows import chunks, mix

BUCKETS = 1 << 18
KINDS = 5
_PAD = b"\0" * 4
_HASH = np.uint32(2654435769)
_PATTERNS, _SIZES = 1, 16  # reserved buckets


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (cut at ASCII white space) in a row, and words per text."""
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum()), sizes


def segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that are not empty, and where they start."""
    rows = np.flatnonzero(sizes)
    return rows, (np.cumsum(sizes) - sizes)[rows]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)) | np.uint64(32)


def features(texts: list[bytes], hashes: np.ndarray,
             sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams: kind, buckets, and the rows they belong to with the start of each row's part.

    Kinds: three and four characters (UTF-8 bytes), words, pairs of words,
    and how words repeat the three before them. Bucket 0 stands for nothing.
    """
    padded = np.fromiter(map(len, texts), np.int64, len(texts)) + len(_PAD)
    data = np.frombuffer(_PAD.join([*texts, b""]), np.uint8)
    ends = np.cumsum(padded)
    for begin, end, _ in chunks(padded, 0):
        part = np.zeros(end - begin + 3, np.uint32)
        part[:len(data[begin:end + 3])] = data[begin:end + 3]
        real = part[:-3] > 0
        three = part[:-3] | part[1:-2] << np.uint32(8) | part[2:-1] << np.uint32(16)
        first, last = np.searchsorted(ends, [begin, end - 1], "right")
        rows = np.arange(first, last + 1)
        starts = np.maximum((ends - padded)[rows] - begin, 0)
        for kind, grams in enumerate((three, three | part[3:] << np.uint32(24))):
            yield kind, ((grams * _HASH) >> np.uint32(14)) * real, rows, starts
    rows, starts = segments(sizes)
    if len(rows):
        yield 2, _bucket(mix(hashes, hashes)), rows, starts
        after = np.append(hashes[1:], np.uint64(0))
        after[starts[1:] - 1] = 0
        yield 3, _bucket(mix(hashes, after)), rows, starts
        position = np.arange(len(hashes)) - np.repeat(starts, sizes[rows])
        pattern = np.full(len(hashes), _PATTERNS)
        for back in (1, 2, 3):
            pattern[back:] += (hashes[back:] == hashes[:-back]) * (position[back:] >= back) << (back - 1)
        yield 4, pattern, rows, starts


def totals(texts: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """N-grams of each kind per text, at least 1."""
    characters = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.maximum(np.stack([characters, characters, sizes, sizes, sizes], axis=1), 1)


def size_buckets(sizes: np.ndarray) -> np.ndarray:
    """A bucket for the number of words, by powers of two."""
    return _SIZES + np.minimum(np.log2(sizes + 1).astype(int), 15)


def linear_scores(texts: list[bytes], weights: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum over kinds of the mean weight of a text's n-grams, plus the weight of its size."""
    sums = np.zeros((len(texts), KINDS))
    for kind, buckets, rows, starts in features(texts, hashes, sizes):
        sums[rows, kind] += np.add.reduceat(weights[buckets], starts, dtype=np.float64)
    return (sums / totals(texts, sizes)).sum(axis=1) + weights[size_buckets(sizes)]


def sparse_rows(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct buckets and their values, such that values times weights give the linear score."""
    hashes, sizes = word_hashes(texts)
    share = 1 / totals(texts, sizes)
    parts: list[list[tuple[np.ndarray, np.ndarray]]] = [
        [(np.array([b]), np.ones(1))] for b in size_buckets(sizes)]
    for kind, buckets, rows, starts in features(texts, hashes, sizes):
        for row, own in zip(rows, np.split(buckets, starts[1:])):
            found, count = np.unique(own[own > 0], return_counts=True)
            parts[row].append((found.astype(np.int64), count * share[row, kind]))
    out = []
    for part in parts:
        found, place = np.unique(np.concatenate([p[0] for p in part]), return_inverse=True)
        out.append((found, np.bincount(place, np.concatenate([p[1] for p in part]), len(found))))
    return out
