"""Fingerprints of fixed-length windows over a sequence of 64-bit units.

Units are hashed words or single bytes. A window's fingerprint is built by
doubling (1, 2, 4, ... units), so that its cost does not depend on the window
length. Every window also has an anchor: the smallest fingerprint among the
shorter spans inside it. Equal windows have equal anchors wherever they stand,
and neighbouring windows mostly share theirs, so a run of windows with one
anchor can be looked up as one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FIRST = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(32)
CHUNK = 1 << 16


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One fingerprint from two, order kept."""
    out = left * _FIRST
    out ^= out >> _SHIFT
    out += right
    out *= _SECOND
    return out


def span_hashes(units: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """Fingerprints of all spans of each length; entry i covers units[i:i + length]."""
    out: dict[int, np.ndarray | None] = {n: None for n in lengths}
    done = dict.fromkeys(lengths, 0)
    power, size = units, 1
    while True:
        for n in lengths:
            if n & size:
                so_far, at = out[n], done[n]
                out[n] = power if so_far is None else mix(so_far[:max(len(power) - at, 0)], power[at:])
                done[n] = at + size
        if size * 2 > max(lengths):
            return out
        power, size = mix(power[:-size], power[size:]), size * 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def windows(units: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and anchor of every window of ``length`` units; anchors span ``seed`` units.

    The third array tells whether the anchor stands right at the window's start.
    """
    hashes = span_hashes(units, (length, seed))
    anchors = sliding_min(hashes[seed], length - seed + 1)
    return hashes[length], anchors, hashes[seed][:len(anchors)] == anchors


def runs(fingerprints: np.ndarray, anchors: np.ndarray, at_start: np.ndarray,
         breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group neighbouring windows with one anchor: first window, count, fingerprint of all they cover.

    A run ends at ``breaks`` and where the anchor's first place leaves the
    window, so that text which repeats itself gives a run for each repetition.
    A run is shorter than a window, so its first and last window cover all
    of it and their fingerprints stand for its whole content.
    """
    change = np.empty(len(anchors), bool)
    change[:1] = True
    np.not_equal(anchors[1:], anchors[:-1], out=change[1:])
    change[1:] |= at_start[:-1]
    change[breaks] = True
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(anchors)))
    content = mix(mix(fingerprints[first], fingerprints[first + count - 1]), count.astype(np.uint64))
    return first, count, content


def chunks(lengths: np.ndarray, overlap: int) -> Iterator[tuple[int, int, int]]:
    """Cut concatenated sequences into pieces of about ``CHUNK`` units that fit the processor's cache.

    Yields begin, end and read end. Pieces hold whole sequences where they
    can. A longer sequence is cut at fixed distances from its start; its
    pieces read ``overlap`` units more, so that each window is in one piece.
    """
    ends, total = np.cumsum(lengths), int(np.sum(lengths))
    begin = 0
    while begin < total:
        whole = np.searchsorted(ends, begin + CHUNK, "right")
        end = int(ends[whole - 1]) if whole and ends[whole - 1] > begin else begin + CHUNK
        yield begin, end, end if end in ends[whole - 1:whole] else min(end + overlap, total)
        begin = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[k], starts[k] + 1, ... of each k, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(np.sum(lengths))) + np.repeat(starts - before, lengths)
