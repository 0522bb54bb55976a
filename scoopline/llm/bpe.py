"""Byte-pair encoding in linear time, and decoding by table."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.llm.tokens import Remembered, tokenizer_path
from scoopline.llm.windows import ragged

SPACE = r"\p{White_Space}"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                      rf"|{SPACE}+(?=\Z|{SPACE})|{SPACE}+")
#: A blank between white space, or at the end after white space: there, words can't be encoded one by one.
MOST_PAIRS = 1 << 21
LONG_GAP = regex.compile(rf"{SPACE} (?:{SPACE}|\Z)")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class BytePairs:
    """A byte-level vocabulary with its merges.

    Encoding walks the text once. All tokens that stand in it are found by an
    Aho-Corasick automaton; the longest one at the current place is taken if
    merging would keep it apart from the token before it, else the next
    shorter one. Where none fits, the token before is shortened.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        ids = {bytes(letters[c] for c in token).decode("latin-1"): n
               for token, n in content["model"]["vocab"].items() if token not in self.special}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (bytes(letters[c] for c in part).decode("latin-1") for part in pair)
            self.rank[ids[left], ids[right]] = rank
            self.halves.setdefault(ids[left + right], (ids[left], ids[right]))
        self.automaton = ahocorasick.Automaton()
        for token, n in ids.items():
            self.automaton.add_word(token, (len(token), n))
        self.automaton.make_automaton()
        self.length = {n: len(token) for token, n in ids.items()}
        self.shorter = {n: next((ids[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in ids), None)
                        for token, n in ids.items()}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.pieces, self.words = Remembered(), Remembered()
        tokens = {n: token.encode("latin-1") for token, n in ids.items()}
        tokens |= {n: text.encode() for text, n in self.special.items()}
        table = [tokens.get(n, b"") for n in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in table])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(table), np.uint8)

    @staticmethod
    @lru_cache(maxsize=2)
    def load(name: str, folder: str | None) -> BytePairs:
        return BytePairs(tokenizer_path(name, folder))

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that once ended (1) or began (0) this one while it was merged, and the merge that used each up."""
        known = self.edges.get((token, side))
        if known is None:
            known = [(token, float("inf"))]
            if token in self.halves:
                half, until = self.halves[token][side], self.rank[self.halves[token]]
                known += [(half, until), *self._edge(half, side)[1:]]
            self.edges[token, side] = known
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging a text made of two tokens never joins them.

        Merges run by rank, from the left. A pair across the border is merged
        if its rank comes before both of its sides are used up.
        """
        known = self.apart.get((left, right))
        if known is None:
            rank, right_edge = self.rank, self._edge(right, 0)
            known = True
            for a, until in self._edge(left, 1):
                for b, other in right_edge:
                    merge = rank.get((a, b))
                    if merge is not None and merge < until and merge <= other:
                        known = False
            if len(self.apart) > MOST_PAIRS:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def _encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece whose letters are bytes (Latin-1)."""
        longest = [0] * len(piece)
        for end, (length, token) in self.automaton.iter(piece):
            longest[end - length + 1] = token  # a later end means a longer token
        token, whole, apart, lengths = longest[0], len(piece), self.apart, self.length
        closed, out, at = set(), [], 0
        while True:
            end = at + lengths[token]
            if end not in closed and (not out or apart.get((out[-1], token)) or self.stay_apart(out[-1], token)):
                out.append(token)
                if end == whole:
                    return out
                at, token = end, longest[end]
                continue
            token = self.shorter[token]
            while token is None:
                closed.add(at)
                token = out.pop()
                at -= lengths[token]
                token = self.shorter[token]

    def _encode_text(self, text: str) -> bytes:
        if not any(mark in text for mark in self.special):
            return b"".join(map(self._piece, SPLIT.findall(text)))
        return b"".join(np.array([self.special[part]], "<i4").tobytes() if part in self.special else
                        b"".join(map(self._piece, SPLIT.findall(part))) for part in self.special_split.split(text))

    def _piece(self, piece: str) -> bytes:
        known = self.pieces.get(piece)
        if known is None:
            ids = self._encode_piece(piece if piece.isascii() else piece.encode().decode("latin-1"))
            known = pack(f"<{len(ids)}i", *ids)
            self.pieces.tidy()
            self.pieces.learn(piece, known)
        return known

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; words are remembered with the blank before them."""
        if LONG_GAP.search(text):
            return np.frombuffer(self._encode_text(text), "<i4")
        first, *words = text.split(" ")
        known = self.words
        known.tidy()
        for word in set(words):
            if word not in known:
                known.learn(word, self._encode_text(" " + word))
        return np.frombuffer(self._encode_text(first) + b"".join(map(known.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, fetched through the table of their offsets."""
        return self.bytes[ragged(self.starts[ids], self.sizes[ids])].tobytes()


def encode_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                     folder: str | None = None) -> DataFrame:
    """Token ids of every document, and the text decoded from them.

    Returns one row per input row: doc_id, ids (array of int) and decoded.
    A null text counts as empty and has no ids. Special tokens written out
    in a text become those tokens. Repeated rows are encoded each time;
    other columns are ignored. ``tokenizer`` names a byte-level vocabulary file in
    ``folder`` (default: the environment variable TOKENIZER_DIR).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs.load(tokenizer, folder)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [pairs.encode(t) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                decoded = [pairs.decode(i).decode("utf-8", "replace") for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32())),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit(""))).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
