"""Token ids of texts, remembered per word."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoopline.llm.windows import ragged

REMEMBERED_BYTES = 1 << 27
END_MARK = "</w>"
PUNCTUATION = ".,;:!?*%$&#"
AT_ONCE = 1000  # words; the library's results take about a kilobyte each


def tokenizer_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """Ids of words, as bytes. All are forgotten once they take about ``REMEMBERED_BYTES``, so long words don't pile up."""

    room = REMEMBERED_BYTES

    def learn(self, word: str, ids: bytes) -> bytes:
        self.room -= 2 * len(word) + len(ids) + 200
        self[word] = ids
        return ids

    def tidy(self) -> None:
        """Make room; call it when no remembered word is needed any more."""
        if self.room < 0:
            self.clear()
            self.room = REMEMBERED_BYTES


class LibraryEncoder:
    """Ids by the tokenizers library, for tokenizers that mark the ends of words and part letters from punctuation.

    Each distinct word is encoded once and remembered, up to a bound on memory.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for token, n in vocabulary.items() if token.endswith(END_MARK)]] = True
        self.known = Remembered()

    @staticmethod
    @lru_cache(maxsize=2)
    def load(name: str, folder: str | None) -> LibraryEncoder:
        return LibraryEncoder(tokenizer_path(name, folder))

    def _each(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(words[at:at + AT_ONCE], add_special_tokens=False):
                yield pack(f"<{len(found)}I", *found.ids)

    def _letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of letters only: many are encoded as one text and parted at the marked ends."""
        for at in range(0, len(words), AT_ONCE):
            some = words[at:at + AT_ONCE]
            joined, = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(joined.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                data = ids.tobytes()
                yield from (data[4 * a:4 * b] for a, b in zip([0, *ends.tolist()], ends.tolist()))
            else:  # a letter whose lower case is not one letter
                yield from self._each(some)

    def _remember(self, words: list[str]) -> None:
        """Encode new words; punctuation after a word of letters is encoded apart."""
        known, letters, rest, joined = self.known, set(), set(), []
        for word in words:
            core = word.rstrip(PUNCTUATION)
            if core.isalpha() and (core.isascii() or core.lower().isalpha()):
                letters.add(core)
                if core != word:
                    rest.add(word[len(core):])
                    joined.append((word, core))
            else:
                rest.add(word)
        letters, rest = ([word for word in some if word not in known] for some in (letters, rest))
        for words, found in ((letters, self._letters(letters)), (rest, self._each(rest))):
            for word, ids in zip(words, found):
                known.learn(word, ids)
        for word, core in joined:
            known.learn(word, known[core] + known[word[len(core):]])

    def encode(self, texts: pa.Array, group: int = 2000) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        for at in range(0, len(texts), group):
            part = texts.slice(at, group)
            # Capitals make no difference, unless they keep a text from spelling a special token.
            part = pc.if_else(pc.match_substring(part, "<|"), part, pc.ascii_lower(part))
            words = pc.ascii_split_whitespace(part)
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            self.known.tidy()
            self._remember([word for word in distinct if word not in self.known])
            own = [self.known[word] for word in distinct]
            sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
            codes = coded.indices.to_numpy()
            ids = np.frombuffer(b"".join(own), "<u4")[ragged((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
            ends = np.append(0, np.cumsum(sizes[codes]))[np.append(0, np.cumsum(words.value_lengths()))]
            for begin, end in zip(ends[:-1], ends[1:]):
                yield ids[begin:end].tobytes()
