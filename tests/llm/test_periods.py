"""Runs of repeating words against a search that tries every period."""

import random

from scoopline.llm.periods import collapse_runs, find_runs


def _every_run(words, min_length, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            shorter = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(min_length, min_repeats * period) and not shorter:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts():
    pick = random.Random(4)
    for _ in range(300):
        words = []
        while len(words) < pick.randint(20, 150):
            part = pick.choices([b"a", b"b", b"c"][:pick.randint(1, 3)], k=pick.randint(1, 9))
            words += (part * pick.randint(1, 12))[:pick.randint(1, 70)]
        yield words


def test_find_runs():
    for words in _texts():
        for limits in ((24, 3), (6, 2), (10, 4)):
            assert find_runs(words, *limits) == _every_run(words, *limits)


def test_long_texts_of_one_word():
    assert find_runs([b"na"] * 100_000) == [(0, 100_000, 1)]


def test_collapse_runs(spark):
    texts = [" ".join(w.decode() for w in words) for words in list(_texts())[:50]]
    texts += ["la " * 30 + "end", "one\ttwo\n" * 12, "", None, " \n", "a b c", "ñ ñ " * 24, texts[0]]
    table = spark.createDataFrame([(None if i == 3 else i, t, 1, "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, runs int, collapsed string")
    found = collapse_runs(table.repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (row.text or "").encode().split()
        runs = _every_run(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    by_text = {row.text: row.collapsed for row in found}
    assert by_text["la " * 30 + "end"] == "la end" and by_text["one\ttwo\n" * 12] == "one two"
    assert collapse_runs(table.limit(0)).count() == 0
