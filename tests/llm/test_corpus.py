"""Corpus operators against brute force, on small made-up rows with odd cases among them."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoopline.llm.bpe import BytePairs, encode_documents
from scoopline.llm.exact import exact_duplicates
from scoopline.llm.language_model import CLASSES, TABLE_ROWS, leaf_chances, plant, score_texts
from scoopline.llm.packing import Piece, combinations_filling, full_windows, pack_documents, repeat_counts
from scoopline.llm.passages import remove_repeated_passages
from scoopline.llm.personal import find_personal_data, find_spans, luhn, mod97
from scoopline.llm.quality import fit_embeddings, fit_logistic, learn, score_documents
from scoopline.llm.simhash import block_masks, close_pairs, fingerprint, simhash_components
from scoopline.llm.suffixes import remove_repeated_strings
from scoopline.llm.tokens import Remembered

SCHEMA = "doc_id long, text string, version string, `a.b` int, spans int"


def _texts():
    """Documents with copies, near copies, shared passages, self-repeats, and empty, null and long texts."""
    pick = random.Random(3)
    words = ["the", "Of", "salt", "river", "ñandú", "stone", "moon", "light,", "over", "und"]
    sentence = lambda n: " ".join(pick.choices(words, k=n))
    shared = sentence(70)
    texts = [sentence(n) for n in (1, 4, 60, 200, 5000)] + ["", None, "\n ", "na " * 300]
    texts += [f"{sentence(20)} {shared} {sentence(20)}" for _ in range(6)] + [shared] * 3
    return texts + [texts[3] + " end", texts[3], texts[3]]


@pytest.fixture(scope="module")
def rows():
    numbered = list(enumerate(_texts()))
    return [(i, t) for i, t in numbered] + [numbered[3], (5, "another text under a used id"), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, none):
    copies = Counter(t or "" for _, t in rows)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(copies)
    largest = {t or "": max(i for i, u in rows if (u or "") == (t or "") and i is not None)
               for i, t in rows if i is not None}
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): t for t in copies}
    for r in got:
        text = by_hash[r.text_sha256]
        assert (r.group_size, r.keep_id) == (copies[text], largest.get(text))
    assert exact_duplicates(none).count() == 0


def test_simhash_components(docs, rows, none):
    prints = [fingerprint((t or "").encode(), 3) for _, t in rows]
    label = {p: p for p in prints}
    for _ in prints:
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
    smallest = {}
    for (i, _), p in zip(rows, prints):
        smallest[label[p]] = min((x for x in (i, smallest.get(label[p])) if x is not None), default=None)
    want = Counter((i, smallest[label[p]]) for (i, _), p in zip(rows, prints))
    assert Counter((r.doc_id, r.component_id) for r in simhash_components(docs).collect()) == want
    assert simhash_components(none).count() == 0


def test_crowded_blocks_lose_no_pair(spark):
    pick = random.Random(1)
    prints = {pick.getrandbits(20) for _ in range(400)} | {pick.getrandbits(64) for _ in range(100)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "simhash long")
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(r) for r in close_pairs(table, 2, crowded=10).collect()} == want
    assert len(block_masks(2)) == 10


def test_repeated_passages(docs, rows, none):
    own = [(i if i is not None else 1 << 62, (t or "").split()) for i, t in rows]
    first = {}
    for i, w in sorted(own, key=lambda x: x[0]):
        for p in range(len(w) - 49):
            first.setdefault(tuple(w[p:p + 50]), i)
    want = Counter()
    for i, w in own:
        gone = {k for p in range(len(w) - 49) if first[tuple(w[p:p + 50])] < i for k in range(p, p + 50)}
        want[" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)] += 1
    got = remove_repeated_passages(docs, min_words=50).collect()
    assert Counter((r.text, r.n_words, r.n_removed) for r in got) == want
    assert remove_repeated_passages(none).count() == 0


def test_repeated_strings(docs, rows, none):
    own = [(t or "").encode() for _, t in rows]
    count = Counter(b[p:p + 200] for b in own for p in range(len(b) - 199))
    want = Counter()
    for b in own:
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if count[b[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        runs = len([part for part in bytes(gone).split(b"\0") if part])
        want[bytes(c for c, g in zip(b, gone) if not g), sum(gone), runs] += 1
    got = remove_repeated_strings(docs, min_bytes=200).collect()
    assert Counter((bytes(r.content), r.n_removed, r.n_spans) for r in got) == want
    assert remove_repeated_strings(none).count() == 0


@pytest.fixture(scope="module")
def alike(spark):
    """Texts without an id whose 32-bit hashes are equal, each with a passage that an earlier document has."""
    lines = spark.range(200_000).select(F.concat_ws(" ", F.col("id"), F.repeat(F.lit("ab "), (F.col("id") % 9).cast("int") + 1),
                                                    F.lit(" ".join(f"w{i}" for i in range(60)))).alias("text"))
    groups = lines.groupBy(F.hash("text")).agg(F.collect_list("text").alias("texts")).where("size(texts) > 1")
    texts = [t for r in groups.collect() for t in r.texts]
    assert texts
    rows = [(1, " ".join(f"w{i}" for i in range(60))), *((None, t) for t in texts)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_texts_without_an_id_stay_apart(alike):
    own = sorted(len(r.text.split()) for r in alike.collect() if r.doc_id is None)
    found = remove_repeated_passages(alike).where("doc_id is null").collect()
    assert sorted(r.n_words for r in found) == own and {r.n_removed for r in found} == {60}
    found = remove_repeated_strings(alike, min_bytes=200).where("doc_id is null").collect()
    assert all(r.n_spans == 1 and r.n_removed >= 229 and len(r.content) + r.n_removed == r.n_bytes for r in found)


def test_odd_numbers():
    # Addresses and numbers made up for the test.
    text = "0" * 5000 + ".1.1.1 and " + "0" * 5000 + "256.1.1.1"
    assert [(kind, end) for kind, _, end, _, _ in find_spans(text)] == [("ip", 5006)]
    many = "10.0.0.1 212-555-0100 call +1 212 555 0100;\n" * 50_000
    began = time.perf_counter()
    assert Counter(s[0] for s in find_spans(many)) == {"ip": 50_000, "phone": 100_000}
    assert time.perf_counter() - began < 20


def test_personal_data(docs, none):
    # Addresses, numbers and accounts made up for the test.
    text = ("a.b@c.de+f@g.hi 300.1.1.1 10.0.0.1, 4111 1111 1111 1111 and +1 (212) 555-0100, "
            "bank DE89 3704 0044 0532 0130 00, call 212-555-0100 not 212-555-0199000")
    assert [(k, text[a:b]) for k, a, b, _, _ in find_spans(text)] == [
        ("email", "a.b@c.de"), ("email", "+f@g.hi"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"), ("iban", "DE89 3704 0044 0532 0130 00"), ("phone", "212-555-0100")]
    assert luhn("4111111111111111") and not luhn("4111111111111112") and mod97("GB82 WEST 1234 5698 7654 32")
    found = find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "version", "a.b", "spans", "masked"]
    assert found.count() == docs.count() and find_personal_data(none).count() == 0


@pytest.mark.parametrize("text, want", [  # numbers made up for the test
    ("4111111111111111 12/27", ["4111111111111111"]),
    ("2024-05-01 4111111111111111", ["4111111111111111"]),
    ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]),
    ("4111 1111 1111 1111 5500 0000 0000 0004", ["4111 1111 1111 1111", "5500 0000 0000 0004"]),
    ("4111-1111-1111-1111 4111-1111-1111-1111", ["4111-1111-1111-1111"] * 2),
    ("7 " * 30 + "4111111111111111", ["4111111111111111"]),
    ("ES91 2100 0418 4502 0005 1332 EUR", ["ES91 2100 0418 4502 0005 1332"]),
    ("ES91 2100 0418 4502 0005 1332 DE89 3704 0044 0532 0130 00",
     ["ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"]),
    ("2024-05-01 2024-05-02 2024-05-03, 212-555-0100 212-555-0101 212-555-0102", []),
])
def test_numbers_next_to_others(text, want):
    assert [text[a:b] for kind, a, b, _, _ in find_spans(text) if kind in ("card", "iban")] == want


def test_encoding_and_decoding(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pairs = tokenizers.Tokenizer.from_file(path), BytePairs(path)
    pick = random.Random(5)
    bits = ["a", "the", " ", "  ", "\n", "é", "漢", "12", "'s", "!!", "<|endoftext|>", "　", "aaaa"]
    for text in ["".join(pick.choices(bits, k=pick.randrange(20))) for _ in range(3000)] + ["ab" * 5000, " " * 999]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert pairs.encode(text).tolist() == ids and pairs.decode(np.array(ids, int)).decode() == text
    got = encode_documents(docs, "byte_bpe_50k.json").collect()
    assert Counter(r.decoded for r in got) == Counter(t or "" for _, t in rows)


def test_words_are_forgotten_by_size():
    known = Remembered()
    for i in range(3000):
        known.tidy()
        known.learn(f"{i}" + "x" * 50_000, bytes(50_000))
    assert len(known) < 1000


def test_plan_fills_more_windows():
    pick, window = random.Random(7), 512
    sizes = [min(int(pick.paretovariate(0.8) * 12), window - 1) for _ in range(3000)]
    full, left = full_windows([Piece(i, 0, memoryview(bytes(4 * n)), n) for i, n in enumerate(sizes)], window)
    assert all(sum(p.doc_tokens for p in some) == window for some in full)
    assert sorted(p.doc_id for some in [*full, left] for p in some) == list(range(3000))
    waiting, unplanned = Counter(sizes), 0  # every combination once, while its lengths last
    while found := [c for c in combinations_filling(np.bincount(list(waiting.elements())), window)
                    if not Counter(c) - waiting]:
        for lengths in found:
            if not Counter(lengths) - waiting:
                waiting -= Counter(lengths)
                unplanned += 1
    assert len(full) > unplanned


def test_repeat_counts_explain_the_histogram():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 30, 10]] = 500, 300, 100, 200
    found = [(60, 40), (60, 30, 10), (40, 40, 10, 10), (50, 50)]
    assert np.allclose(repeat_counts(found[:2], counts), [350, 145], atol=60)
    assert repeat_counts(found[3:], np.zeros(101, np.int64)).tolist() == [0]


def test_packing_covers_every_token_once(docs, rows, none):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs.where("doc_id is not null and doc_id not in (3, 5)"), "word_bpe_49k.json", window=256)
    own, sequences = {}, {}
    for r in pieces.collect():
        own.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, parts in own.items():
        text = next(t for k, t in rows if k == i) or ""
        assert sum((ids for _, ids in sorted(parts)), []) == library.encode(text, add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256 and int(ends[-1]).bit_count() == 1
    assert len(own) == 19 and pack_documents(none, "word_bpe_49k.json").count() == 0


def test_language_scores(docs, rows, none):
    got = score_texts(docs, F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))).collect()
    lower = {(t or ""): (t or "").encode().lower().split() + [None] for _, t in rows}
    count = Counter(w for i, t in rows if i is not None and i % 4 for w in lower[t or ""])
    total, size = sum(count.values()), np.log10(sum(count.values()) + 0.1 * (len(count) + 1))
    want = sorted((len(w), sum(x in count for x in w), sum(np.log10(count[x] + 0.1) - size for x in w))
                  for w in (lower[t or ""] for _, t in rows))
    assert np.allclose(sorted((r.n_tokens, r.n_known, r.base_score) for r in got), want)
    assert all(r.train_tokens == total and r.score < 0 for r in got) and score_texts(none, F.lit(True)).count() == 0


def test_chances_of_all_words_sum_to_one():
    draw = np.random.default_rng(3)
    often = draw.integers(1, 50, 400)
    classes = draw.integers(0, CLASSES, 400)
    tree = plant(np.arange(400), classes, often, np.bincount(classes, often, CLASSES) + 5)
    weights = draw.normal(size=(TABLE_ROWS, 32)).astype(np.float32)
    leaves = np.append(tree.own, tree.shared)
    assert len(set(leaves)) == 400 + CLASSES
    for context in draw.integers(0, 1 << 60, (5, 3, 1)).astype(np.uint64):
        chances = leaf_chances(weights, tree.bias, np.repeat(context, len(leaves), axis=1), leaves)
        assert abs((10 ** chances).sum() - 1) < 1e-5


def test_score_depends_on_the_order_of_words(spark):
    pick = random.Random(6)
    pairs = [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"]  # made-up words with one ending
    after = dict(zip(pairs, pairs[1:] + pairs[:1]))
    ordered = lambda first: " ".join([first, after[first], after[after[first]]])
    rows = [(i, " ".join(ordered(pick.choice(pairs)) for _ in range(20))) for i in range(600)]
    rows += [(1000, ordered(pairs[3])), (1001, " ".join(reversed(ordered(pairs[3]).split())))]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                            F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    assert abs(got[1000].base_score - got[1001].base_score) < 1e-9 and got[1000].score > got[1001].score + 1


@pytest.mark.parametrize("fit", [fit_logistic, fit_embeddings])
def test_quality_models_on_held_out_rows(spark, fit, docs):
    pick = random.Random(2)
    words = ["river", "stone", "moon", "light", "over", "salt", "green", "house"]
    good = lambda: " ".join(pick.choices(words, k=40)) + "."
    made = [(i, good() if i % 3 else " | ".join(pick.choices(words, k=30)).upper(), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = learn(table.drop("quality"), table.where("doc_id < 300").drop("text"), fit)
    held = score_documents(table.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in held]) > 0.95
    assert score_documents(docs, model).where("score between 0 and 1").count() == docs.count()
    unlabelled = learn(table, table.where("false"), fit)
    assert score_documents(table, unlabelled).where("score < 0.99").count() == 0


@pytest.mark.parametrize("fit", [fit_logistic, fit_embeddings])
def test_quality_scores_hold_when_labels_grow(spark, fit):
    pick = random.Random(4)
    words = ["river", "stone", "moon", "light", "over", "salt", "green", "house"]
    made = [(i, " ".join(pick.choices(words, k=30)), int(i % 7 > 0)) for i in range(2800)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int").cache()
    few, many = (score_documents(table, learn(table.drop("quality"), table.where(F.col("doc_id") < n), fit, max_rows=700))
                 .agg(F.avg("score")).first()[0] for n in (400, 2800))
    assert abs(few - 6 / 7) < 0.08 and abs(many - 6 / 7) < 0.08
