"""Stages of the corpus pipeline on small made-up documents; a column name clashes with one of the operators'."""

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, version string"
WORDS = ["river", "stone", "moon", "light", "over", "salt", "green", "house", "wind", "paper", "glass", "road"]


def _prose(pick, n):
    return " ".join(pick.choices(WORDS, k=n)) + "."


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), "v") for i, t in rows], SCHEMA).repartition(3)


def _kept(found, docs):
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(8)
    rows = [(i, _prose(pick, 60) if i % 4 else " | ".join(pick.choices(WORDS, k=40)).upper()) for i in range(300)]
    rows += [(300, rows[1][1]), (301, rows[1][1]), (302, f"{rows[2][1]} Write to ana@example.com.")]
    path = str(tmp_path_factory.mktemp("corpus"))
    _docs(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(0, 300, 2)] + [(i, 1, 0) for i in range(1, 100, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_low_quality_goes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {i for i, _ in _kept(cp.drop_low_quality(spark, docs, folder), docs)}
    assert kept == {i for i in range(303) if i % 4 or i >= 300}


def test_one_of_equal_texts_stays(spark):
    docs = _docs(spark, [(1, "a b"), (2, "a b"), (2, "a b"), (2, "other"), (3, None), (4, ""), (None, "a b"), (None, "c")])
    assert _kept(cp.drop_exact_copies(spark, docs, ""), docs) == sorted(
        [(2, "a b"), (2, "other"), (4, ""), (None, "c")], key=repr)


def test_one_of_near_copies_stays(spark):
    pick = random.Random(1)
    first, second, third, own = (_prose(pick, 900) for _ in range(4))
    near = [(1, first), (2, first + " end"), (5, second), (5, second + " end"), (None, third), (None, third + " end")]
    docs = _docs(spark, [*near, (2, own), (None, "alone here today")])
    kept = _kept(cp.drop_near_copies(spark, docs, ""), docs)
    assert (2, own) in kept and (None, "alone here today") in kept and len(kept) == 5
    assert sorted(t.removesuffix(" end") for _, t in kept if t not in (own, "alone here today")) == sorted(
        [first, second, third])


def test_personal_data_is_masked(spark):
    docs = _docs(spark, [(1, "Write to ana@example.com today"), (2, "nothing here"), (3, None)])
    found = cp.mask_personal_data(spark, docs, "")
    got = {r.doc_id: r for r in found.collect()}
    assert found.columns == docs.columns and "example.com" not in got[1].text and got[1].text.endswith(" today")
    assert got[1].n_chars == len(got[1].text) and got[2].text == "nothing here"


def test_all_stages(spark, folder):
    pieces = cp.run(spark, folder).collect()
    docs = {r.doc_id for r in pieces}
    assert not docs & {i for i in range(0, 300, 4)}
    assert len(docs & {1, 300, 301}) == 1 and len(docs) >= 200
    tokens = {}
    for r in pieces:
        tokens[r.doc_id] = tokens.get(r.doc_id, 0) + r.length
    assert all(tokens[r.doc_id] == r.doc_tokens for r in pieces)
