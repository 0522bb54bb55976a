"""Vector search and whitening against plain numpy, on made-up vectors with odd rows among them."""

import numpy as np
import pytest

from scoopline.llm.nearest import Block, best_in_blocks, nearest_vectors
from scoopline.llm.whitening import polar_factor, spectral_components, whiten_vectors

SCHEMA = "id long, values array<long>, score double, rank string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 0.5, "x") for i, v in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(1)
    many = [(i, [int(x) for x in draw.integers(-9, 9, 6)]) for i in range(1, 1500)]
    ties = [(i, [8, 8, 8, 8, 8, 8]) for i in range(2000, 2040)]
    odd = [(3000, [5, 5]), (3001, []), (3002, None), (3003, [1, None]), (None, [9] * 6), (7, [4] * 6), (3004, [1 << 56] * 6)]
    return many + ties + odd


def test_nearest_vectors(spark, rows):
    usable = [(i, v + [0] * (6 - len(v))) for i, v in rows if i is not None and v is not None and None not in v]
    table = _table(spark, rows)
    found = nearest_vectors(table, table.where("id % 100 = 0 or id in (7, 3001, 3004)"), k=5).collect()
    asked = {i for i, _ in usable if i % 100 == 0 or i in (7, 3001, 3004)}
    assert {r.query_id for r in found} == asked
    for own in asked:
        query = min(v for i, v in usable if i == own)
        scores = [(sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != own]
        best = sorted(scores, key=lambda x: (-x[0], x[1]))[:5]
        got = sorted((r for r in found if r.query_id == own), key=lambda r: r["rank"])
        assert [(r.score, r.id) for r in got] == best and [r["rank"] for r in got] == [1, 2, 3, 4, 5]


def test_few_or_no_vectors(spark):
    few, none = _table(spark, [(1, [1, 2]), (2, [3, 4])]), _table(spark, [])
    assert [tuple(r) for r in nearest_vectors(few, few).orderBy("query_id").collect()] == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert nearest_vectors(none, few).count() == nearest_vectors(few, none).count() == 0
    assert whiten_vectors(none).count() == 0


def test_blocks_that_cannot_add_are_not_scored():
    class Unread:
        def __matmul__(self, query):
            raise AssertionError("scored")

    query, two = np.array([1.0, 1.0]), np.array([[3.0, 3.0], [2.0, 2.0]])
    blocks = [Block(np.array([9]), Unread(), None, None), Block(np.array([4, 5]), two, None, None)]
    ids, scores = best_in_blocks(query, 1, blocks, np.array([3.0, 6.0]), k=2)
    assert list(ids) == [4, 5] and list(scores) == [6, 4]
    with pytest.raises(AssertionError):  # an equal score under a smaller id could still come
        best_in_blocks(query, 1, blocks, np.array([4.0, 6.0]), k=2)


@pytest.mark.parametrize("values", [[5, 3, 1], [2, 2, 2], [1, 1, 1, 7], [4, 1e-3, 0, 0], [1e6, 1, 1e-6], [3]])
def test_spectral_components(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = spectral_components((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values))


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    found = polar_factor(np.diag([3.0, -1e-9, 2.0]))
    assert np.allclose(found, np.diag([1, -1, 1]), atol=1e-14)


def test_whiten_vectors(spark, rows):
    rows = [(i, v) for i, v in rows if i != 3004]
    usable = [(i, v + [0] * (6 - len(v))) for i, v in rows if v is not None and None not in v]
    values = np.array([v for _, v in usable])
    found = whiten_vectors(_table(spark, rows), components=4).collect()
    assert sorted(str(r.id) for r in found) == sorted(str(i) for i, _ in usable)
    white = np.array([r.whitened for r in found])
    assert np.allclose(white.T @ white / len(white), np.eye(4), atol=1e-12) and found[0].identity_error < 1e-12
    variance = np.linalg.eigvalsh(np.cov(values.T, bias=True))[::-1]
    assert np.allclose(found[0].explained, variance[:4] / variance.sum())
    far = {i: int(((len(values) * np.array(v) - values.sum(axis=0)) ** 2).sum()) for i, v in usable if i != 7}
    assert all(r.deviation == far[r.id] and r.n == len(values) for r in found if r.id != 7)


def test_equal_vectors_have_no_component(spark):
    found = whiten_vectors(_table(spark, [(1, [5, 6]), (2, [5, 6])])).collect()
    assert [(r.whitened, r.explained, r.deviation, r.identity_error) for r in found] == [([], [], 0, 0.0)] * 2
