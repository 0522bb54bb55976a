"""Whiten vectors: turn them into components that are uncorrelated and have unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.llm.storage import stored
from scoopline.llm.vectors import matrix

EPSILON = float(np.finfo(float).eps)
LEAST_VARIANCE = 1e-10


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps on QR factors.

    Its eigenvalues are the signs of those of ``a``.
    """
    size, least, unit = len(a), EPSILON, np.eye(len(a))
    x = a / np.linalg.norm(a)
    while abs(least - 1) > 10 * EPSILON:
        square = least * least
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square ** 2))
        first = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, unit]))
        x = second / third * x + (first - second / third) / np.sqrt(third) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        least = min(1.0, least * (first + second * square) / (1 + third * square))
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, with the eigenvalues above and below some shift."""
    size, mean = len(a), np.trace(a) / len(a)
    width = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    draw = np.random.default_rng(size)
    for away in (0.0, *draw.uniform(-1, 1, 1000)):  # a shift that is an eigenvalue itself doesn't split
        signs = polar_factor(a - (mean + away * width) * np.eye(size))
        projector = (signs + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.abs(signs @ signs - np.eye(size)).max() < 1e-10:
            basis, _ = np.linalg.qr(projector @ draw.normal(size=(size, rank)))
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :rank], basis[:, rank:]
    raise ArithmeticError("no shift splits the matrix")


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns.

    Spectral divide and conquer: the polar factor of the shifted matrix gives
    the projector on the eigenvectors above the shift. The matrix is split
    into the two invariant subspaces, and each part is split again.
    """
    scale = np.linalg.norm(a)

    def split(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, level = len(part), np.trace(part) / max(len(part), 1)
        if size < 2 or np.linalg.norm(part - level * np.eye(size)) <= 4 * EPSILON * scale:
            return np.diag(part).copy(), np.eye(size)
        found = []
        for basis in _halves(part):
            inner = basis.T @ part @ basis
            values, vectors = split((inner + inner.T) / 2)
            found.append((values, basis @ vectors))
        return np.concatenate([v for v, _ in found]), np.hstack([v for _, v in found])

    values, vectors = split((a + a.T) / 2)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def summed(vectors: DataFrame, width: int, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum what ``compute`` gives for the vectors of each batch; the driver gets one number per position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = compute(matrix(batch.column(0), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = vectors.select("values").mapInArrow(run, f"part array<{kind}>")
    found = parts.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    return found.sort_by("at").column("x").to_numpy()


def covariance(vectors: DataFrame, width: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of every two components, after centring."""
    def products(rows: np.ndarray) -> np.ndarray:
        rows = centred(rows)
        return (rows.T @ rows).ravel()

    return summed(vectors, width, products, "double").reshape(width, width) / n


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened components of each vector, strongest first.

    ``vectors`` has ``id`` and ``values`` (array of long: fixed-point numbers,
    so that sums are exact). Means and covariance come from all vectors. The
    covariance matrix, whose size depends on the number of dimensions alone,
    is split into eigenvectors; they are sent to all tasks, which project the
    centred vectors on them and divide by each component's deviation.

    Returns one row per vector: id, n (vectors), deviation (sum over dimensions
    of (n * x - sum) squared, exact; null if a long can't hold it), whitened and
    explained (arrays with an entry per component; explained is its share
    of the whole variance), and identity_error (the largest entry of the whitened
    vectors' covariance minus the identity). Directions whose variance is under
    1e-10 of the largest have no component, so equal vectors have none at all.
    Vectors that are null or hold nulls are left out; shorter ones count as
    ending in zeros. Rows may repeat or lack an id. Other columns are ignored.
    """
    vectors = vectors.select("id", F.col("values").cast("array<long>").alias("values")).where(
        "values is not null and not exists(values, x -> x is null)")
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("values"))).first()
    width = max(width or 0, 1)
    sums = summed(vectors, width, lambda rows: rows.sum(axis=0), "long") if n else np.zeros(width, np.int64)
    whole, rest = np.divmod(sums, max(n, 1))

    def centred(rows: np.ndarray) -> np.ndarray:
        return (rows - whole).astype(float) - rest / n

    spread = covariance(vectors, width, n, centred) if n else np.zeros((width, width))
    variance, directions = spectral_components(spread)
    kept = slice(0, min(components, int((variance > max(variance[0], 0) * LEAST_VARIANCE).sum())))
    projection = vectors.sparkSession.sparkContext.broadcast(directions[:, kept] / np.sqrt(variance[kept]))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("values"), width)
            middle = centred(rows)
            exact = ((rows * n - sums) ** 2).sum(axis=1)  # right even if a step overflows, where the sum fits
            white = middle @ projection.value
            ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(exact, mask=(middle ** 2).sum(axis=1) * float(n) ** 2 >= 2.0 ** 63),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], ["id", "deviation", "values"])

    kind = vectors.schema["id"].dataType.simpleString()
    white = stored(vectors.mapInArrow(project, f"id {kind}, deviation long, values array<double>"), "whitened")
    size, error = kept.stop, 0.0
    if size:
        mean = summed(white, size, lambda rows: rows.sum(axis=0), "double") / n
        error = float(np.abs(covariance(white, size, n, lambda rows: rows - mean) - np.eye(size)).max())
    explained = variance[kept] / max(np.trace(spread), EPSILON)
    return white.select("id", F.lit(n).cast("long").alias("n"), "deviation", F.col("values").alias("whitened"),
                        F.array(*map(F.lit, explained.tolist())).cast("array<double>").alias("explained"),
                        F.lit(error).alias("identity_error"))
