"""Find fixed-length windows of text that stand in more than one place.

Seeds come first: every window has an anchor, the smallest hash among the
shorter spans in it, and neighbouring windows with one anchor form a run.
Windows can only be equal where their anchors are. Runs that are equal as a
whole are settled at once, however many copies there are; of the runs that
share an anchor but differ somewhere, the first document's are compared
window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.llm.storage import stored
from scoopline.llm.windows import chunks, mix, ragged, runs, span_hashes, windows

NO_ID = (1 << 63) - 1


class Shape(NamedTuple):
    """What a window is: how texts are cut into units, units per window, and units per seed."""

    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    length: int
    seed: int


def word_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, of all texts in a row, and words per text."""
    parts, sizes = [np.zeros(0, np.uint64)], []
    for at in range(0, len(texts), 200):  # the words themselves take far more memory than their hashes
        words = [text.split() for text in texts[at:at + 200]]
        own = list(map(len, words))
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, sum(own)))
        sizes += own
    return np.concatenate(parts), np.array(sizes, np.int64)


def byte_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and bytes per text."""
    return np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))


def numbered_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Columns doc_id, doc, version and text (null as empty).

    ``doc`` orders documents: the id, or the largest number where it is null.
    ``version`` tells apart rows that share an id but not a text.
    """
    text_column = F.coalesce(F.col(text), F.lit(""))
    id_column = F.col(doc_id).cast("long")
    return docs.select(id_column.alias("doc_id"), F.coalesce(id_column, F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(text_column).alias("version"), text_column.alias("text"))


def binary(column: pa.Array) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def _window_runs(texts: DataFrame, shape: Shape) -> DataFrame:
    """All runs of windows: anchor, content (hash of all text they cover), place and number of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, sizes = shape.units(binary(batch.column("text")))
            ends = np.cumsum(sizes)
            usable = np.maximum(ends - shape.length + 1, ends - sizes)
            breaks = np.unique(np.concatenate([ends - sizes, usable]))
            for begin, end, until in chunks(sizes, shape.length - 1):
                if until - begin < shape.length:
                    continue
                prints, anchors, at_start = windows(units[begin:until].astype(np.uint64), shape.length, shape.seed)
                inner = breaks[np.searchsorted(breaks, begin):np.searchsorted(breaks, begin + len(anchors))]
                first, count, content = runs(prints, anchors, at_start, inner - begin)
                row = np.searchsorted(ends, first + begin, "right")
                good = first + begin < usable[row]
                first, row = first[good], row[good]
                owner = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[first].view(np.int64)), pa.array(content[good].view(np.int64)),
                     batch.column("doc").take(owner), batch.column("version").take(owner),
                     pa.array((first + begin - (ends - sizes)[row]).astype(np.int32)),
                     pa.array(count[good].astype(np.int32))],
                    ["anchor", "content", "doc", "version", "start", "count"])

    return texts.select("doc", "version", "text").mapInArrow(
        run, "anchor long, content long, doc long, version long, start int, count int")


def shared_runs(texts: DataFrame, shape: Shape) -> DataFrame:
    """Runs whose anchor stands in several places.

    Adds the run's number, ``copies`` (runs with the same content),
    ``first_doc`` and ``first_run`` (the smallest among them) and ``varied``
    (the anchor also stands in other content).
    """
    found = _window_runs(texts, shape)
    anchors = (found.groupBy("anchor").agg(F.count(F.lit(1)).alias("places"), F.min("content").alias("low"),
                                           F.max("content").alias("high"))
               .where("places > 1").select("anchor", (F.col("low") != F.col("high")).alias("varied")))
    rows = stored(found.join(stored(anchors, "shared-anchors"), "anchor")
                  .withColumn("run", F.monotonically_increasing_id()), "shared-runs")
    contents = rows.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc").alias("first_doc"), F.min("run").alias("first_run"))
    joined = rows.join(stored(contents, "run-contents"), ["anchor", "content"])
    return stored(joined.drop("anchor", "content"), "judged-runs")


def _leads(units: np.ndarray) -> np.ndarray:
    """The first eight bytes from each position, as a number that sorts like them."""
    for shift in (8, 16, 32):
        units = units[:-shift // 8] << np.uint64(shift) | units[shift // 8:]
    return (units ^ np.uint64(1 << 63)).view(np.int64)


def single_windows(texts: DataFrame, open_runs: DataFrame, shape: Shape) -> DataFrame:
    """Every window of the given runs: fingerprint, doc, run, offset in the run, and first eight units as a number."""
    lists = (open_runs.groupBy("doc", "version")
             .agg(F.collect_list(F.struct("start", "count", "run")).alias("runs")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, sizes = shape.units(binary(batch.column("text")))
            column = batch.column("runs")
            start, count, number = (column.flatten().field(k).to_numpy() for k in range(3))
            row = np.repeat(np.arange(len(sizes)), column.value_lengths().to_numpy())
            covers = count.astype(np.int64) + shape.length - 1
            start = start + (np.cumsum(sizes) - sizes)[row]
            for some in np.array_split(np.arange(len(row)), covers.sum() // (1 << 16) + 1):
                if not len(some):
                    continue
                covered = units[ragged(start[some], covers[some])].astype(np.uint64)
                offset = ragged(np.zeros(len(some), np.int64), count[some])
                at = np.repeat(np.cumsum(covers[some]) - covers[some], count[some]) + offset
                prints = span_hashes(covered, (shape.length,))[shape.length]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(prints, prints)[at].view(np.int64)),
                     batch.column("doc").take(pa.array(np.repeat(row[some], count[some]))),
                     pa.array(np.repeat(number[some], count[some])), pa.array(offset.astype(np.int32)),
                     pa.array(_leads(covered)[at])], ["fingerprint", "doc", "run", "offset", "lead"])

    return (texts.join(lists, ["doc", "version"]).select("doc", "text", "runs")
            .mapInArrow(run, "fingerprint long, doc long, run long, offset int, lead long"))


def spans_of(places: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Turn windows (run, offset) back into spans (doc, version, start, count) of neighbouring windows."""
    offsets = places.groupBy("run").agg(F.collect_set("offset").alias("at"))
    first = F.array_sort(F.filter("at", lambda x: ~F.array_contains("at", x - 1)))
    last = F.array_sort(F.filter("at", lambda x: ~F.array_contains("at", x + 1)))
    return (offsets.join(open_runs, "run")
            .select("doc", "version", "start", F.explode(F.arrays_zip(first.alias("a"), last.alias("b"))).alias("s"))
            .select("doc", "version", (F.col("start") + F.col("s.a")).alias("start"),
                    (F.col("s.b") - F.col("s.a") + 1).alias("count")))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each text with the array of its spans; null where it has none."""
    lists = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    return texts.join(lists, ["doc", "version"], "left").select("doc_id", "text", "spans")


def covered_units(batch: pa.RecordBatch, row: int, n_units: int, length: int) -> np.ndarray:
    """Which units of a text lie in a window of its spans."""
    spans = batch.column("spans")[row]
    depth = np.zeros(n_units + 1, np.int32)
    if spans.is_valid:
        start, count = (spans.values.field(k).to_numpy() for k in range(2))
        np.add.at(depth, start, 1)
        np.add.at(depth, start + count + length - 1, -1)
    return np.cumsum(depth[:-1]) > 0
