"""Remove byte strings that stand in more than one place, by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.llm.repeats import (Shape, binary, byte_units, covered_units, numbered_texts, shared_runs,
                                   single_windows, spans_of, with_spans)
from scoopline.llm.storage import stored

ORDER = ["lead", "fingerprint", "run", "offset"]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each suffix of a sorted bucket with the next.

    Passes on suffixes that are equal to a neighbour, and in any case the
    bucket's first and last, which may have their equal in the next bucket.
    """
    held = None
    for batch in batches:
        columns = [batch.column(name).to_numpy() for name in ORDER]
        if not len(columns[0]):
            continue
        if held is None:
            flags = np.zeros(len(columns[0]), np.int8)
            flags[0] = 2
        else:
            columns = [np.append(old, new) for old, new in zip(held, columns)]
            flags = np.zeros(len(columns[0]), np.int8)
            flags[0] = last
        same = (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1])
        flags[1:] |= same
        flags[:-1] |= same
        held, last = [c[-1:] for c in columns], flags[-1]
        yield _rows(columns, flags, slice(None, -1))
    if held is not None:
        yield _rows(held, np.array([last | 2], np.int8), slice(None))


def _rows(columns: list[np.ndarray], flags: np.ndarray, part: slice) -> pa.RecordBatch:
    keep = np.flatnonzero(flags[part])
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c[part][keep]) for c in columns), pa.array((flags[part][keep] & 1) > 0),
         pa.array(flags[part][keep] > 1)], [*ORDER, "equal", "edge"])


def equal_suffixes(suffixes: DataFrame) -> DataFrame:
    """Places of suffixes whose leading window also starts elsewhere.

    Sampled splitters deal the suffixes into ranges by their leading bytes,
    each range is sorted and neighbours are compared. Run and offset are part of
    the order, so a string with very many copies spreads over several ranges;
    the ends of the ranges are compared with each other.
    """
    ranges = suffixes.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    compared = stored(ranges.select(*ORDER).mapInArrow(
        _neighbours, "lead long, fingerprint long, run long, offset int, equal boolean, edge boolean"), "suffix-neighbours")
    ends = compared.where("edge and not equal")
    across = (compared.where("edge").groupBy("lead", "fingerprint").agg(F.count(F.lit(1)).alias("ends"))
              .where("ends > 1"))
    return compared.where("equal").select("run", "offset").union(
        ends.join(across, ["lead", "fingerprint"]).select("run", "offset"))


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            min_bytes: int = 200) -> DataFrame:
    """Remove every byte that lies in a ``min_bytes`` string standing in two or more places.

    Suffixes are sorted to find strings that start in several places, in the
    same document or another. Whole runs of equal text are settled before by
    their hashes, so only suffixes near the edges of a repeat are sorted; they are
    sorted by their first eight bytes and a fingerprint of the whole string.
    All texts are judged as they came, and all copies go.

    Returns one row per input row: doc_id, content (binary: bytes left, which
    may cut a character), n_bytes, n_removed and n_spans (maximal removed
    stretches). Null texts count as empty; rows that repeat an id and a text
    are copies of each other. Other columns are ignored.
    """
    shape = Shape(byte_units, min_bytes, min_bytes // 2)
    texts = numbered_texts(docs, doc_id, text)
    found = shared_runs(texts, shape)
    open_runs = found.where("varied and run = first_run")
    places = equal_suffixes(single_windows(texts, open_runs, shape))
    spans = found.where("copies > 1").select("doc", "version", "start", "count").union(
        spans_of(places, open_runs.where("copies = 1")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for row, data in enumerate(binary(batch.column("text"))):
                gone = covered_units(batch, row, len(data), min_bytes)
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data)
                counts.append((len(data), gone.sum(), (gone[1:] > gone[:-1]).sum() + gone[:1].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()),
                 *(pa.array(np.array(c, np.int64)) for c in zip(*counts))],
                ["doc_id", "content", "n_bytes", "n_removed", "n_spans"])

    return with_spans(texts, stored(spans, "string-spans")).mapInArrow(
        run, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")
