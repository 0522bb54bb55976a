"""Remove word passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopline.llm.repeats import (Shape, binary, covered_units, numbered_texts, shared_runs, single_windows,
                                   spans_of, with_spans, word_units)
from scoopline.llm.storage import stored


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             min_words: int = 50) -> DataFrame:
    """Keep a passage of ``min_words`` or more words only in the document with the smallest id that has it.

    Seed and extend: documents meet on winnowed anchors of half that many
    words, and matches are extended both ways, first by whole runs of windows
    and at their edges word by word. Every word in a window of ``min_words``
    words that also stands in a document with a smaller id goes. All texts
    are judged as they came, so removals do not depend on each other.

    Returns one row per input row: doc_id, text (the words left, joined by
    one space), n_words and n_removed. Words are cut at ASCII white space.
    Null texts count as empty; rows with a null id come last in the order;
    rows that share an id keep each other's passages. Other columns are ignored.
    """
    shape = Shape(word_units, min_words, min_words // 2)
    texts = numbered_texts(docs, doc_id, text)
    found = shared_runs(texts, shape)
    open_runs = found.where("varied and doc = first_doc")
    single = stored(single_windows(texts, open_runs, shape).drop("lead"), "passage-windows")
    first = (single.groupBy("fingerprint").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
             .where("first_doc < last_doc").drop("last_doc"))
    later = single.join(stored(first, "passage-firsts"), "fingerprint").where("doc > first_doc").select("run", "offset")
    spans = found.where("doc > first_doc").select("doc", "version", "start", "count").union(
        spans_of(later, open_runs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for row, data in enumerate(binary(batch.column("text"))):
                words = data.split()
                gone = covered_units(batch, row, len(words), min_words)
                kept.append(b" ".join(compress(words, ~gone)).decode())
                total.append(len(words))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return with_spans(texts, stored(spans, "passage-spans")).mapInArrow(
        run, "doc_id long, text string, n_words long, n_removed long")
