"""Ratcliff/Obershelp string similarity, as a vectorized UDF.

ratio = 2M / (len a + len b), where M sums the sizes of the longest common
blocks found recursively on both sides (``difflib.SequenceMatcher`` with its
automatic junk heuristic on the second string). The UDF only scores pairs
that survive the native, lossless length and edit-distance filters of the
fuzzy matcher, so Python sees a small share of the candidate pairs.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio_py(a: str, b: str) -> float:
    return difflib.SequenceMatcher(None, a, b).ratio()


@F.pandas_udf(T.DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity of ``a`` (catalog key) and ``b`` (token)."""
    return pd.Series([ratio_py(x, y) for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(T.StructType().add("similarity", T.DoubleType()).add("key", T.StringType()))
def closest_other(text: pd.Series, key: pd.Series, keys: pd.Series) -> pd.DataFrame:
    """The entry of ``keys`` other than ``key`` that is most similar to ``text``; ties go to the greatest."""
    found = []
    for own, known, others in zip(text, key, keys):
        best, match = (None, None), difflib.SequenceMatcher(None, "", own)
        for other in others:
            if other != known:
                match.set_seq1(other)
                # The quick ratios are upper bounds of the similarity.
                if best[0] is None or min(match.real_quick_ratio(), match.quick_ratio()) >= best[0]:
                    best = max(best, (match.ratio(), other)) if best[1] else (match.ratio(), other)
        found.append(best)
    return pd.DataFrame(found, columns=["similarity", "key"])
