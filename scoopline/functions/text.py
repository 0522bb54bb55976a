"""Match form of free text, so that spelling variants of a name compare equal.

Match form, in order: U+FFFD becomes ``ñ`` (a common mis-decoding of it);
NBSP becomes a space; every run of white space becomes one space; trim;
compatibility decomposition (NFKD); combining marks removed; lower case.
NULL reads as the empty string.

Spark has no Unicode normalization function, so rows that are pure ASCII
(most cells) are handled by native expressions, where NFKD is the identity,
and only the other rows reach a vectorized Arrow UDF. The UDF receives NULL
for ASCII rows, so Python does no work for them.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = re.compile(r"\s+")

# ASCII characters that Python treats as white space.
_ASCII_WS_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+"
_ASCII_ONLY = "^[\\x00-\\x7F]*$"


def match_form_py(s: str | None, repair: bool = True) -> str:
    """Reference implementation of the match form for one value."""
    s = "" if s is None else str(s)
    if repair:
        s = s.replace("\ufffd", "\u00f1")
    s = s.replace("\u00a0", " ")
    s = _WS.sub(" ", s).strip()
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return s.lower()


def _series_udf(repair: bool):
    @F.pandas_udf(T.StringType())
    def _udf(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else match_form_py(v, repair))

    return _udf


_REPAIRING = _series_udf(True)
_PLAIN = _series_udf(False)


def _ascii_form(c: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(c, _ASCII_WS_CLASS, " ")))


def match_form(col: Column | str, repair: bool = True) -> Column:
    """Match form of a string column; ``repair=False`` keeps U+FFFD as it is."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.coalesce(c, F.lit(""))
    is_ascii = c.rlike(_ASCII_ONLY)
    udf = _REPAIRING if repair else _PLAIN
    return F.when(is_ascii, _ascii_form(c)).otherwise(udf(F.when(~is_ascii, c)))
