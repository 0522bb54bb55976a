"""Hand-typed quantities: ``1 1/4``, ``-1/4``, ``2,5``, plain numbers.

Rules over the match form with commas read as points: blank, ``hay`` and
``mandar`` are null; ``a b/c`` is a + b/c (so ``-1 1/2`` is -0.5); ``b/c`` is
b/c; a zero denominator is null; otherwise a decimal literal (sign, digits,
optional point and exponent, or nan / inf / infinity) is its value and any
other text is null. ``- 1/4``, ``1+1/2``, ``X2`` and ``½`` are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIXED = r"^(-?[0-9]+) ([0-9]+)/([0-9]+)$"
_FRACTION = r"^(-?[0-9]+)/([0-9]+)$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^[+-]?(nan|inf|infinity)$"
# Every text with a value starts with one of these; most sheet cells are names and need no pattern.
_FIRST = tuple("+-.0123456789in")


def _d(c: Column) -> Column:
    return c.cast("double")


def quantity_of_match_form(match: Column) -> Column:
    """Parse a quantity from a cell's match form (see ``functions.text``)."""
    s = F.replace(match, F.lit(","), F.lit("."))
    mixed_a = _d(F.regexp_extract(s, _MIXED, 1))
    mixed_b = _d(F.regexp_extract(s, _MIXED, 2))
    mixed_c = _d(F.regexp_extract(s, _MIXED, 3))
    frac_b = _d(F.regexp_extract(s, _FRACTION, 1))
    frac_c = _d(F.regexp_extract(s, _FRACTION, 2))
    special = F.when(s.contains("nan"), F.lit(float("nan"))).when(
        s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(~F.substring(s, 1, 1).isin(*_FIRST), F.lit(None).cast("double"))
            .when(s.rlike(_MIXED),
                  F.when(mixed_c == 0, F.lit(None).cast("double")).otherwise(mixed_a + mixed_b / mixed_c))
            .when(s.rlike(_FRACTION),
                  F.when(frac_c == 0, F.lit(None).cast("double")).otherwise(frac_b / frac_c))
            .when(s.rlike(_DECIMAL), _d(s))
            .when(s.rlike(_SPECIAL), special)
            .otherwise(F.lit(None).cast("double")))


# Finite decimal literal, as accepted for order-file quantities.
NUMERIC_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_numeric_literal(c: Column) -> Column:
    """True when the trimmed value is a finite decimal literal."""
    return F.coalesce(F.trim(c).rlike(NUMERIC_LITERAL), F.lit(False))


def truncated_number(c: Column) -> Column:
    """Whole part of a numeric literal, cut toward zero; null if not numeric."""
    v = F.trim(c).cast("double")
    return F.when(is_numeric_literal(c), F.when(v < 0, F.ceil(v)).otherwise(F.floor(v)).cast("long"))
