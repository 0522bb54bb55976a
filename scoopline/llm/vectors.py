"""Vector columns: which vectors are usable, their values as whole numbers, and matrices made of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True unless the vector is null or has a null, infinite or undefined component."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(usable, F.lit(False))


def whole_numbers(vector: Column, scale: int, offset: int = 0) -> Column:
    """Each component as double, times ``scale``, rounded down, plus ``offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; vectors shorter than ``width`` end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = values
    return out
