"""Shared steps of the operators on vectors: which rows take part, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def complete(column: str) -> Column:
    """True for vectors without NULL, NaN or infinite entries; false for a missing vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(column, finite), F.lit(False))


def on_grid(column: str, steps: int, shift: int = 0) -> Column:
    """Every entry of a vector as a whole number of steps of size 1 / ``steps``, rounded down, plus ``shift``."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * steps) + F.lit(shift).cast("long"))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors of an Arrow list column as rows; shorter ones are continued with zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
