"""Vectors of integers: components scaled and rounded down, batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to here integer products are exact in double precision.
EXACT = 2.0**53
# Matrices of components by components must fit the driver and every worker.
MOST_COMPONENTS = 8_192


def quantized(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale)))


def components(vectors: DataFrame) -> int:
    """Length of the longest ``vector``, 0 if there is none."""
    longest = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    if longest > MOST_COMPONENTS:
        raise ValueError(f"a vector has {longest} components; at most {MOST_COMPONENTS} are supported")
    return longest


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros to ``width``."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out
