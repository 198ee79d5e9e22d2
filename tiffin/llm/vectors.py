"""Checks and small samples of embedding columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors with a length: not null, empty or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sample(vectors: DataFrame, column: str, size: int) -> np.ndarray:
    """About `size` vectors, drawn by a hash of their values, as the rows of a matrix."""
    share = vectors.count() // size + 1
    drawn = vectors.where(F.pmod(F.xxhash64(column), F.lit(share)) == 0).select(F.col(column).cast("array<double>"))
    return np.array([row[0] for row in drawn.collect()], np.float64)


def matrix(column) -> np.ndarray:
    """An Arrow list column without nulls as a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)
