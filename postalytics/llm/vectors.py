"""Vectors packed into blocks for matrix products inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """False for vectors that are NULL, empty, zero, or hold a NULL or non-finite component."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad), F.lit(False))


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared."""
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *more)
    return vectors.where(usable("vector"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Equal-length vectors of an Arrow column as rows of one matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, width)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, safe for very large and very small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row-by-row cosines of unit vectors; equal rows give equal results wherever they lie."""
    return np.minimum(1.0, np.maximum(-1.0, (left * right).sum(axis=1)))
