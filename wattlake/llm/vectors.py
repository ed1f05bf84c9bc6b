"""Embedding columns: which rows can be compared, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, column: str = "embedding") -> tuple[DataFrame, int, int]:
    """Rows whose vector can be compared, how many there are, and the length of their vectors.

    A vector is left out if it is NULL, has a NULL or non-finite component, or has another
    length than most vectors. Elements that are not floats are read as doubles.
    """
    if not dict(rows.dtypes)[column].endswith("array<float>"):
        rows = rows.withColumn(column, F.col(column).cast("array<double>"))

    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    # size() is -1 for a NULL array, where exists() is NULL.
    whole = rows.where((F.size(column) > 0) & ~F.exists(column, broken))
    sizes = whole.groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    size, count = (most["size"], most["count"]) if most else (0, 0)
    return whole.where(F.size(column) == size), count, size


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; none may be zero."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def connected_rows(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that it hangs together with by the links (i, j)."""
    least = np.arange(n)
    while True:
        a, b = least[i], least[j]
        apart = a != b
        if not apart.any():
            return least
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
