"""Vectors of whole numbers: how the vector operators read embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(embeddings: DataFrame, scale: int, size: int | None = None, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector): each component x as ``floor(scale * x)``, a long.

    Left out are rows without an id, vectors that are null or hold a null or non-finite
    component and, with ``size``, those of any other number of components. Numbers beyond
    64 bits become the nearest long.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    vector = F.col(vector_col)
    kept = F.col(id_col).isNotNull() & vector.isNotNull() & F.forall(vector, usable)
    if size is not None:
        kept &= F.size(vector) == size
    return embeddings.where(kept).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """The vectors of an Arrow column as rows; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    width = width or int(lengths.max(initial=0))
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def largest(*parts: np.ndarray) -> int:
    """The largest absolute value in any of the arrays, exact also for the smallest long."""
    return max((max(int(p.max()), -int(p.min())) for p in parts if p.size), default=0)
