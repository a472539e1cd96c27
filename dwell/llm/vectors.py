"""Embedding columns as numpy matrices, and which embeddings take part in comparisons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(embedding: str = "embedding") -> Column:
    """Whether an embedding is there, not empty, and free of null, NaN and infinite components."""
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(embedding) > 0) & F.forall(embedding, ok), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not len(sizes) or sizes.min() == sizes.max():
        return flat.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), sizes.max()))
    out[np.arange(sizes.max()) < sizes[:, None]] = flat
    return out
