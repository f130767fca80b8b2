"""Validate vector columns and convert them to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from tallybook.llm.batches import flatten_lists


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    # Spark orders NaN above infinity.
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def max_vector_length(*columns: pa.ChunkedArray) -> int:
    """Return the largest vector dimension across ``columns``, with a minimum of 1."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 1 for vectors in columns
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dim`` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    items, offsets = flatten_lists(vectors)
    values = items.to_numpy()
    lengths = np.diff(offsets)
    if (lengths == dim).all():
        return values.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    rows, columns = np.nonzero(np.arange(dim) < lengths[:, None])
    matrix[rows, columns] = values[offsets[rows] + columns]
    return matrix
