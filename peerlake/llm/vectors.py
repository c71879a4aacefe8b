"""Convert embeddings to integer matrices so results are exactly reproducible across machines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Dot products and squared distances fit in 64 bits for vectors up to this squared norm.
MAX_SQUARED_NORM = 2.0**56


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite. Never returns null."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def integer_matrix(
    vectors: pa.Array | pa.ChunkedArray, scale: int, min_dim: int = 0
) -> np.ndarray:
    """Convert valid vectors to rows of `floor(scale * x)`, zero-padded to at least `min_dim`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    np.floor(matrix * scale, out=matrix)
    if squared_norms(matrix).max(initial=0) > MAX_SQUARED_NORM:
        raise OverflowError(
            f"a vector is too long for 64-bit arithmetic at a scale of {scale}"
        )
    return matrix.astype(np.int64)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
