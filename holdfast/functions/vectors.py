"""Dense vector arithmetic on array columns, one Arrow batch at a time."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Each copy of a 10,000-row Spark batch of 384-dimensional vectors takes 30 MB. Smaller blocks reduce this to 1.5 MB.
BLOCK_ROWS = 512


def iter_blocks(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield non-empty, zero-copy slices of at most `BLOCK_ROWS` rows, preserving row order."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty batch of equal-length vectors to a matrix, one row per vector. Null entries become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def row_dot_products(matrix: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Compute the dot product of each row of `matrix` with each row of `directions`."""
    # Unlike blocked matmul, einsum gives bitwise-identical results for equal vectors at any position in a batch.
    return np.einsum("ij,kj->ik", matrix, directions)


def dot_products(
    vector: Column | str, directions: np.ndarray, origin: np.ndarray | float = 0.0
) -> Column:
    """Return an array column with the dot product of `vector - origin` and each row of `directions`."""

    @arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in iter_blocks(batches):
            yield from_matrix(row_dot_products(to_matrix(vectors) - origin, directions))

    return project(vector)
