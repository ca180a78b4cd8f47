"""Convert curves to and from NumPy matrices in tasks: one row per curve, NaN for an empty slot."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailrace.session import register_pickle_by_value

register_pickle_by_value(__name__)


def to_matrix(curves: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return pc.list_flatten(curves).to_numpy().reshape(len(curves), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of arrays."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
