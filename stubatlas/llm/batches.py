"""Convert Arrow batches of texts and vectors to and from NumPy without creating a Python object per value."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the start offsets, ending with the total length. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    _, offsets = to_bytes_and_offsets(texts)
    boundaries = [
        0,
        *np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1,
        len(texts),
    ]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def map_slices(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = 2**21,
) -> Column:
    """Apply ``func`` to slices of about ``slice_bytes`` to bound memory usage. Individual texts are never split."""

    @arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _slice_by_bytes(batch, slice_bytes):
                yield func(texts)
                # Workers are reused, and Arrow's pool would retain memory that NumPy or a later stage needs.
                pa.default_memory_pool().release_unused()

    return apply_to_slices(text)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists without nulls to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array. Inverse of ``lists_to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
