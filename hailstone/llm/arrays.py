"""NumPy views of Arrow columns, and array helpers shared by the operators' executor-side code."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Mask n keeps the first n bytes of a little-endian word.
BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of uint64 values with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's parent index: counts [2, 0, 3] give [0, 0, 2, 2, 2]."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges: starts [5, 1] and counts [2, 3] give [5, 6, 1, 2, 3]."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    return np.flatnonzero(np.append(run_starts(*columns), True))


def batch_slices(row_sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield consecutive row slices, each totalling less than `batch_size` before its last row."""
    bounds = run_bounds(counts_to_offsets(row_sizes)[:-1] // batch_size)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's concatenated bytes and row offsets. Nulls become empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def list_column(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` into lists with the lengths in `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def matrix_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
