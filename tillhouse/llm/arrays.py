"""Helpers for the flat numpy arrays used inside tasks.

A list of lists is stored as a values array and an ``offsets`` array: list i spans ``offsets[i]`` to
``offsets[i + 1]``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``operation``. Empty lists reduce to zero."""
    non_empty = np.diff(offsets) > 0
    reduced = operation.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of unsigned columns. Column order matters."""
    hashes = np.full(len(columns[0]), _GOLDEN_RATIO_64)
    for column in columns:
        hashes ^= column
        hashes *= _MIX_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    hashes *= _GOLDEN_RATIO_64
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    count = max(len(values) - width + 1, 0)
    return hash_rows([values[shift : shift + count] for shift in range(width)])


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each list to bytes. Spark transfers a blob much faster than a numeric array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``to_blobs`` into values and offsets."""
    values = np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        lengths_to_offsets(np.asarray(pc.binary_length(blobs))) // values.itemsize,
    )
