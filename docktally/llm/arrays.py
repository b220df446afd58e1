"""NumPy helpers for ragged arrays: many short lists stored as one flat array plus offsets.

``offsets`` has one more entry than there are lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BLOCK_ROWS = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one 64-bit hash per row. A single column is returned unchanged."""
    first, *rest = columns
    combined = first.copy() if rest else first
    for start in range(0, len(combined), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        for column in rest:
            combined[block] = mix64(combined[block] * GOLDEN_RATIO_64 + column[block])
    return combined


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``sizes[i]`` indices, each beginning at ``starts[i]`` with stride ``step``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - step * offsets[:-1], sizes) + np.arange(
        0, step * offsets[-1], step
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list. The offsets must cover all values."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per key and the index of one occurrence per code. Tuned for low-cardinality keys."""
    codes, uniques = pd.factorize(keys, size_hint=len(keys) // 8)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each list."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array. The array must not contain nulls."""
    _, offsets_buffer, data_buffer = column.buffers()
    is_large_type = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        column.offset + len(column) + 1,
    )
    offsets = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
