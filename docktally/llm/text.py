"""Vectorized word and character operations on batches of texts, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from docktally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffers,
    mix64,
    concat_ranges,
    segment_sums,
)

# Bytes of text a task processes at a time, sized for the CPU cache. A longer text is processed on its own.
SLICE_BYTES = 1 << 20

_NUM_CODE_POINTS = 0x110000
_WORD_END = re.compile(rb"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of up to ``slice_bytes`` over a column without nulls. A longer text gets its own slice."""
    _, bounds = to_byte_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_long_texts(texts: pa.Array, chunk_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split long texts about every ``chunk_bytes``, returning the chunks and each text's offset into them.

    Splits occur only at the start of a whitespace run, so a span without whitespace stays intact. No text is copied.
    """
    data, bounds = to_byte_buffers(texts)
    split_points = []
    for text_index in np.flatnonzero(np.diff(bounds) > chunk_bytes):
        offset = bounds[text_index] + chunk_bytes
        while word_end := _WORD_END.search(data.data, offset, bounds[text_index + 1]):
            offset = word_end.end()
            last_character = (
                data[max(0, offset - 4) : offset].tobytes().decode(errors="ignore")[-1]
            )
            if not last_character.isspace():
                split_points.append(offset)
                offset += chunk_bytes
    insert_indices = np.searchsorted(split_points, bounds)
    chunk_bounds = np.insert(np.array(split_points, np.int64), insert_indices, bounds)
    return to_binary_array(data, chunk_bounds), insert_indices + np.arange(len(bounds))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading 8-byte blocks one slice at a time. Ranges must be sorted."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    slice_starts = np.searchsorted(starts, np.arange(0, len(data) + 1, SLICE_BYTES))
    for start, stop in pairwise([*slice_starts, len(starts)]):
        n_blocks = (ends[start:stop] - starts[start:stop] + 7) >> 3
        offsets = concat_ranges(starts[start:stop], n_blocks, step=8)
        remaining = np.repeat(ends[start:stop], n_blocks) - offsets
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        hashes[start:stop] = segment_sums(
            mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(n_blocks),
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word hashes, word byte ranges and per-text offsets for a batch of texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words: the space, and the controls from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    data, bounds = to_byte_buffers(texts)
    is_space = is_whitespace(data)
    boundary_before = np.concatenate([[True], is_space])
    boundary_before[bounds] = True
    boundary_at = np.concatenate([is_space, [True]])
    boundary_at[bounds] = True
    starts = np.flatnonzero(boundary_before[:-1] & ~is_space)
    ends = np.flatnonzero(boundary_at[1:] & ~is_space) + 1
    return Words(
        hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, bounds)
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return only the hashes and bounds from ``split_words``. Dropping the byte ranges cuts memory to a third."""
    words = split_words(texts)
    return words.hashes, words.bounds


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")


class CharacterTable:
    """A lazily populated lookup table that memoizes a function from characters to non-negative integers."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._known: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"_function": self._function, "_known": None}

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if self._known is None:
            self._known = np.full(_NUM_CODE_POINTS, -1, np.int32)
        cached = self._known.take(code_points)
        if cached.min(initial=0) >= 0:
            return cached
        for code_point in np.unique(code_points[cached < 0]).tolist():
            self._known[code_point] = self._function(chr(code_point))
        return self._known.take(code_points)
