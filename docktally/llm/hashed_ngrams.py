"""Hashed word n-gram extraction for a batch of texts, in a single pass over their concatenation."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa

from docktally.llm.arrays import sizes_to_offsets
from docktally.llm.text import SLICE_BYTES

# In lowercased text, every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = rb"\x00-\x2F\x3A-\x60\x7B-\x7F"
_SEPARATOR = re.compile(b"[%s]" % _SEPARATORS)
_WORD = re.compile(b"([^%s]+)" % _SEPARATORS)

# Only acts as a word separator. Text boundaries come from offsets, so texts may also contain this byte.
_SENTINEL = b"\x00"

# Lookup tables provide the checksum of any n-gram whose last word is shorter than this.
_MAX_TABLE_WORD_BYTES = 32


def _build_crc_shift_table(byte_index: int) -> np.ndarray:
    """Tabulate one checksum byte's contribution after appending a space and a word, by word size and value."""
    suffixes = (bytes(1 + size) for size in range(_MAX_TABLE_WORD_BYTES))
    table = [
        crc32(suffix, value << 8 * byte_index) ^ crc32(suffix)
        for suffix in suffixes
        for value in range(256)
    ]
    return np.array(table, np.uint32)


_CRC_SHIFT_TABLES = [_build_crc_shift_table(byte_index) for byte_index in range(4)]
# XOR delta that a leading space applies to a word's checksum, indexed by word size.
_SPACE_CRC_TABLE = np.array(
    [crc32(b" " + bytes(n)) ^ crc32(bytes(n)) for n in range(_MAX_TABLE_WORD_BYTES)],
    np.uint32,
)


@dataclass(frozen=True)
class Ngrams:
    """N-grams of a single ``length``, each with the batch index of its text and its hash bucket."""

    length: int
    texts: np.ndarray
    buckets: np.ndarray


def _iter_word_chunks(
    data: bytes, chunk_bytes: int
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield words and their byte offsets one chunk at a time. Chunks never split a word."""
    start = 0
    while start < len(data):
        separator = _SEPARATOR.search(data, start + chunk_bytes)
        stop = separator.end() if separator else len(data)
        separators_and_words = _WORD.split(data[start:stop])
        offsets = start + sizes_to_offsets(
            np.fromiter(map(len, separators_and_words), np.int64)
        )
        yield separators_and_words[1::2], offsets[1:-1:2]
        start = stop


def _ngram_checksums(words: list[bytes], max_length: int) -> Iterator[np.ndarray]:
    """Yield the CRC-32 of every space-joined n-gram, as one array for each n from 1 to ``max_length``.

    CRC is linear, so an n-gram's checksum can be derived from the checksums of its prefix and last word,
    plus the size of the last word. Only very long words have their bytes read more than once.
    """
    checksums = np.fromiter(map(crc32, words), np.uint32, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    long_words = np.flatnonzero(sizes >= _MAX_TABLE_WORD_BYTES)
    sizes[long_words] = 0
    suffix_crcs = checksums ^ _SPACE_CRC_TABLE[sizes]
    table_offsets = sizes * 256
    yield checksums
    for prefix_len in range(1, max_length):
        prefix_crcs = checksums[:-1]
        checksums = suffix_crcs[prefix_len:].copy()
        for byte_index, shift_table in enumerate(_CRC_SHIFT_TABLES):
            checksums ^= shift_table[
                table_offsets[prefix_len:] + (prefix_crcs >> 8 * byte_index & 255)
            ]
        for last in long_words[long_words >= prefix_len].tolist():
            checksums[last - prefix_len] = crc32(
                words[last], crc32(b" ", int(prefix_crcs[last - prefix_len]))
            )
        yield checksums


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to ``max_length`` words into ``buckets`` buckets using CRC-32.

    Only ASCII letters are lowercased. Words are processed in chunks of about ``stretch_bytes`` to limit
    memory use regardless of text length; the chunk size does not affect the results.
    """

    buckets: int = 10_000
    max_length: int = 3
    stretch_bytes: int = SLICE_BYTES // 4

    def __post_init__(self) -> None:
        if min(self.buckets, self.max_length) < 1:
            raise ValueError(
                "there must be at least one bucket, and one word to an n-gram"
            )

    def of(self, texts: pa.Array) -> Iterator[Ngrams]:
        """Yield each n-gram occurrence in a non-null column once. N-grams never cross text boundaries."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        text_offsets = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + len(_SENTINEL)
        )
        words, text_ids = [], np.empty(0, np.int64)
        for chunk_words, offsets in _iter_word_chunks(
            _SENTINEL.join(encoded).lower(), self.stretch_bytes
        ):
            # An n-gram is counted in the chunk containing its last word, so carry over the preceding words.
            overlap = min(len(words), self.max_length - 1)
            start = len(words) - overlap
            words = words[start:] + chunk_words
            text_ids = np.concatenate(
                [text_ids[start:], np.searchsorted(text_offsets, offsets, "right") - 1]
            )
            yield from self._hashed(words, text_ids, overlap)

    def _hashed(
        self, words: list[bytes], text_ids: np.ndarray, overlap: int
    ) -> Iterator[Ngrams]:
        for length, checksums in enumerate(_ngram_checksums(words, self.max_length), 1):
            first_ids = text_ids[: len(checksums)]
            last_ids = text_ids[length - 1 :]
            is_valid = first_ids == last_ids
            is_valid[: max(0, overlap - length + 1)] = False
            yield Ngrams(
                length,
                last_ids[is_valid],
                checksums[is_valid].astype(np.int64) % self.buckets,
            )
