"""Byte-level BPE with a fast path for pre-tokens that encode to a single token.

A vocabulary entry does not always encode to one token, since the merge rules may never produce it.
Each entry is therefore encoded once at load time, and only those that round-trip to their own ID use
the fast path. All other pre-tokens are deduplicated and merged once per batch.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from docktally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffers,
    factorize_keys,
    concat_ranges,
    segment_sums,
)
from docktally.llm.text import (
    CharacterTable,
    decode_code_points,
    hash_ranges,
    split_long_texts,
    is_utf8_start_byte,
    iter_slices,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Larger slices contain more duplicate pre-tokens, so fewer need merging. Splitting and copying still
# run in blocks that fit in the CPU cache.
ENCODE_SLICE_BYTES = 10 << 20
_SPLIT_BLOCK_BYTES = 1 << 17
_BLOCK_PIECES = 8192

# Merging is vectorized, one pair per pre-token per step. Longer pre-tokens fall back to the library one at a time.
_POSITION_BITS = 6
_MAX_VECTORIZED_BYTES = 1 << _POSITION_BITS
_NO_MERGE = 1 << 24

_LETTER, _NUMBER, _SYMBOL, _BLANK = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _byte_to_unicode_table() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(0x100)
    ]


def _character_class(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


class Encoder:
    """BPE encoder that produces the same token IDs as the ``tokenizers`` library, without BOS or EOS tokens.

    ``path`` points to a byte-level BPE in that library's JSON format and defaults to ``DEFAULT_TOKENIZER_FILE``
    in ``$TOKENIZER_DIR``. The file is read on construction and the encoder is serialized with each task.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        config_json = Path(path).read_text("utf-8")
        config = json.loads(config_json)
        _validate_byte_level_bpe(config, path)
        self._library = Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = [token["content"] for token in config["added_tokens"]]
        self._classes = CharacterTable(_character_class)
        # Encode long texts in chunks, unless an added token could consume the whitespace at a chunk boundary.
        consumes_whitespace = any(
            t["rstrip"] or any(map(str.isspace, t["content"]))
            for t in config["added_tokens"]
        )
        self._part_bytes = sys.maxsize if consumes_whitespace else _SPLIT_BLOCK_BYTES

        vocab = config["model"]["vocab"]
        byte_chars = _byte_to_unicode_table()
        self._byte_ids = np.array(
            [vocab[character] for character in byte_chars], np.int32
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._byte_pair_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

        model = self._library.model
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        single_tokens = [
            entry
            for entry in vocab
            if [token.id for token in model.tokenize(entry)] == [vocab[entry]]
        ]
        self.whole_tokens = pa.array(
            [entry.translate(char_to_byte).encode("latin-1") for entry in single_tokens]
        )
        self._whole_ids = np.array([vocab[entry] for entry in single_tokens], np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, offsets = split_long_texts(texts, self._part_bytes)
        counts = [
            self._count_slice(chunks[batch_slice])
            for batch_slice in iter_slices(chunks, ENCODE_SLICE_BYTES)
        ]
        return segment_sums(np.concatenate(counts), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text."""
        chunks, offsets = split_long_texts(texts, self._part_bytes)
        ids, counts = zip(
            *(
                self._encode_slice(chunks[batch_slice])
                for batch_slice in iter_slices(chunks, ENCODE_SLICE_BYTES)
            )
        )
        return np.concatenate(ids), sizes_to_offsets(
            segment_sums(np.concatenate(counts), offsets)
        )

    def _count_slice(self, texts: pa.Array) -> np.ndarray:
        unique_pieces, codes, offsets = self._pre_tokens(texts)
        _, _, sizes = self._encode_distinct(unique_pieces)
        return segment_sums(sizes.take(codes), offsets)

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unique_pieces, codes, offsets = self._pre_tokens(texts)
        ids, starts, sizes = self._encode_distinct(unique_pieces)
        blocks = np.split(codes, range(_BLOCK_PIECES, len(codes), _BLOCK_PIECES))
        ordered_ids = [
            ids.take(concat_ranges(starts.take(block), sizes.take(block)))
            for block in blocks
        ]
        return np.concatenate(ordered_ids), segment_sums(sizes.take(codes), offsets)

    def _has_added_token(self, strings: pa.Array) -> np.ndarray:
        found = np.zeros(len(strings), bool)
        content = to_byte_buffers(strings)[0].tobytes()
        for token in self._added:
            if token.encode() in content:
                found |= pc.match_substring(strings, token).to_numpy(
                    zero_copy_only=False
                )
        return found

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Dictionary-encode the pre-tokens, returning distinct values, a code per occurrence and per-text offsets."""
        blocks = (
            self._split(texts[block])
            for block in iter_slices(texts, _SPLIT_BLOCK_BYTES)
        )
        pieces, hashes, counts = zip(*blocks)
        codes, unique_indices = factorize_keys(np.concatenate(hashes))
        return (
            pa.concat_arrays(pieces).take(unique_indices),
            codes,
            sizes_to_offsets(np.concatenate(counts)),
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return all pre-tokens, the 64-bit hashes used to deduplicate them, and the count per text.

        A text that contains an added token is left unsplit for the library to encode.
        """
        data, byte_offsets = to_byte_buffers(texts)
        char_to_byte_offset = np.append(
            np.flatnonzero(is_utf8_start_byte(data)), len(data)
        )
        char_offsets = np.searchsorted(char_to_byte_offset, byte_offsets)
        is_boundary = self._cuts(decode_code_points(data), char_offsets)
        for text_index in np.flatnonzero(self._has_added_token(texts)):
            is_boundary[char_offsets[text_index] + 1 : char_offsets[text_index + 1]] = (
                False
            )
        piece_offsets = char_to_byte_offset[np.flatnonzero(is_boundary)]
        hashes = hash_ranges(data, piece_offsets[:-1], piece_offsets[1:])
        return (
            to_binary_array(data, piece_offsets),
            hashes,
            np.diff(np.searchsorted(piece_offsets, byte_offsets)),
        )

    def _cuts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark where pre-tokens start: contractions, and runs of one character class with an optional leading space."""
        char_classes = self._classes(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[offsets] = True
        last_whitespace = np.flatnonzero(
            (char_classes == _BLANK) & is_boundary[1:] & ~is_text_start[1:]
        )
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
        is_boundary |= is_text_start

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for position, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + position]]
                matches = matches[code_points[matches + position] == ord(letter)]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        return is_boundary

    def _encode_distinct(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct pre-tokens, returning a flat ID array and each pre-token's start offset and token count."""
        data, offsets = to_byte_buffers(pieces)
        lengths = np.diff(offsets)
        lookup_indices = pc.index_in(pieces, self.whole_tokens).fill_null(-1).to_numpy()
        has_added_token = self._has_added_token(pieces)
        is_single_token = (lookup_indices >= 0) & ~has_added_token
        is_short = (
            ~is_single_token & ~has_added_token & (lengths <= _MAX_VECTORIZED_BYTES)
        )

        single_indices = np.flatnonzero(is_single_token)
        short_indices = np.flatnonzero(is_short)
        results = [
            (
                single_indices,
                self._whole_ids[lookup_indices[single_indices]],
                np.ones(len(single_indices), np.int64),
            )
        ]
        results += self._merge(short_indices, data, offsets)
        for piece_index in np.flatnonzero(~is_single_token & ~is_short):
            ids = self._library.encode(
                pieces[piece_index].as_py().decode(), add_special_tokens=False
            ).ids
            results.append(([piece_index], np.array(ids, np.int32), [len(ids)]))

        piece_indices, ids, sizes = (np.concatenate(column) for column in zip(*results))
        inverse_order = np.empty(len(pieces), np.int64)
        inverse_order[piece_indices] = np.arange(len(pieces))
        return ids, sizes_to_offsets(sizes)[inverse_order], sizes[inverse_order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        ranks[ranks < 0] = _NO_MERGE
        return ranks

    def _merge(
        self, piece_indices: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Merge each pre-token's lowest-rank pair until none remains, yielding (indices, ids, sizes) batches.

        Pre-tokens of equal length form the columns of a matrix. Each step shortens them by one token,
        after which they are processed together with the pre-tokens that start at that length.
        """
        lengths = np.diff(offsets)[piece_indices].astype(np.uint8)
        max_length = int(lengths.max(initial=0))
        active, ids = piece_indices[:0], np.zeros((max_length, 0), np.int32)
        ranks = ids
        for size in range(max_length, 0, -1):
            new_indices = piece_indices[lengths == size]
            positions = np.arange(size, dtype=np.int32)[:, None]
            raw_bytes = data.take(offsets[new_indices] + positions).astype(np.uint16)
            active, ids = np.append(active, new_indices), np.hstack(
                [ids, self._byte_ids.take(raw_bytes)]
            )
            ranks = np.hstack(
                [
                    ranks,
                    self._byte_pair_ranks.take(
                        raw_bytes << 8 | np.roll(raw_bytes, -1, axis=0)
                    ),
                ]
            )
            ranks[-1] = _NO_MERGE
            best = (ranks << _POSITION_BITS | positions).min(axis=0)
            done = best >> _POSITION_BITS == _NO_MERGE
            yield active[done], ids.compress(done, axis=1).T.ravel(), np.full(
                done.sum(), size
            )

            active, best, ids, ranks = (
                array.compress(~done, axis=-1) for array in (active, best, ids, ranks)
            )
            merge_pos = best % _MAX_VECTORIZED_BYTES
            columns = np.arange(len(active))
            is_before_merge = positions[:-1] < merge_pos
            ids, ranks = (
                matrix[1:] + is_before_merge * (matrix[:-1] - matrix[1:])
                for matrix in (ids, ranks)
            )
            merged_ids = ids[merge_pos, columns] = self._merged_ids.take(
                best >> _POSITION_BITS
            )
            ranks[merge_pos - 1, columns] = self._ranks(
                ids[merge_pos - 1, columns], merged_ids
            )
            ranks[merge_pos, columns] = self._ranks(
                merged_ids, ids[np.minimum(merge_pos + 1, size - 2), columns]
            )
