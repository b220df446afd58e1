"""Compute word shingle sets and their MinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docktally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_offsets,
    combine_hashes,
    to_list_array,
    mix64,
    concat_ranges,
)
from docktally.llm.corpus import Columns, map_texts
from docktally.llm.text import split_words

SIGNATURE_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    padded_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, n_words)] = words.hashes
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    shingles = combine_hashes(padded[shift : shift - width] for shift in range(width))[
        concat_ranges(padded_starts, sizes)
    ]

    bounds = sizes_to_offsets(sizes)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first = np.append(shingles != np.roll(shingles, 1), True)
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def _compute_minhashes(
    values: np.ndarray, bounds: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return each set's minimum under ``n_permutations`` independent permutations, or zeros for an empty set."""
    is_nonempty = np.diff(bounds) > 0
    starts = bounds[:-1][is_nonempty]
    multipliers = (
        mix64(
            np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(values.dtype)
        | 1
    )
    minhashes = np.zeros((len(is_nonempty), n_permutations), values.dtype)
    minhashes[is_nonempty] = np.column_stack(
        [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
    )
    return minhashes


def compute_sketches(docs: DataFrame, width: int, root_tokens: int) -> DataFrame:
    """Return each document's ``n_shingles``, a ``digest`` of its shingle set, and its MinHash values.

    The ``roots`` use 64 bits because they must distinguish documents across the whole corpus. The
    ``signature`` values only need to distinguish similar documents, so they use 16 bits.
    """

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, bounds = shingle_sets(batch["text"], width)
        row_offsets = np.arange(len(batch) + 1)
        roots = _compute_minhashes(shingles, bounds, root_tokens).view(np.int64)
        signatures = _compute_minhashes(
            shingles.astype(np.uint32), bounds, SIGNATURE_TOKENS
        ).astype(TOKEN_TYPE)
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(bounds),
            "digest": [
                hashlib.sha256(shingles[a:b]).digest()[:16]
                for a, b in pairwise(bounds.tolist())
            ],
            "roots": to_list_array(roots.ravel(), row_offsets * root_tokens),
            "signature": to_binary_array(
                signatures.ravel(), row_offsets * SIGNATURE_TOKENS
            ),
        }

    schema = "doc_id long, n_shingles long, digest binary, roots array<long>, signature binary"
    return map_texts(docs, sketch_batch, schema)


def compute_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id`` and its full set of ``shingles``."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, bounds = shingle_sets(batch["text"], width)
        yield {
            "doc_id": batch["doc_id"],
            "shingles": to_list_array(shingles.view(np.int64), bounds),
        }

    return map_texts(docs, shingle_batch, "doc_id long, shingles array<long>")
