"""Detect boilerplate lines shared by many documents in a corpus, such as notices, menus and footers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.llm.arrays import (
    to_byte_buffers,
    combine_hashes,
    factorize_keys,
    parent_indices,
    segment_sums,
)
from docktally.llm.corpus import Columns, prepare_documents, map_texts
from docktally.llm.text import hash_ranges
from docktally.plans.staging import workspace

# Duplicates and near-duplicates also share most of their lines. To avoid treating them as boilerplate,
# shared lines are flagged only if they make up less than this fraction of a text.
MAX_BORROWED_SHARE = 1 / 3


def line_ranges(
    data: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each line, excluding line feeds."""
    line_bounds = np.union1d(text_bounds, np.flatnonzero(data == ord("\n")) + 1)
    return line_bounds[:-1], line_bounds[1:] - (data[line_bounds[1:] - 1] == ord("\n"))


def _count_documents_per_line(batch: pa.RecordBatch) -> Iterator[Columns]:
    data, text_bounds = to_byte_buffers(batch["text"])
    starts, ends = line_ranges(data, text_bounds)
    hashes = hash_ranges(data, starts, ends)
    text_ids = np.searchsorted(text_bounds, starts, "right")
    _, distinct_indices = factorize_keys(
        combine_hashes([hashes, text_ids.view(np.uint64)])
    )
    line_hashes, counts = np.unique(hashes[distinct_indices], return_counts=True)
    yield {"line": line_hashes.view(np.int64), "documents": counts}


@dataclass(frozen=True)
class SharedLines:
    """The sorted 64-bit hashes of the shared lines."""

    hashes: bytes = field(default=b"", repr=False)

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int = 10, min_share: float = 1e-5
    ) -> SharedLines:
        """Find shared lines by document frequency. Only hashes and counts are shuffled.

        A line is shared if its frequency is at least ``min_documents`` and at least ``min_share`` of the total
        over all lines. This caps the result at ``1 / min_share`` hashes, small enough for a task closure.
        """
        partial_counts = map_texts(
            prepare_documents(docs),
            _count_documents_per_line,
            "line long, documents long",
        )
        with_total = partial_counts.rollup("line").agg(
            F.sum("documents").alias("documents")
        )
        with workspace(docs.sparkSession, "shared-lines") as materialize:
            frequent = materialize(
                with_total.filter(F.col("documents") >= min_documents)
            )
            total = frequent.agg(F.max("documents")).first()[0] or 0
            shared = (
                frequent.dropna()
                .filter(F.col("documents") >= min_share * total)
                .toArrow()
            )
        return cls(np.sort(shared["line"].to_numpy().view(np.uint64)).tobytes())

    def borrowed(
        self, hashes: np.ndarray, char_counts: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the shared lines in texts whose content is mostly original."""
        shared_hashes = np.frombuffer(self.hashes, np.uint64)
        is_shared = np.searchsorted(shared_hashes, hashes, "right") > np.searchsorted(
            shared_hashes, hashes
        )
        is_original = segment_sums(
            char_counts * is_shared, bounds
        ) < MAX_BORROWED_SHARE * segment_sums(char_counts, bounds)
        return is_shared & is_original[parent_indices(bounds)]
