"""Shuffle n-grams in compressed batches, since one Spark row per token would be larger than the corpus.

A cell is a Spark row holding everything that one slice of text sends to one shard: a small uint64
matrix with one column per n-gram, compressed to a few bytes per n-gram. With very many shards, cells
would be nearly empty, so the shuffle runs in multiple hops: cells are first sent to shard ranges, then
merged and repartitioned. Routing never depends on row order, so a retried task sends the same data to
the same partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from docktally.llm.arrays import run_offsets
from docktally.llm.corpus import Columns, map_batches
from docktally.session import get_shuffle_partitions

CELL_SCHEMA = "shard long, kind int, cell binary"

# Cells of the same kind are decoded into one batch until it reaches this many columns.
BATCH_COLUMNS = 1 << 19

# Maximum number of cells that one matrix is partitioned into.
FAN_OUT = 1024

_HEADER_BYTES = 16


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Transpose values into byte planes and compress them, so that unused high bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = []
    for plane in values.view(np.uint8).reshape(-1, values.itemsize).T:
        blocks += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*blocks, compressor.flush()])


def _byte_unshuffle(compressed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(compressed), np.uint8
    )
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


@dataclass(frozen=True)
class CellCodec:
    """Encodes matrices as cells for a given number of ``shards``. Values in ``common`` are dictionary-encoded."""

    shards: int
    common: pd.Index = field(default_factory=lambda: pd.Index([0], dtype=np.uint64))

    @property
    def spans(self) -> list[int]:
        """Number of shards that a cell covers after each shuffle hop, ending at one."""
        spans = [1]
        while spans[0] * FAN_OUT < self.shards:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def pack(self, matrix: np.ndarray) -> bytes:
        """Serialize a matrix into a compressed cell."""
        values = matrix.ravel()
        codes = self.common.get_indexer(values) + 1
        compressed_codes = _byte_shuffle(codes.astype("<u4"))
        return (
            np.array([len(matrix), len(compressed_codes)], "<u8").tobytes()
            + compressed_codes
            + _byte_shuffle(values[codes == 0])
        )

    def unpack(self, cell: bytes) -> np.ndarray:
        """Deserialize a cell into its matrix."""
        num_rows, codes_length = np.frombuffer(cell, "<u8", 2).tolist()
        codes = _byte_unshuffle(
            cell[_HEADER_BYTES : _HEADER_BYTES + codes_length], "<i4"
        )
        values = self.common.to_numpy().take(codes - 1)
        values[codes == 0] = _byte_unshuffle(
            cell[_HEADER_BYTES + codes_length :], "<u8"
        )
        return values.reshape(num_rows, -1)

    def single(self, shard: int, kind: int, matrix: np.ndarray) -> Columns:
        """Encode a matrix as a single ``CELL_SCHEMA`` row."""
        return {"shard": [shard], "kind": [kind], "cell": [self.pack(matrix)]}

    def deal(
        self, shard_ids: np.ndarray, kind: int, matrix: np.ndarray, hop: int = 0
    ) -> Columns:
        """Partition the matrix columns by target shard into ``CELL_SCHEMA`` rows.

        A cell addressed to a shard range stores the shard IDs as an extra last row and is tagged with
        ``~kind``. Each task picks the forwarding shard within the range from its own partition ID.
        """
        if (span := self.spans[hop]) > 1:
            matrix, kind = np.vstack([matrix, shard_ids]), ~kind
            shard_ids = (
                shard_ids // span * span + TaskContext.get().partitionId() % span
            )
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), stable=True
        )
        offsets = run_offsets(shard_ids[order])
        cells = [
            self.pack(matrix.take(order[start:stop], axis=1))
            for start, stop in pairwise(offsets.tolist())
        ]
        target_shards = shard_ids[order[offsets[:-1]]].astype(np.int64)
        return {"shard": target_shards, "kind": [kind] * len(cells), "cell": cells}

    def opened(self, rows: Iterator[dict]) -> Iterator[tuple[int, np.ndarray]]:
        """Decode ``CELL_SCHEMA`` rows into (kind, matrix) batches, concatenating consecutive cells of one kind."""
        for kind, kind_rows in groupby(rows, lambda row: row["kind"]):
            matrices, num_columns = [], 0
            for row in kind_rows:
                if num_columns >= BATCH_COLUMNS:
                    yield kind, np.hstack(matrices)
                    matrices, num_columns = [], 0
                matrices.append(self.unpack(row["cell"]))
                num_columns += matrices[-1].shape[1]
            yield kind, np.hstack(matrices)


def map_shards(
    cells: DataFrame,
    codec: CellCodec,
    func: Callable[[int, Iterator[tuple[int, np.ndarray]]], Iterable[Columns]],
    schema: str = CELL_SCHEMA,
) -> DataFrame:
    """Call ``func`` with the shard and (kind, matrix) batches of each run of same-shard rows, without shuffling."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
            yield from func(shard, codec.opened(shard_rows))

    return map_batches(cells, map_partition, schema)


def filter_by_kind(cells: DataFrame, kind: int) -> DataFrame:
    """Return the cells of one kind, whether addressed to a single shard or a shard range."""
    return cells.where(cells["kind"].isin(kind, ~kind))


def _partition_by_shard(cells: DataFrame) -> DataFrame:
    # Shards are equal in size, so round-robin assignment by shard ID balances better than hash partitioning.
    partitioned_df = cells.repartitionById(
        get_shuffle_partitions(cells.sparkSession), cells["shard"].cast("int")
    )
    return partitioned_df.sortWithinPartitions("shard", "kind")


def _forward_cells(
    codec: CellCodec, hop: int, shard: int, cells: Iterator[tuple[int, np.ndarray]]
) -> Iterator[Columns]:
    for kind, matrix in cells:
        yield (
            codec.deal(matrix[-1], ~kind, matrix[:-1], hop)
            if kind < 0
            else codec.single(shard, kind, matrix)
        )


def shuffle_to_shards(
    cells: DataFrame, codec: CellCodec, stored_cells: DataFrame | None = None
) -> DataFrame:
    """Shuffle ``cells`` and any ``stored_cells`` to their target shards, sorted by kind within each shard."""
    for hop in range(1, len(codec.spans)):
        cells = map_shards(
            _partition_by_shard(cells), codec, partial(_forward_cells, codec, hop)
        )
    return _partition_by_shard(
        cells if stored_cells is None else cells.union(stored_cells)
    )
