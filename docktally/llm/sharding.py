"""Shuffle a corpus uniformly at random into equal-sized shards, entirely in Spark SQL.

Documents start in source partitions, and each shard is split into segments. A hypergeometric matrix gives
the number of rows each source sends to each segment. Each source permutes its rows and distributes them by
those counts, and each segment permutes the rows it receives, so every corpus order is equally likely.

A document's source is derived from its id rather than its input file. The result therefore depends only on
the ids, the seed and the number of shards, and task retries are deterministic. Sources and segments hold
about three times the square root of the row count, so no task processes an entire large shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.functions.expressions import with_columns, select_columns, aggregate_by
from docktally.llm.corpus import deduplicate_by_key
from docktally.llm.hypergeometric import communication_matrix
from docktally.plans.joins import union_by_name
from docktally.plans.staging import stage

# Approximate number of input rows per cell of the communication matrix.
ROWS_PER_CELL = 8


@dataclass(frozen=True)
class _SegmentLayout:
    """Segment counts and offsets. Segments are the matrix's targets, numbered consecutively across shards."""

    rows: int
    shards: int

    @property
    def sources(self) -> int:
        return 2 + math.isqrt(self.rows // ROWS_PER_CELL)

    @property
    def segments_per_shard(self) -> int:
        return -(-self.sources // self.shards)

    @property
    def shard(self) -> str:
        return f"(target div {self.segments_per_shard})"

    @property
    def first_slot(self) -> str:
        base_size, remainder = divmod(self.rows, self.shards)
        shard_size = f"({base_size}L + int({self.shard} < {remainder}))"
        return f"({shard_size} * (target % {self.segments_per_shard}) div {self.segments_per_shard})"

    @property
    def rows_before(self) -> str:
        base_size, remainder = divmod(self.rows, self.shards)
        return f"{self.shard} * {base_size}L + least({self.shard}, {remainder}) + {self.first_slot}"


def _with_shard_and_slot(df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. The ids must be unique and are scanned more than once."""
    if shards < 1:
        raise ValueError(f"there must be at least one shard: {shards}")
    layout = _SegmentLayout(df.count(), shards)

    def hash_expr(salt: str) -> str:
        return f"xxhash64({seed}L, '{salt}', bigint(row.doc_id))"

    packed = df.select(F.struct("*").alias("row"))
    with_source = with_columns(
        packed, source=f"pmod({hash_expr('source')}, {layout.sources})"
    )
    source_sizes = aggregate_by(with_source, ["source"], rows="count(*)")
    n_targets = shards * layout.segments_per_shard
    cells = communication_matrix(
        source_sizes, layout.sources, layout.rows_before, n_targets, seed
    ).drop("rows")

    # Sort each cell just before the first permuted row it covers, then forward-fill its target.
    source_window = f"PARTITION BY source ORDER BY target NULLS FIRST, {hash_expr('deal')}, row.doc_id"
    with_offsets = with_columns(
        union_by_name(with_source, cells),
        before=f"coalesce(before, row_number() OVER ({source_window}) - 1)",
    )
    fill_window = "PARTITION BY source ORDER BY before, target NULLS LAST ROWS UNBOUNDED PRECEDING"
    with_target = select_columns(
        with_offsets, "row", target=f"last(target, true) OVER ({fill_window})"
    ).filter("row IS NOT NULL")

    target_window = f"PARTITION BY target ORDER BY {hash_expr('slot')}, row.doc_id"
    slot = f"{layout.first_slot} + row_number() OVER ({target_window}) - 1"
    sharded = select_columns(
        with_target, "row", shard=f"int({layout.shard})", slot=slot
    )
    passthrough_columns = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return sharded.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        "slot",
    )


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``text_crc32``, ``shard`` and 0-based ``slot`` in the shard.

    If the count does not divide evenly, the first shards get one extra document, so the last shards are
    empty when there are fewer documents than shards. A null text has 0 bytes and checksum 0. Duplicate
    texts are assigned independently. The text column is not shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    metadata = deduplicate_by_key(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return _with_shard_and_slot(stage(metadata, "shard-index"), shards, seed)


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write materialized documents in full to new ``shard=<n>`` directories, as assigned by ``assign_shards``.

    Each Parquet file is sorted by ``slot``. Existing ``shard`` and ``slot`` columns are replaced.
    """
    sharded = _with_shard_and_slot(deduplicate_by_key(docs), shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
