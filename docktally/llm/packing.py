"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Pieces that do not fill a sequence are hash-partitioned
into shards of bounded size. Each shard is solved by several islands of the genetic algorithm in
``grouping_ga``. The islands run as separate Spark groups, and between epochs a shuffle migrates each
island's best packing to the next island in its ring. That shuffle carries only lengths and bin numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktally.llm.arrays import to_binary_array, sizes_to_offsets, parent_indices
from docktally.llm.bpe import ENCODE_SLICE_BYTES, Encoder
from docktally.llm.corpus import Columns, prepare_documents, map_texts
from docktally.llm.grouping_ga import BinPacker
from docktally.plans.staging import stage
from docktally.session import get_shuffle_partitions

_POPULATION_SCHEMA = "shard long, island long, sizes array<long>, bins array<long>, n_bins long, evenness long"
_INITIAL_POPULATION_NOISE = 0.004


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings.

    ``births`` is the number of offspring per island per epoch, and ``seed`` makes the search reproducible.
    """

    shard_pieces: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births: int = 150
    seed: int = 0


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, its ``start`` in the document, ``length``
    and ``token_ids`` (little-endian 32-bit integers). ``end_id`` is appended to every document, so a null
    or empty text yields a single one-token piece. When a document is split, the short piece comes first.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        token_ids, token_offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(token_offsets) + 1
        piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
        doc_indices = parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + capacity * piece_indices
        lengths = np.minimum(ends, capacity)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "token_ids": to_binary_array(
                np.insert(token_ids, token_offsets[1:], end_id).astype("<u4"),
                sizes_to_offsets(lengths),
            ),
        }

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_texts(prepare_documents(docs), chunk_batch, schema, ENCODE_SLICE_BYTES)


def _run_epoch(
    individuals: DataFrame,
    epoch: int,
    n_partitions: int,
    capacity: int,
    plan: EvolutionConfig,
) -> DataFrame:
    """Evolve each island for one epoch, keeping its best packings and copying the top one to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island = group["island"][0].as_py()
        packer = BinPacker(group["sizes"][0].values.to_numpy(), capacity)
        rng = np.random.default_rng([plan.seed, shard, island, epoch])
        if epoch:
            candidates = (row.values.to_numpy() for row in group["bins"])
            packings = sorted(
                candidates,
                key=lambda packing: (packer.cost(packing), packing.tobytes()),
            )
        else:
            packings = [
                packer.founder(rng, _INITIAL_POPULATION_NOISE * (island + n))
                for n in range(plan.population)
            ]
        packings = packer.evolve(packings[: plan.population], plan.births, rng)
        output_packings = [*packings, packings[0]]
        n_bins, evenness = zip(*map(packer.cost, output_packings))
        return pa.table(
            {
                "shard": [shard] * len(output_packings),
                "island": [island] * len(packings) + [(island + 1) % plan.islands],
                "sizes": [packer.sizes] * len(output_packings),
                "bins": output_packings,
                "n_bins": n_bins,
                "evenness": evenness,
            }
        )

    # Islands are small but CPU-heavy, so set the partition count explicitly to prevent AQE coalescing.
    by_island = individuals.repartition(n_partitions, "shard", "island").groupBy(
        "shard", "island"
    )
    return by_island.applyInArrow(evolve_island, _POPULATION_SCHEMA)


def _optimize_bins(
    short_pieces: DataFrame, n_shards: int, capacity: int, plan: EvolutionConfig
) -> DataFrame:
    """Assign a ``bin`` to each ``slot`` of each ``shard``, with slots ordered by descending piece length."""
    sizes = short_pieces.groupBy("shard").agg(
        F.sort_array(F.collect_list("length"), asc=False).alias("sizes")
    )
    individuals = sizes.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(plan.islands - 1)))
    )
    n_partitions = min(
        n_shards * plan.islands, get_shuffle_partitions(short_pieces.sparkSession)
    )
    for epoch in range(plan.epochs):
        individuals = _run_epoch(individuals, epoch, n_partitions, capacity, plan)
    best = individuals.groupBy("shard").agg(
        F.min(F.struct("n_bins", "evenness", "bins")).alias("best")
    )
    return best.select("shard", F.posexplode("best.bins").alias("slot", "bin"))


def pack(
    pieces: DataFrame, capacity: int = 1024, plan: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` within it.

    Sequences have no gaps and at most ``capacity`` tokens. No shard uses more sequences than best-fit
    decreasing would. Length ties are broken by id, and the result is independent of input partitioning.
    Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.col("length")
    n_total, n_short, n_full = pieces.agg(
        F.count("*"),
        F.count_if(length.between(1, capacity - 1)),
        F.count_if(length == capacity),
    ).first()
    if n_short + n_full < n_total:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    n_short_shards, n_full_shards = (
        max(1, math.ceil(n / plan.shard_pieces)) for n in (n_short, n_full)
    )

    piece_hash = F.xxhash64("doc_id", "piece")
    shard = F.when(length < capacity, F.pmod(piece_hash, n_short_shards))
    shard = shard.otherwise(n_short_shards + F.pmod(piece_hash, n_full_shards))
    sharded = pieces.select(F.struct("*"), length.cast("long"), shard).toDF(
        "row", "length", "shard"
    )
    longest_first = Window.partitionBy("shard").orderBy(
        length.desc(), "row.doc_id", "row.piece"
    )
    slot = F.row_number().over(longest_first) - 1
    bins = _optimize_bins(
        sharded.filter(length < capacity), n_short_shards, capacity, plan
    )
    assigned = sharded.withColumn("slot", slot).join(bins, ["shard", "slot"], "left")
    assigned = assigned.withColumn(
        "sequence_id", F.shiftleft("shard", 32) + F.coalesce("bin", "slot")
    )
    offset = (
        F.sum(length).over(Window.partitionBy("sequence_id").orderBy("slot")) - length
    )
    return assigned.withColumn("offset", offset).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    concatenated = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
