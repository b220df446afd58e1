"""Verify Jaccard similarity links within candidate groups exactly, without enumerating all pairs.

Each member is first compared with its group's hub, which resolves most groups. A member that does not
match the hub may still match another member, but an upper bound based on its unique shingles usually rules
that out. If few such members remain, they are compared with the whole group in tiles of bounded size. A
group with many, such as the pages of one site, is first split by prefix filtering on the rarest shingles.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktally.llm.components import label_components
from docktally.llm.corpus import Columns, map_groups, aggregate_per_key
from docktally.plans.joins import BitmapKeyFilter
from docktally.plans.staging import Materializer

# A tile is a pair of blocks. A block holds about this many members or shingles, whichever limit is hit first.
BLOCK_MEMBERS = 128
BLOCK_SHINGLES = 512_000

# Tiling replicates each set at most twice per outer block (a block of members not linked to the hub). Groups
# with more than MAX_OUTER_BLOCKS of them are split recursively, for up to _MAX_SPLIT_ROUNDS rounds.
MAX_OUTER_BLOCKS = 4
_MAX_SPLIT_ROUNDS = 3

_COLUMN_BATCH_SIZE = 8192


def meets_jaccard_threshold(common, size, other_size, threshold_percent: int):
    """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays and Spark columns."""
    return 100 * common >= threshold_percent * (size + other_size - common)


def intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes by matrix multiplication over the values found in multiple sets."""
    sizes = pc.list_value_length(sets).to_numpy()
    codes, _ = pd.factorize(sets.flatten().to_numpy())
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), columns[in_batch].max() + 1 - start), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _against_hubs(
    groups: DataFrame, sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Compare each member with its hub, returning ``size``, ``extras`` (shingles not in the hub) and ``linked``."""
    non_hubs = groups.where("doc_id != hub")
    hubs = BitmapKeyFilter(groups, "hub").likely(sets.toDF("hub", "hub_shingles"))
    paired = non_hubs.join(
        BitmapKeyFilter(non_hubs, "doc_id").likely(sets), "doc_id"
    ).join(hubs, "hub")
    compared = paired.select(
        "hub",
        "doc_id",
        F.size("shingles").cast("long").alias("size"),
        F.size("hub_shingles").alias("hub_size"),
        F.array_except("shingles", "hub_shingles").alias("extras"),
    )
    is_linked = meets_jaccard_threshold(
        F.col("size") - F.size("extras"),
        F.col("size"),
        F.col("hub_size"),
        threshold_percent,
    )
    hub_rows = groups.where("doc_id = hub").join(
        sets.select("doc_id", F.size("shingles").alias("size")), "doc_id"
    )
    hub_rows = hub_rows.select("hub", "doc_id", "size", F.array(), F.lit(True))
    return compared.select(
        "hub", "doc_id", "size", "extras", is_linked.alias("linked")
    ).union(hub_rows)


def _prune_by_similarity_bound(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Keep the members of unresolved groups whose similarity upper bound meets the threshold.

    The bound assumes that a member is paired with the group's smallest set and shares all but its unique shingles.
    """
    is_unresolved = ~F.bool_and("linked") & (F.count("*") > 2)
    group_stats = aggregate_per_key(
        members,
        "hub",
        F.min("size").alias("smallest"),
        is_unresolved.alias("unsettled"),
    )
    members = members.join(group_stats.where("unsettled"), "hub")
    extras = members.select("hub", "doc_id", F.explode("extras").alias("shingle"))
    # Group by a hash to avoid skew: with ``hub`` as a grouping key, Spark would reuse the join's
    # partitioning and keep a whole group in one task.
    shingle_counts = extras.groupBy(F.xxhash64("hub", "shingle")).agg(
        F.min("hub").alias("hub"),
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("holders"),
    )
    unique_counts = (
        shingle_counts.where("holders = 1")
        .groupBy("hub", "doc_id")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    could_link = meets_jaccard_threshold(
        max_overlap,
        F.col("size"),
        F.greatest(max_overlap, "smallest"),
        threshold_percent,
    )
    candidates = members.join(unique_counts, ["hub", "doc_id"], "left").where(
        could_link
    )
    return candidates.select("hub", "doc_id", "size", "linked")


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Add each group's block counts: ``inner`` for members linked to the hub, ``outer`` for the rest."""
    block_fraction = F.greatest(
        F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_MEMBERS)
    )
    block_counts = aggregate_per_key(
        members,
        "hub",
        F.ceil(F.sum(F.when(~F.col("linked"), block_fraction))).alias("outer"),
        F.ceil(F.sum(F.when(F.col("linked"), block_fraction).otherwise(0))).alias(
            "inner"
        ),
    )
    return members.join(block_counts.where(F.col("outer") > 0), "hub")


def _split_by_prefix_filter(
    members: DataFrame, threshold_percent: int, keep: Materializer
) -> DataFrame:
    """Split groups into smaller ones (``hub``, ``doc_id``) so that every similar pair still shares a group.

    Uses positional prefix filtering (Xiao et al., 2008). A member's ``extras`` are ordered rarest first within
    the group, and a final token represents all shingles it shares with the hub. The overlap of two members is
    bounded by either one's suffix length (``rest``) from their first common token. That bound must meet the
    threshold for the smaller member against a set of its own size, and for the larger member against the
    smallest qualifying set with that token, which becomes the new hub.
    """
    extras = members.select(
        "hub", "doc_id", "size", F.explode("extras").alias("shingle")
    )
    tokens = extras.select(
        "hub", "doc_id", "size", F.xxhash64("hub", "shingle").alias("token")
    )
    with_frequency = tokens.join(
        aggregate_per_key(tokens, "token", F.count("*").alias("holders")), "token"
    )
    position = (
        F.row_number().over(
            Window.partitionBy("hub", "doc_id").orderBy("holders", "token")
        )
        - 1
    )
    shared_tokens = with_frequency.withColumn("rest", F.col("size") - position).where(
        "holders > 1"
    )
    hub_tokens = members.select(
        F.xxhash64("hub"), "doc_id", "size", F.col("size") - F.size("extras")
    )
    suffix_size, size = F.col("rest"), F.col("size")
    all_tokens = shared_tokens.select("token", "doc_id", "size", "rest").union(
        hub_tokens
    )
    prefixes = keep(
        all_tokens.where(
            meets_jaccard_threshold(suffix_size, size, suffix_size, threshold_percent)
        )
    )

    hub_candidates = prefixes.where(
        meets_jaccard_threshold(suffix_size, size, size, threshold_percent)
    )
    hubs = aggregate_per_key(
        hub_candidates, "token", F.min(F.struct("size", "doc_id")).alias("hub")
    )
    matched = prefixes.join(hubs, "token").where(
        meets_jaccard_threshold(suffix_size, size, F.col("hub.size"), threshold_percent)
    )
    non_hubs = matched.where("doc_id != hub.doc_id").selectExpr(
        "hub.doc_id AS hub", "doc_id"
    )
    return keep(
        non_hubs.selectExpr("hub", "explode(array(hub, doc_id)) AS doc_id").distinct()
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign tiles (``tile``, ``doc_id``) so each member not linked to the hub is compared with its whole group."""
    outer = F.col("outer")
    inner = F.col("inner")
    id_hash = F.xxhash64("doc_id")
    own_block = F.when(F.col("linked"), outer + F.pmod(id_hash, inner)).otherwise(
        F.pmod(id_hash, outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(F.col("linked"), outer).otherwise(outer + inner) - 1
    )
    block_pairs = members.select(
        "hub", "doc_id", own_block.alias("own"), F.explode(other_blocks).alias("other")
    )
    tile = F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.select(tile.alias("tile"), "doc_id")


def verify_candidate_links(
    groups: DataFrame, sets: DataFrame, threshold_percent: int, keep: Materializer
) -> DataFrame:
    """Return links (``doc_id``, ``other_id``) with the same connected components as the groups' similar pairs."""

    def link_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        ids = batch["doc_id"].to_numpy()
        roots = np.empty(len(ids), np.int64)
        for start, stop in pairwise(bounds.tolist()):
            intersections = intersection_sizes(batch["shingles"][start:stop])
            sizes = intersections.diagonal()
            adjacency = meets_jaccard_threshold(
                intersections, sizes[:, None], sizes, threshold_percent
            )
            roots[start:stop] = start + label_components(adjacency)
        is_non_root = ids[roots] != ids
        return {"doc_id": ids[is_non_root], "other_id": ids[roots[is_non_root]]}

    hub_links, to_tile = [], []
    for splits_remaining in range(_MAX_SPLIT_ROUNDS, -1, -1):
        members = keep(_against_hubs(groups, sets, threshold_percent))
        hub_links.append(
            members.where("linked AND doc_id != hub").select("doc_id", "hub")
        )
        candidates = keep(
            _with_block_counts(
                keep(_prune_by_similarity_bound(members, threshold_percent))
            )
        )
        should_split = (F.col("outer") > MAX_OUTER_BLOCKS) & F.lit(splits_remaining > 0)
        to_tile.append(candidates.where(~should_split))
        oversized = candidates.where(should_split)
        if oversized.isEmpty():
            break
        groups = _split_by_prefix_filter(
            members.join(oversized, ["hub", "doc_id"], "semi"), threshold_percent, keep
        )
    tile_members = reduce(DataFrame.union, to_tile)
    tiles = _tiles(tile_members).join(
        BitmapKeyFilter(tile_members, "doc_id").likely(sets), "doc_id"
    )
    tile_links = map_groups(
        tiles, "tile", ["doc_id"], link_tiles, "doc_id long, other_id long"
    )
    return reduce(DataFrame.union, hub_links, tile_links)
