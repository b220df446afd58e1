"""Candidate generation for a set similarity join, using a forest of Chosen Path trees.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each node selects ``BRANCHING_FACTOR`` MinHash tokens by hashing its path, and routes a document to one
child per token. Two documents share a token with probability equal to their Jaccard similarity, so a
similar pair stays together along some path, while most documents are singletons after the first level.

A node stops branching when it is small, and its members are then compared pairwise. It also stops when
it is dense: its members are so similar that its children would hold more pairs than it does. Large nodes
are split with shuffles; once a node fits in a single task, that task builds the rest of its subtree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktally.llm.arrays import to_byte_buffers, run_offsets
from docktally.llm.components import label_components
from docktally.llm.corpus import Columns, map_groups, aggregate_per_key
from docktally.llm.shingles import SIGNATURE_TOKENS, TOKEN_TYPE
from docktally.plans.staging import Materializer

BRANCHING_FACTOR = 2

# Maximum node size handled by a single task. The signatures of such a node take half a megabyte.
TASK_MEMBERS = 2048

# Branching must reduce a node's pair count to at most this fraction, which bounds the tree depth.
_DENSE_NODE_THRESHOLD = 0.9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and target recall for near-duplicate detection.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    recall: float = 0.99999
    leaf_size: int = 256

    def __post_init__(self) -> None:
        if (
            not 100 / BRANCHING_FACTOR < self.threshold_percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "the threshold must be over 50 percent, and the recall between 0 and 1"
            )

    @property
    def trees(self) -> int:
        """Number of independent trees needed to stay within half of the false-negative budget.

        The paths that a pair shares form a branching process. With two branches, its extinction
        probability at any depth is at most ``((1 - s) / s) ** 2`` for similarity ``s``.
        """
        miss_probability = (100 / self.threshold_percent - 1) ** BRANCHING_FACTOR
        return (
            math.ceil(math.log((1 - self.recall) / 2, miss_probability))
            if miss_probability
            else 1
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching signature tokens per pair, set to use the other half of the false-negative budget."""
        p = self.threshold_percent / 100
        n = SIGNATURE_TOKENS
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > (1 - self.recall) / 2
        )


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        to_byte_buffers(batch["signature"])[0]
        .view(TOKEN_TYPE)
        .reshape(-1, SIGNATURE_TOKENS)
    )


def _expand_child_nodes(members: DataFrame) -> DataFrame:
    token_bytes = TOKEN_TYPE.itemsize
    child_hashes = []
    for branch in map(F.lit, range(BRANCHING_FACTOR)):
        token_index = F.pmod(F.xxhash64("node", branch), SIGNATURE_TOKENS).cast("int")
        child_hashes.append(
            F.xxhash64(
                "node",
                branch,
                F.substring(
                    "signature", token_index * token_bytes + 1, F.lit(token_bytes)
                ),
            )
        )
    return members.select(
        F.explode(F.array(*child_hashes)).alias("node"), "doc_id", "signature"
    )


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop nodes with a single member and add each remaining node's ``size``."""
    return members.join(
        aggregate_per_key(members, "node", F.count("*").alias("size")).filter(
            "size > 1"
        ),
        "node",
    )


def _is_dense(similarity: float | Column) -> bool | Column:
    return similarity * BRANCHING_FACTOR > _DENSE_NODE_THRESHOLD


def _similarity_stats(signatures: np.ndarray) -> tuple[float, int, int]:
    """Return the estimated mean similarity, the first row nearest the median signature, and its Hamming distance."""
    shuffled = np.random.default_rng(0).permutation(signatures)
    distances = (signatures != np.sort(signatures, axis=0)[len(signatures) // 2]).sum(
        axis=1
    )
    return (
        np.mean(shuffled == np.roll(shuffled, 1, axis=0)),
        distances.argmin(),
        distances.min(),
    )


def _find_dense_nodes(large_nodes_df: DataFrame, block_size: int) -> DataFrame:
    """Return the large nodes that are too dense to branch, each with its most representative member as ``hub``.

    Statistics are computed over random blocks, since a whole node may not fit in one task.
    """

    def compute_block_stats(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        blocks = np.split(_signature_matrix(batch), offsets[1:-1])
        similarity, hub_indices, distances = zip(*map(_similarity_stats, blocks))
        hubs = batch.take(offsets[:-1] + hub_indices)
        return {
            "node": hubs["node"],
            "hub": hubs["doc_id"],
            "odd": distances,
            "similarity": similarity,
        }

    block_key = F.xxhash64(
        "node", F.pmod(F.xxhash64("doc_id", "node"), F.ceil(F.col("size") / block_size))
    )
    schema = "node long, hub long, odd long, similarity double"
    block_stats_df = map_groups(
        large_nodes_df.withColumn("block", block_key),
        "block",
        ["doc_id"],
        compute_block_stats,
        schema,
    )
    hub = F.min(F.struct("odd", "hub"))["hub"].alias("hub")
    return aggregate_per_key(
        block_stats_df, "node", hub, _is_dense(F.avg("similarity")).alias("dense")
    ).filter("dense")


def _build_subtree(
    signatures: np.ndarray, members: np.ndarray, path: tuple, config: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Build a node's subtree in memory, yielding two-row arrays of hub indices and their member indices."""
    node_signatures = signatures[members]
    if len(members) <= config.leaf_size:
        hubs = label_components(
            (node_signatures[:, None] == node_signatures).sum(axis=2, dtype=np.uint8)
            >= config.min_agreement
        )
        yield np.stack([members[hubs], members])[:, np.bincount(hubs)[hubs] > 1]
        return
    similarity, hub_index, _ = _similarity_stats(node_signatures)
    if _is_dense(similarity):
        yield np.stack([np.full_like(members, members[hub_index]), members])
        return
    for branch, token_index in enumerate(
        np.random.default_rng(path).integers(SIGNATURE_TOKENS, size=BRANCHING_FACTOR)
    ):
        order = np.argsort(node_signatures[:, token_index], stable=True)
        for start, stop in pairwise(
            run_offsets(node_signatures[order, token_index]).tolist()
        ):
            if stop - start > 1:
                yield from _build_subtree(
                    signatures,
                    members[order[start:stop]],
                    (*path, branch, stop),
                    config,
                )


def _build_subtrees(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def process_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        signatures = _signature_matrix(batch)
        node_ids = batch["node"].to_numpy().view(np.uint64)
        assignments = [np.zeros((2, 0), np.int64)]
        for start, stop in pairwise(offsets.tolist()):
            assignments += _build_subtree(
                signatures, np.arange(start, stop), (int(node_ids[start]),), config
            )
        hubs, members = batch["doc_id"].to_numpy()[np.hstack(assignments)]
        return {"hub": hubs, "doc_id": members}

    return map_groups(
        nodes_df, "node", ["doc_id"], process_batch, "hub long, doc_id long"
    )


def find_candidate_groups(
    sketches_df: DataFrame, config: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Return candidate groups (``hub``, ``doc_id``) such that similar pairs share one. Each group includes its hub.

    Within a leaf, members connected by matching signatures are grouped with the first of them as hub.
    Different trees mostly find the same documents, and their results are merged by hub and deduplicated,
    so additional trees do not repeat the comparison of full sets.
    """
    roots_df = sketches_df.select(
        "doc_id", F.posexplode("roots").alias("branch", "token")
    )
    roots_df = roots_df.select(F.xxhash64("branch", "token").alias("node"), "doc_id")
    level_df = keep(
        _drop_singleton_nodes(roots_df).join(
            sketches_df.select("doc_id", "signature"), "doc_id"
        )
    )
    fits_in_task = F.col("size") <= TASK_MEMBERS
    small_node_dfs = []
    group_dfs = []
    while True:
        small_node_dfs.append(
            level_df.filter(fits_in_task).select("node", "doc_id", "signature")
        )
        large_nodes_df = level_df.filter(~fits_in_task)
        if large_nodes_df.isEmpty():
            break
        classified_df = keep(
            large_nodes_df.join(
                _find_dense_nodes(large_nodes_df, config.leaf_size), "node", "left"
            )
        )
        group_dfs.append(
            classified_df.filter("hub IS NOT NULL").select("hub", "doc_id")
        )
        branching_df = classified_df.filter("hub IS NULL")
        if branching_df.isEmpty():
            break
        level_df = keep(_drop_singleton_nodes(_expand_child_nodes(branching_df)))
    group_dfs.append(_build_subtrees(reduce(DataFrame.union, small_node_dfs), config))
    return keep(reduce(DataFrame.union, group_dfs).distinct())
