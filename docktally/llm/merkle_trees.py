"""Build many Merkle trees at once, with an inclusion proof per leaf, using nested Spark SQL aggregations.

A node's rank in its tree is split into a block number and base-``fan_out`` digits. Grouping by all but the
last digit collects siblings into their parent as nested structs; once all digits are rolled up, each block
is a single row. Block roots become the nodes of the next tier, so no row ever holds more than one block.
Exploding the structs then produces every node's proof without a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktally.functions.expressions import (
    with_columns,
    select_columns,
    struct_expr,
    aggregate_by,
)
from docktally.plans import ranking
from docktally.plans.joins import union_by_name
from docktally.plans.staging import stage
from docktally.session import get_shuffle_partitions

# A proof has one step per level, from leaf to root, holding the digests of the left and right siblings.
EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class TreeShape:
    """``fan_out`` consecutive nodes share a parent. ``max_block`` limits memory use without affecting digests."""

    fan_out: int = 2
    max_block: int = 256

    def __post_init__(self) -> None:
        if not 2 <= self.fan_out <= self.max_block:
            raise ValueError("the fan-out must be at least 2, and fit into a block")

    def digits_for(self, width: int) -> int:
        """Return the number of rank digits per block for a tier whose widest tree has ``width`` nodes."""
        digits = 1
        while (
            self.fan_out**digits < width
            and self.fan_out ** (digits + 1) <= self.max_block
        ):
            digits += 1
        return digits


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


class _TreeLevel(NamedTuple):
    """One tier's materialized nodes (``tree``, ``rank``, ``item``, ``digest``) and its block layout."""

    nodes: DataFrame
    fan_out: int
    digits: int

    @property
    def block_size(self) -> int:
        return self.fan_out**self.digits

    def block_roots(self) -> DataFrame:
        """Return the block roots as the next tier's nodes, with ``item`` set to the block number."""
        blocks = self._nested(
            select_columns(self.nodes, "tree", "rank", node="struct(digest)")
        )
        return select_columns(
            blocks, "tree", rank="block", item="block", digest="node.digest"
        )

    def prove(self, block_proofs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Derive each node's ``proof`` from its block's proof, propagating the block's ``passthrough_cols``."""
        inherited_cols = ("proof", *passthrough_cols)
        # Give each block's proof the rank of its first node so that it is carried through the rollup.
        proofs = select_columns(
            block_proofs, "tree", *inherited_cols, rank=f"item * {self.block_size}"
        )
        nodes = select_columns(self.nodes, "tree", "rank", node="struct(digest, item)")
        df = self._nested(union_by_name(nodes, proofs), *inherited_cols)
        proof_step = struct_expr(
            before="array_join(slice(node.children.digest, 1, place), '')",
            after=f"array_join(slice(node.children.digest, place + 2, {self.fan_out}), '')",
        )
        child_with_proof = struct_expr(
            node="child",
            proof=f"IF(node.is_root, proof, concat(array({proof_step}), proof))",
        )
        explode_children = (
            f"inline(transform(node.children, (child, place) -> {child_with_proof}))"
        )
        for _ in range(self.digits):
            df = df.selectExpr("tree", *passthrough_cols, explode_children)
        return df.select("tree", "node.item", "node.digest", *inherited_cols)

    def _nested(self, nodes: DataFrame, *inherited_cols: str) -> DataFrame:
        """Roll up to one row per ``block``, with its subtree nested in ``node``. The aggregations share one shuffle."""
        digit_exprs = {
            f"digit{n}": f"rank div {self.fan_out**n} % {self.fan_out}"
            for n in range(self.digits)
        }
        df = with_columns(nodes, block=f"rank div {self.block_size}", **digit_exprs)
        # Fix the partition count: Spark would coalesce by the size of the nodes, but proofs are many times larger.
        df = df.repartition(get_shuffle_partitions(df.sparkSession), "tree", "block")
        remaining_digits = list(digit_exprs)
        while remaining_digits:
            sibling = f"struct({remaining_digits.pop(0)}, node)"
            sibling_groups = aggregate_by(
                df,
                ["tree", "block", *remaining_digits],
                rank="min(rank)",
                children=f"sort_array(collect_list({sibling}) FILTER (WHERE node IS NOT NULL)).node",
                **{column: f"any_value({column}, true)" for column in inherited_cols},
            )
            # If the first group has one node, it is the only node on its level, so it is the root and is not rehashed.
            is_root = "rank = 0 AND size(children) = 1"
            digest = f"IF({is_root}, children[0].digest, sha2(array_join(children.digest, ''), 256))"
            df = with_columns(
                sibling_groups,
                node=struct_expr(digest=digest, is_root=is_root, children="children"),
            )
        return df


class MerkleForest:
    """One Merkle tree per ``tree`` value, including null, over materialized leaves (``tree``, ``item``, ``digest``).

    Leaves are sorted by ``item``, which must be unique within a tree. A parent is the SHA-256 of its children's
    concatenated hex digests, even if a level's last group has only one child. A single leaf is its own root.
    """

    def __init__(self, leaves: DataFrame, shape: TreeShape = TreeShape()) -> None:
        self._leaves, self._tiers = leaves, []
        tree_sizes = leaves.groupBy("tree").count()
        n_leaves, width = aggregate_by(
            tree_sizes, total="sum(count)", width="coalesce(max(count), 0)"
        ).first()
        nodes = self._ranked(n_leaves) if width > 1 else leaves
        while width > 1:
            tier = _TreeLevel(nodes, shape.fan_out, shape.digits_for(width))
            self._tiers.append(tier)
            nodes = stage(tier.block_roots(), "merkle-tier")
            width = -(-width // tier.block_size)
        self.roots = nodes.select("tree", "digest")

    def _ranked(self, n_leaves: int) -> DataFrame:
        bucketed = ranking.bucket_by_range(
            with_columns(self._leaves, sort_key="struct(tree, item)"), n_leaves
        )
        numbered = ranking.with_running_sums(bucketed, within=["tree"], place="1")
        return stage(
            select_columns(numbered, "tree", "item", "digest", rank="place - 1"),
            "merkle-leaves",
        )

    def prove(self, roots: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return each leaf with its inclusion ``proof``, extended by the proof of its ``tree`` in ``roots``."""
        # Single-leaf trees have no tiers, but their leaves still need the columns from ``roots``.
        tiers = self._tiers or [
            _TreeLevel(with_columns(self._leaves, rank="0L"), fan_out=2, digits=1)
        ]
        proofs = with_columns(roots, item="0L")
        for tier in reversed(tiers):
            proofs = tier.prove(proofs, *passthrough_cols)
        return proofs
