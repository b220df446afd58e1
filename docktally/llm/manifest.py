"""Merkle manifest of a corpus: a root digest, a subroot per partition, and an inclusion proof per document.

Any document can be verified independently against a trusted root, and a partition is identical in two
versions of a corpus if and only if its subroots match. Only digests are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktally.functions.expressions import (
    with_columns,
    case_when,
    select_columns,
    aggregate_by,
)
from docktally.llm.corpus import deduplicate_by_key
from docktally.llm.merkle_trees import (
    EMPTY_PROOF,
    MerkleForest,
    TreeShape,
    compute_root_from_proof,
)
from docktally.plans.staging import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<bytes>:<value>``, or as ``-`` if null."""

    def encode_field(field: str) -> Column:
        value = F.col(field).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def build_manifest(
    docs: DataFrame,
    partition_col: str = "lang",
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return ``doc_id``, ``part``, ``leaf``, ``subroot``, ``root`` and the inclusion ``proof`` for each document.

    Each value of ``partition_col`` gets its own tree, with leaves sorted by id. The subroots are the leaves of
    the top tree, sorted by partition value (null first, strings in byte order). Unlike elsewhere, a null text
    is distinct from an empty one, as for any other field. An empty corpus has no root and returns no rows.
    """
    key_cols = F.col(partition_col).alias("tree"), F.col("doc_id").cast("long").alias(
        "item"
    )
    leaves = deduplicate_by_key(docs).select(
        *key_cols, leaf_digest(fields).alias("digest")
    )
    partition_trees = MerkleForest(stage(leaves, "leaves"), shape)
    top_tree = MerkleForest(
        select_columns(partition_trees.roots, "digest", item="tree", tree="0"), shape
    )
    subroots = top_tree.prove(
        with_columns(top_tree.roots, root="digest", proof=EMPTY_PROOF), "root"
    )
    proofs = partition_trees.prove(
        with_columns(subroots, tree="item", subroot="digest"), "subroot", "root"
    )
    return proofs.selectExpr(
        "item AS doc_id", "tree AS part", "digest AS leaf", "subroot", "root", "proof"
    )


def verify_corpus(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify a corpus, returning the manifest's columns plus ``folded_root``, ``verified`` and ``status`` per id.

    ``folded_root`` is the root recomputed from the row and its proof, and ``verified`` is whether it equals
    ``root``. The status is ``intact``, ``altered``, ``missing`` from ``docs`` or ``unlisted`` in the manifest.
    Exact duplicate rows are allowed, but an id with conflicting rows is reported as altered even if one of
    them matches. Rows with a null id are ignored.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    digests = docs_with_id.select(
        F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(fields).alias("seen")
    )
    digest_bounds = aggregate_by(
        digests, ["doc_id"], least="min(seen)", greatest="max(seen)"
    )
    joined = manifest.join(digest_bounds, "doc_id", "full")
    recomputed = joined.withColumn(
        "folded_root",
        compute_root_from_proof(F.expr("IF(least = leaf, greatest, least)"), "proof"),
    )
    status_cases = [
        ("leaf IS NULL", "'unlisted'"),
        ("least IS NULL", "'missing'"),
        ("folded_root = root", "'intact'"),
    ]
    status = case_when(status_cases, "'altered'")
    return with_columns(
        recomputed, verified="(folded_root = root) IS TRUE", status=status
    ).drop("least", "greatest")
