"""Near-duplicate detection using MinHash sketches, a Chosen Path similarity join, and connected components.

Documents with identical shingle sets are deduplicated first, so exact copies add no search cost. Candidates
come from ``chosen_path`` and are verified against their full sets by ``set_links``. No task ever holds a
whole group: aggregations combine map-side, large nodes are split into blocks, and every join on a group
key can be split by adaptive query execution when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.llm.chosen_path import (
    BRANCHING_FACTOR,
    SimilarityConfig,
    find_candidate_groups,
)
from docktally.llm.components import connected_components
from docktally.llm.corpus import prepare_documents, deduplicate_by_key
from docktally.llm.set_links import verify_candidate_links
from docktally.llm.shingles import compute_shingle_sets, compute_sketches
from docktally.plans.joins import BitmapKeyFilter
from docktally.plans.staging import stage, workspace


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is kept.
    Null or empty texts have no shingles and are never linked, not even to each other.
    """
    docs = prepare_documents(docs)
    with workspace(docs.sparkSession, "near-duplicates") as materialize:
        sketches = materialize(
            compute_sketches(
                docs, config.shingle_words, config.trees * BRANCHING_FACTOR
            )
        )
        sketch_aggs = (
            F.first(column).alias(column) for column in ("roots", "signature")
        )
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        representatives = materialize(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        )
        groups = find_candidate_groups(representatives, config, materialize)
        candidates = BitmapKeyFilter(groups, "doc_id").only(docs)
        shingle_sets = materialize(
            compute_shingle_sets(candidates, config.shingle_words)
        )
        components = connected_components(
            verify_candidate_links(
                groups, shingle_sets, config.threshold_percent, materialize
            ),
            materialize,
        )

        digest_components = representatives.join(components, "doc_id", "left").select(
            "digest", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        doc_components = sketches.join(digest_components, "digest", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        return stage(doc_components, "components").withColumn(
            "kept", F.col("doc_id") == F.col("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove near-duplicates, keeping one document per connected component with all its columns."""
    duplicates = find_near_duplicates(docs, config).filter("NOT kept")
    return BitmapKeyFilter(duplicates, "doc_id").without(deduplicate_by_key(docs))
