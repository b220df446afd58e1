"""Sample the documents most similar to a target text (importance resampling; Xie et al., 2023).

The corpus and the target are each modelled by their hashed word n-gram frequencies. A document's weight
is its log-likelihood ratio under the two models. Taking the top weights after adding Gumbel noise samples
without replacement in proportion to the likelihood ratio. Logarithms are stored as integer thousandths, so
sums do not depend on row order. The texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktally.llm.corpus import (
    Columns,
    clean_text,
    prepare_documents,
    map_batches,
    deduplicate_by_key,
    apply_text_udf,
)
from docktally.llm.hashed_ngrams import HashedNgrams
from docktally.plans import ranking
from docktally.plans.joins import BitmapKeyFilter, union_by_name
from docktally.plans.staging import stage

UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios, added to a document's weight once for each n-gram."""

    features: HashedNgrams
    gains: np.ndarray


def bucket_counts(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count the n-grams of the ``text`` column per hash bucket. Each task emits one partial histogram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        histogram = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for ngrams in features.of(batch["text"]):
                histogram += np.bincount(ngrams.buckets, minlength=features.buckets)
        nonzero_buckets = np.flatnonzero(histogram)
        yield {"bucket": nonzero_buckets, "n": histogram[nonzero_buckets]}

    partial_counts = map_batches(
        texts.select(clean_text().alias("text")), count_partition, "bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )  # one row per bucket
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit the model on all documents and the ``text`` of every ``target`` row, including duplicate rows.

    Both histograms use add-one smoothing, so an empty corpus or target gives a uniform distribution.
    """
    corpus_counts, target_counts = (
        bucket_counts(df, features) + 1.0 for df in (prepare_documents(docs), target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return ``n_words``, ``n_features`` and ``weight`` per ``doc_id``. All are 0 for a text with no words."""

    def score_batch(texts: pa.Array) -> Columns:
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for ngrams in model.features.of(texts):
            ngram_counts = np.bincount(ngrams.texts, minlength=len(texts))
            n_features += ngram_counts
            if ngrams.length == 1:
                n_words += ngram_counts
            weight += np.bincount(
                ngrams.texts, model.gains[ngrams.buckets], len(texts)
            ).astype(np.int64)
        return {"n_words": n_words, "n_features": n_features, "weight": weight}

    sums = apply_text_udf(
        docs.sparkSession, score_batch, "n_words long, n_features long, weight long"
    )
    return (
        prepare_documents(docs)
        .select("doc_id", sums.alias("sums"))
        .select("doc_id", "sums.*")
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and ``doc_id`` only, so task retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def rank_top_fraction(scored: DataFrame, eligible: Column, share: float) -> DataFrame:
    """Add a 1-based ``rank`` to the top ``share`` (rounded down) of eligible rows in a materialized input.

    Ties go to the smaller ``doc_id``, and unselected rows have a null rank. The cutoff is found by
    counting, and only the selected rows are sorted, with one key range per task.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share to draw must lie between 0 and 1: {share}")
    keyed = scored.withColumn(
        "sort_key", F.struct((-F.col("score")).alias("lowness"), "doc_id")
    )
    candidates = keyed.filter(eligible)
    n_candidates = candidates.count()
    sample_size = math.floor(Fraction(str(share)) * n_candidates)
    cutoff_key = ranking.find_keys_at_positions(
        candidates, [sample_size], n_candidates
    ).get(sample_size)
    is_sampled = (
        eligible & F.expr(f"sort_key <= {cutoff_key}") if cutoff_key else F.lit(False)
    )
    ranked = ranking.with_running_sums(
        ranking.bucket_by_range(keyed.filter(is_sampled), sample_size), rank="1"
    )
    return union_by_name(ranked, keyed.filter(~is_sampled)).select(
        *scored.columns, "rank"
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the output of ``compute_importance_weights`` with a noisy ``score`` and, if sampled, a ``rank``.

    Samples ``share`` of the documents with at least ``min_words`` words. Null, empty and shorter texts
    are scored but never sampled. Duplicate texts have the same weight but independent noise.
    """
    scored = compute_importance_weights(docs, model).withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    # Rebalance to avoid small files: scores are tiny compared with the texts in each input split.
    staged = stage(scored.hint("rebalance", "doc_id"), "importance")
    return rank_top_fraction(staged, F.col("n_words") >= min_words, share)


def filter_sampled(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the documents selected by ``resample``, with all their columns."""
    sampled_ids = stage(ranked.filter("rank IS NOT NULL").select("doc_id"), "drawn")
    packed_docs = deduplicate_by_key(docs).select(
        "doc_id", F.struct("*").alias("document")
    )
    return BitmapKeyFilter(sampled_ids, "doc_id").only(packed_docs).select("document.*")
