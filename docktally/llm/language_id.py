"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams (n = 1 to 3). Each language's
examples are clustered so that different registers and spellings get their own centroids. A text is
marked as rejected if it is farther from its nearest centroid than that language's training examples are.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktally.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffers,
    to_list_array,
    parent_indices,
    run_offsets,
    segment_sums,
)
from docktally.llm.corpus import (
    Columns,
    prepare_documents,
    hash_fraction,
    map_batches,
    map_texts,
    apply_text_udf,
)
from docktally.llm.text import CharacterTable, decode_code_points, iter_slices

UNDETERMINED = "und"

_FEATURE_BITS = 16
FEATURES = 1 << _FEATURE_BITS
# Fewer languages than this exist, so a column with higher cardinality cannot be a language label.
MAX_LANGUAGES = 10_000

_BLOCK_CENTROIDS = 128
# Cosine similarities within this tolerance are treated as ties, to allow for rounding error.
_TIE_TOLERANCE = 1e-6
_MAX_NGRAM_LENGTH = 3
_SLICE_BYTES = 1 << 18
_KMEANS_ITERATIONS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CASE_FOLD_TABLE = CharacterTable(
    lambda character: ord(character.lower()[0] if character.isalpha() else " ")
)


@dataclass(frozen=True)
class SparseVectors:
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> SparseVectors:
        """Build vectors from a table's ``features`` and ``weights`` list columns."""
        features, weights = (
            rows[name].combine_chunks() for name in ("features", "weights")
        )
        bounds = sizes_to_offsets(pc.list_value_length(features).to_numpy())
        return cls(features.flatten().to_numpy(), weights.flatten().to_numpy(), bounds)

    def lists(self) -> Columns:
        """Return the ``features`` and ``weights`` list columns that ``of`` reads."""
        features, weights = (
            to_list_array(values, self.bounds)
            for values in (self.features, self.values)
        )
        return {"features": features, "weights": weights}

    def dense(self, first: int, count: int) -> np.ndarray:
        """Return up to ``count`` vectors, starting at index ``first``, as the columns of a dense matrix."""
        bounds = self.bounds[first : first + count + 1]
        span = slice(bounds[0], bounds[-1])
        matrix = np.zeros((FEATURES, len(bounds) - 1), np.float32)
        matrix[self.features[span], parent_indices(bounds)] = self.values[span]
        return matrix

    def weighted(self, idf: np.ndarray) -> SparseVectors:
        """Convert counts to L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        weights /= np.repeat(
            np.sqrt(segment_sums(weights * weights, self.bounds)), np.diff(self.bounds)
        )
        return SparseVectors(self.features, weights, self.bounds)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each column of ``centroids``."""
        spans = pairwise(self.bounds.tolist())
        return np.array(
            [self.values[a:b] @ centroids.take(self.features[a:b], 0) for a, b in spans]
        )

    def centres(self, labels: np.ndarray) -> np.ndarray:
        """Return the L2-normalized centroid of each non-empty cluster, one per column."""
        _, labels = np.unique(labels, return_inverse=True)
        n_clusters = labels.max() + 1
        flat_indices = (
            self.features.astype(np.int64) * n_clusters
            + labels[parent_indices(self.bounds)]
        )
        totals = np.bincount(flat_indices, self.values, FEATURES * n_clusters).reshape(
            FEATURES, n_clusters
        )
        return (totals / np.linalg.norm(totals, axis=0)).astype(np.float32)


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count lowercased character n-grams, treating non-letters as spaces. Texts without letters have none."""
    data, _ = to_byte_buffers(texts)
    return (
        _count_ngrams_windowed(data)
        if len(texts) == 1 and len(data) > _SLICE_BYTES
        else _count_ngrams_batch(texts)
    )


def _count_ngrams_windowed(text: np.ndarray) -> SparseVectors:
    """Count one long text's n-grams in overlapping windows, subtracting overlaps to avoid double counting."""
    counts, overlap = np.zeros(FEATURES, np.int64), ""
    blocks = (
        text[start : start + _SLICE_BYTES].tobytes()
        for start in range(0, len(text), _SLICE_BYTES)
    )
    for block in codecs.iterdecode(blocks, "utf-8"):
        window = overlap + block
        ngrams = _count_ngrams_batch(pa.array([window, overlap]))
        np.add.at(
            counts,
            ngrams.features,
            np.where(parent_indices(ngrams.bounds) == 0, ngrams.values, -ngrams.values),
        )
        overlap = window[1 - _MAX_NGRAM_LENGTH :]
    features = np.flatnonzero(counts).astype(np.int32)
    return SparseVectors(features, counts[features], np.array([0, len(features)]))


def _count_ngrams_batch(texts: pa.Array) -> SparseVectors:
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    padded = pc.binary_join_element_wise(space, texts, space, space, empty)
    chars = _CASE_FOLD_TABLE(decode_code_points(to_byte_buffers(padded)[0])).view(
        np.uint32
    )
    key_type = np.uint32 if len(texts) < 1 << (32 - _FEATURE_BITS) else np.uint64
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_BITS
    text_keys = np.repeat(base_keys[:-1], pc.utf8_length(padded).to_numpy())

    keys = []
    hashes = np.zeros_like(chars)
    has_letter = np.zeros(len(chars), bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        last_chars = chars[offset:]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * _HASH_MULTIPLIER
        has_letter = has_letter[: len(last_chars)] | (last_chars != ord(" "))
        is_valid = has_letter & (text_keys[offset:] == text_keys[: len(last_chars)])
        keys.append((text_keys[offset:] | hashes >> (32 - _FEATURE_BITS))[is_valid])
    keys = np.sort(np.concatenate(keys))
    key_offsets = run_offsets(keys)
    distinct_keys = keys[key_offsets[:-1]]
    features = (distinct_keys % FEATURES).astype(np.int32)
    return SparseVectors(
        features, np.diff(key_offsets), np.searchsorted(distinct_keys, base_keys)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Sparse centroids, each with a language label and a maximum accepted cosine distance (radius).

    The model is serialized with the tasks. A centroid takes 8 bytes per non-zero feature, so at most 512 KB.
    """

    idf: np.ndarray
    centroids: SparseVectors
    languages: tuple[str, ...]
    radii: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the prediction columns of ``identify_languages``, scoring centroids one block at a time."""
        vectors = count_ngrams(texts).weighted(self.idf)
        has_letter = np.diff(vectors.bounds) > 0
        # The index one past the last centroid is the sentinel for an undetermined language.
        nearest = np.full(len(texts), len(self.languages))
        best_score = np.full(len(texts), -1.0)
        for start in range(0, len(self.languages), _BLOCK_CENTROIDS):
            cosines = vectors.cosines(self.centroids.dense(start, _BLOCK_CENTROIDS))
            block_max = cosines.max(axis=1)
            is_closer = has_letter & (block_max > best_score + _TIE_TOLERANCE)
            nearest[is_closer] = (
                start
                + (cosines >= block_max[:, None] - _TIE_TOLERANCE).argmax(axis=1)[
                    is_closer
                ]
            )
            best_score[is_closer] = block_max[is_closer]
        score = best_score.clip(0, 1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(nearest),
            "score": score,
            "rejected": 1 - score > np.append(self.radii, 0.0)[nearest],
        }


def _inverse_document_frequencies(examples: DataFrame, total: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                counts += np.bincount(
                    count_ngrams(batch["text"][chunk]).features, minlength=FEATURES
                )
        yield {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}

    partial_counts = map_batches(
        examples.select("text"), count_partition, "feature long, texts long"
    )
    doc_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(FEATURES)
    frequencies[doc_counts["feature"].to_numpy()] = doc_counts["texts"].to_numpy()
    return (1 + np.log((1 + total) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, sizes: dict[str, int], most: int, idf: np.ndarray
) -> DataFrame:
    """Sample and vectorize up to ``most`` examples per language. Only about that many rows are shuffled."""

    def vectorize(batch: pa.RecordBatch) -> Iterator[Columns]:
        vectors = count_ngrams(batch["text"]).weighted(idf)
        yield {"lang": batch["lang"], "draw": batch["draw"], **vectors.lists()}

    fractions = F.create_map(
        *(F.lit(value) for lang, size in sizes.items() for value in (lang, most / size))
    )
    sampled = examples.withColumn("draw", hash_fraction("doc_id")).filter(
        F.col("draw") < fractions[F.col("lang")]
    )
    ddl = "lang string, draw double, features array<int>, weights array<float>"
    vectors = map_texts(sampled, vectorize, ddl, _SLICE_BYTES).filter(
        "size(features) > 0"
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return vectors.withColumn("place", row_number).filter(F.col("place") <= most)


def spherical_k_means(vectors: SparseVectors, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` unit-length centroids, starting from a round-robin cluster assignment."""
    centroids = vectors.centres(np.arange(len(vectors.bounds) - 1) % n_clusters)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = vectors.centres(vectors.cosines(centroids).argmax(axis=1))
    return centroids


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_examples: int = 2000,
    coverage: float = 0.99,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of documents with a non-null ``lang``.

    Document frequencies use all labeled documents. Centroids use at most ``max_examples`` per language,
    sampled by hash. A language's radius covers the ``coverage`` fraction of its examples, plus a margin of
    half the similarity of the farthest covered example. Texts without letters contribute no features.
    """
    examples = prepare_documents(docs, "lang").filter("lang IS NOT NULL")
    lang_counts = dict(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, which cannot all be languages"
        )
    idf = _inverse_document_frequencies(examples, sum(lang_counts.values()))

    def cluster_language(sample: pa.Table) -> pa.Table:
        vectors = SparseVectors.of(sample.sort_by("place"))
        centroids = spherical_k_means(vectors, centroids_per_language)
        min_cosine = float(
            np.quantile(vectors.cosines(centroids).max(axis=1), 1 - coverage)
        )
        labels, features = np.nonzero(centroids.T)
        sparse = SparseVectors(
            features.astype(np.int32), centroids[features, labels], run_offsets(labels)
        )
        n_rows = centroids.shape[1]
        return pa.table(
            {
                "lang": sample["lang"][:n_rows],
                "radius": [1 - min_cosine / 2] * n_rows,
                **sparse.lists(),
            }
        )

    if not lang_counts:
        return LanguageModel(
            idf,
            SparseVectors(np.zeros(0), np.zeros(0), sizes_to_offsets([])),
            (),
            np.zeros(0),
        )
    by_language = _sample_per_language(
        examples, lang_counts, max_examples, idf
    ).groupBy("lang")
    ddl = "lang string, radius double, features array<int>, weights array<float>"
    centroid_table = (
        by_language.applyInArrow(cluster_language, ddl).toArrow().sort_by("lang")
    )
    languages = tuple(centroid_table["lang"].to_pylist())
    return LanguageModel(
        idf,
        SparseVectors.of(centroid_table),
        languages,
        centroid_table["radius"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, nearest language ``lang_pred``, cosine ``score`` and ``rejected``.

    Predictions depend only on the text, and ties go to the language that sorts first. Null texts and texts
    without letters are labeled ``und`` with score 0 and rejected, as is every text if the model is empty.
    """
    ddl = "lang_pred string, score double, rejected boolean"
    prediction = apply_text_udf(
        docs.sparkSession, model.predict, ddl, _SLICE_BYTES
    ).alias("found")
    return (
        prepare_documents(docs).select("doc_id", prediction).select("doc_id", "found.*")
    )
