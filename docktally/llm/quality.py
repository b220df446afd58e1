"""Quality filtering: keep documents that are long enough, not repetitive, and mostly content.

The CRF in ``line_crf`` labels each line as content or boilerplate, so short lines are classified in the
context of their neighbours. Its features describe each line's form and whether the line appears in many
other documents. Lines are split on line feeds, and lines with no words are not labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktally.llm.arrays import (
    to_byte_buffers,
    combine_hashes,
    to_list_array,
    parent_indices,
    segment_sums,
)
from docktally.llm.corpus import (
    Columns,
    prepare_documents,
    map_texts,
    deduplicate_by_key,
    apply_text_udf,
)
from docktally.llm.line_crf import LineCrf
from docktally.llm.shared_lines import SharedLines, line_ranges
from docktally.llm.text import Words, hash_ranges, split_words

# Line features and their weights before training. The ``*_share`` features range from 0 to 1.
PRIOR_WEIGHTS = {
    "bias": 0.0,
    "fullness": 3.0,
    "is_short_sentence": 1.5,
    "is_fragment": -1.5,
    "is_duplicate": -1.5,
    "is_borrowed": -12.0,
    "symbol_share": -25.0,
    "exclamation_share": -15.0,
    "capital_share": -4.0,
    "digit_share": -4.0,
    "repeat_share": -3.0,
    "stutter_share": -5.0,
}

SYMBOLS = b"#*$%&|<>"
# Final bytes of sentence-ending punctuation; 0x82 is the last byte of the ideographic full stop.
_SENTENCE_ENDS = b".!?\"')\x82"
_FULL_LINE_CHARS = 60
_SHORT_LINE_CHARS = 30

# Training chains concatenate shuffled runs of lines so that they include label transitions.
_RUN_LINES = 8
_CHAIN_LINES = 32

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. Content share is measured in word characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


@dataclass(frozen=True)
class LineModel:
    """A line-labelling CRF and the lines shared across documents in its training corpus."""

    crf: LineCrf
    shared: SharedLines = SharedLines()


PRIOR_MODEL = LineModel(LineCrf(tuple(PRIOR_WEIGHTS.values()), switch_cost=2.0))


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once. Sorts ``keys`` in place."""
    order = np.argsort(keys)
    keys.sort()
    equals_previous = keys[1:] == keys[:-1]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[1:]] = equals_previous
    is_duplicate[order[:-1]] |= equals_previous
    return is_duplicate


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    hashes = words.hashes
    doc_indices = parent_indices(words.bounds).astype(np.uint32)
    is_same_doc = doc_indices[2:] == doc_indices[:-2]
    trigram_keys = combine_hashes(
        [hashes[:-2], hashes[1:-1], hashes[2:], doc_indices[2:]]
    )[is_same_doc]
    is_repeat_start = np.zeros(len(hashes), bool)
    is_repeat_start[:-2][is_same_doc] = _duplicate_mask(trigram_keys)
    return is_repeat_start | np.roll(is_repeat_start, 1) | np.roll(is_repeat_start, 2)


def count_lines(
    texts: pa.Array, shared: SharedLines
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return statistics for each line that contains a word, and each text's offsets into those lines."""
    data, text_offsets = to_byte_buffers(texts)
    words = split_words(texts)
    starts, ends = line_ranges(data, text_offsets)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    byte_offsets = np.append(starts, len(data))
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    line_offsets = np.searchsorted(starts, text_offsets)

    def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), byte_offsets))

    hashes = hash_ranges(data, starts, ends)
    is_duplicate = np.ones(len(starts), bool)
    doc_line_keys = combine_hashes(
        [hashes, parent_indices(line_offsets).view(np.uint64)]
    )
    is_duplicate[np.unique(doc_line_keys, return_index=True)[1]] = False
    repeats_previous_word = words.hashes == np.roll(words.hashes, 1)
    repeats_previous_word[word_offsets[:-1]] = False
    chars = segment_sums(words.ends - words.starts, word_offsets) - count_per_line(
        (data & 0xC0) == 0x80
    )
    line_stats = {
        "words": np.diff(word_offsets),
        "chars": chars,
        "symbols": count_per_line(
            reduce(np.logical_or, (data == symbol for symbol in SYMBOLS))
        ),
        "exclamations": count_per_line(data == ord("!")),
        "capitals": count_per_line((data >= ord("A")) & (data <= ord("Z"))),
        "digits": count_per_line((data >= ord("0")) & (data <= ord("9"))),
        "repeat_words": segment_sums(_repeated_trigram_mask(words), word_offsets),
        "stutters": segment_sums(repeats_previous_word, word_offsets),
        "is_duplicate": is_duplicate,
        "is_borrowed": shared.borrowed(hashes, chars, line_offsets),
        "ends_sentence": np.isin(
            data[words.ends[word_offsets[1:] - 1] - 1], list(_SENTENCE_ENDS)
        ),
    }
    return line_stats, line_offsets


def line_features(line_stats: dict[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix: one row per line, with columns in ``PRIOR_WEIGHTS`` order.

    Rows are scaled by the square root of the line length, so short neighbouring lines do not determine
    a paragraph's label.
    """
    chars = line_stats["chars"]
    words = line_stats["words"]
    features = {
        "bias": np.ones(len(chars)),
        "fullness": np.minimum(chars / _FULL_LINE_CHARS, 1),
        "is_short_sentence": line_stats["ends_sentence"] & (chars < _SHORT_LINE_CHARS),
        "is_fragment": ~line_stats["ends_sentence"] & (chars < _SHORT_LINE_CHARS),
        "is_duplicate": line_stats["is_duplicate"],
        "is_borrowed": line_stats["is_borrowed"],
        "symbol_share": line_stats["symbols"] / chars,
        "exclamation_share": line_stats["exclamations"] / chars,
        "capital_share": line_stats["capitals"] / chars,
        "digit_share": line_stats["digits"] / chars,
        "repeat_share": line_stats["repeat_words"] / words,
        "stutter_share": line_stats["stutters"] / words,
    }
    length_scale = np.sqrt(chars / _FULL_LINE_CHARS)
    return np.column_stack([features[name] * length_scale for name in PRIOR_WEIGHTS])


def _training_lines(shared: SharedLines, batch: pa.RecordBatch) -> Iterator[Columns]:
    line_stats, line_offsets = count_lines(batch["text"], shared)
    doc_indices = parent_indices(line_offsets)
    features = line_features(line_stats)
    yield {
        "doc_id": batch["doc_id"].take(doc_indices),
        "is_content": batch["is_content"].to_numpy(zero_copy_only=False)[doc_indices]
        & ~line_stats["is_borrowed"],
        "line": np.arange(len(doc_indices)) - line_offsets[doc_indices],
        "features": to_list_array(
            features.ravel(), np.arange(len(doc_indices) + 1) * len(PRIOR_WEIGHTS)
        ),
    }


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 50_000,
) -> LineModel:
    """Find lines shared across all documents and train the CRF on ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Lines inherit their document's label, except that lines flagged ``is_borrowed`` are always boilerplate.
    The training sample is selected by hash and capped at ``max_documents`` documents and ``max_lines``
    lines. Null labels are ignored, and conflicting labels resolve to the minimum. Unless the sample
    contains both classes, the ``PRIOR_MODEL`` weights are used.
    """
    shared = SharedLines.of(docs)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_content"))
        .dropna()
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    labelled = prepare_documents(docs).join(F.broadcast(sample), "doc_id")
    schema = "doc_id long, is_content boolean, line long, features array<double>"
    lines = map_texts(labelled, partial(_training_lines, shared), schema)
    run_hash = F.xxhash64("doc_id", F.floor(F.col("line") / _RUN_LINES))
    train_lines = lines.orderBy(run_hash, "doc_id", "line").limit(max_lines).toArrow()
    # Pad the last chain by wrapping around to the first lines.
    train_lines = train_lines.take(
        np.resize(
            np.arange(len(train_lines)),
            len(train_lines) + -len(train_lines) % _CHAIN_LINES,
        )
    )
    is_content = (
        train_lines["is_content"].to_numpy().astype(bool).reshape(-1, _CHAIN_LINES)
    )
    if is_content.all() or not is_content.any():
        return LineModel(PRIOR_MODEL.crf, shared)
    features = train_lines["features"].combine_chunks().flatten().to_numpy()
    return LineModel(
        PRIOR_MODEL.crf.refit(features.reshape(*is_content.shape, -1), is_content),
        shared,
    )


def _quality_metrics_column(
    spark: SparkSession, model: LineModel, rules: QualityRules
) -> Column:
    def compute_metrics(texts: pa.Array) -> Columns:
        line_stats, line_offsets = count_lines(texts, model.shared)
        is_content = model.crf.decode(line_features(line_stats), line_offsets)
        words, chars, repeats = (
            segment_sums(line_stats[name], line_offsets)
            for name in ("words", "chars", "repeat_words")
        )
        base_failed = (words < rules.min_words) | (
            100 * repeats > rules.max_repeat_percent * words
        )
        content_share = segment_sums(
            line_stats["chars"] * is_content, line_offsets
        ) / np.maximum(chars, 1)
        return {
            "n_words": words,
            "word_chars": chars,
            "n_symbols": segment_sums(line_stats["symbols"], line_offsets),
            "n_dup_lines": segment_sums(line_stats["is_duplicate"], line_offsets),
            "n_repeat_words": repeats,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= rules.min_content_share),
            "content_share": content_share,
            "line_is_content": to_list_array(is_content, line_offsets),
        }

    return apply_text_udf(spark, compute_metrics, _METRICS_SCHEMA)


def assess_quality(
    docs: DataFrame,
    model: LineModel = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and filter decision.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``)
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words in trigrams that occur more than once in the text
    - ``base_failed``: too few words or too many repeated words
    - ``content_share``, ``line_is_content`` for each line that contains a word, and ``kept``

    A null or empty text scores zero on every metric and is not kept.
    """
    metrics = _quality_metrics_column(docs.sparkSession, model, rules).alias("found")
    return prepare_documents(docs).select("doc_id", metrics).select("doc_id", "found.*")


def drop_low_quality(
    docs: DataFrame,
    model: LineModel = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Filter to the documents that pass ``assess_quality``, keeping all columns. No text is shuffled."""
    return deduplicate_by_key(docs).filter(
        _quality_metrics_column(docs.sparkSession, model, rules)["kept"]
    )
