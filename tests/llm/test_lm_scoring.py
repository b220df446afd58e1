import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from docktally.llm import cells, queries
from docktally.llm.cells import CellCodec
from docktally.llm.lm_scoring import add_one_scores, katz_scores
from docktally.llm.ngram_tables import fit_katz
from docktally.llm.ngram_view import END_WORD, START_WORD, ngram_rows
from docktally.llm.smoothing import good_turing_counts, estimate_unseen_words
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, ascii_lower, split_words

START, END = START_WORD, END_WORD


def generate_markov_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a long-tailed vocabulary, where each word often determines the next."""
    rng, word_ids = random.Random(seed), [1]
    for _ in range(num_words):
        word_ids.append(
            word_ids[-1] + 1 if rng.random() < 0.4 else int(rng.paretovariate(0.35))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *(generate_markov_text(n, 150) for n in range(200))]
HELD_OUT_TEXTS = [generate_markov_text(1000 + n, 150) for n in range(20)]
SHUFFLED_TEXTS = [
    " ".join(random.Random(0).sample(text.split(), 151)) for text in HELD_OUT_TEXTS
]
TEXTS_TO_SCORE = [
    *HELD_OUT_TEXTS,
    *SHUFFLED_TEXTS,
    *TRAINING_TEXTS[:40],
    "words that nobody has seen",
    "la never la",
]


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[START] * (order - 1), *split_words(ascii_lower(text)), END]
    return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]


def reference_katz_model(texts: list, order: int):
    """Fit an in-memory Katz backoff model and return its P(word | context) function and unseen word count."""
    counts_by_context, discount_tables, n_unseen = defaultdict(Counter), {}, None
    for size in range(1, order + 1):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, size)
        )
        discount_tables[size - 1] = dict(
            enumerate(good_turing_counts(Counter(counts.values())))
        )
        n_unseen = n_unseen or estimate_unseen_words(Counter(counts.values()))
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_probs_and_backoff(context: tuple) -> tuple[dict, float]:
        counts = counts_by_context[context]
        discounted = discount_tables[len(context)]
        total = counts.total() + all(
            count not in discounted for count in counts.values()
        )
        seen_probs = {
            word: discounted.get(count, count) / total for word, count in counts.items()
        }
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(ngram: tuple) -> float:
        seen_probs, backoff = get_probs_and_backoff(ngram[:-1])
        return seen_probs.get(ngram[-1]) or backoff * (
            probability(ngram[1:]) if ngram[1:] else 1 / n_unseen
        )

    return probability, n_unseen


@pytest.fixture(scope="module")
def trigrams(spark):
    """Trigram model with a small head and many shards, so contexts are salted and most n-grams shuffle twice."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cells, "FAN_OUT", 5)
        model = fit_katz(
            make_corpus(spark, TRAINING_TEXTS),
            order=3,
            head_size=30,
            shard_bytes=20_000,
        )
        assert model.codec.spans == [5, 1]
        yield model


@pytest.fixture(scope="module")
def listed(spark, trigrams) -> dict[tuple, dict]:
    rows = (
        ngram_rows(trigrams, make_corpus(spark, TRAINING_TEXTS)).toArrow().to_pylist()
    )
    rows_by_ngram = {(*row["context"], row["word"]): row for row in rows}
    assert len(rows_by_ngram) == len(rows)
    return rows_by_ngram


def test_katz_scores_match_reference_model(spark, trigrams):
    probability, _ = reference_katz_model(TRAINING_TEXTS, 3)
    scores = [
        score
        for _, score in sorted(
            katz_scores(make_corpus(spark, TEXTS_TO_SCORE), trigrams).collect()
        )
    ]

    assert all(
        len(level.hot.keys) > 0 and len(level.head.keys) <= 30
        for level in trigrams.levels
    )
    expected = [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text, 3))
        for text in TEXTS_TO_SCORE
    ]
    assert scores == pytest.approx(expected, rel=1e-9)
    assert all(
        original > shuffled for original, shuffled in zip(scores[:20], scores[20:40])
    )


def test_ngram_rows_match_reference_model(listed):
    probability, _ = reference_katz_model(TRAINING_TEXTS, 3)
    counts = Counter(
        ngram
        for size in (1, 2, 3)
        for text in TRAINING_TEXTS
        for ngram in extract_ngrams(text, size)
    )
    assert {ngram: row["count"] for ngram, row in listed.items()} == counts
    assert [row["probability"] for row in listed.values()] == pytest.approx(
        list(map(probability, listed))
    )


def test_stored_probabilities_sum_to_one_for_each_context(listed, trigrams):
    backoffs = {ngram[:-1]: row["backoff"] for ngram, row in listed.items()}
    n_unseen = trigrams.n_unseen
    vocabulary = {
        word for text in TRAINING_TEXTS for (word,) in extract_ngrams(text, 1)
    }

    def probability(ngram: tuple) -> float:
        if ngram in listed:
            return listed[ngram]["probability"]
        return backoffs.get(ngram[:-1], 1) * (
            probability(ngram[1:]) if ngram[1:] else 1 / n_unseen
        )

    for context in [
        (START, START),
        (START, "w1"),
        ("w1", "w2"),
        ("la", "la"),
        ("new", "w3"),
        ("two", "words"),
        ("w1", "new"),
    ]:
        in_vocab_mass = math.fsum(probability((*context, word)) for word in vocabulary)
        assert in_vocab_mass + n_unseen * probability(
            (*context, "unknown")
        ) == pytest.approx(1, abs=1e-9)


def test_add_one_scores_match_smoothed_unigram_counts(spark, trigrams):
    counts = Counter(
        ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text, 1)
    )
    assert (trigrams.n_tokens, trigrams.n_distinct) == (counts.total(), len(counts))
    for row in add_one_scores(make_corpus(spark, TEXTS_TO_SCORE), trigrams).collect():
        token_counts = [
            counts[ngram] for ngram in extract_ngrams(TEXTS_TO_SCORE[row.doc_id], 1)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((c + 1) / (counts.total() + len(counts) + 1))
                for c in token_counts
            )
        )


def test_query_excludes_held_out_split_from_training(spark, tmp_path):
    texts = TRAINING_TEXTS[:60]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = [zlib.crc32(b"%d" % n) % 7 == 2 for n in range(len(texts))]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text, 1))
    denominator = counts.total() + len(counts) + 1
    probability, _ = reference_katz_model(train_texts, 2)

    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        token_counts = [counts[ngram] for ngram in extract_ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text, 2))
        token_stats = len(token_counts), sum(map(bool, token_counts)), counts.total()
        return (
            doc_id,
            held_out[doc_id],
            *token_stats,
            pytest.approx(base_score),
            pytest.approx(score),
        )

    actual = sorted(
        map(
            tuple,
            queries.language_model_scores(spark, str(tmp_path), order=2).collect(),
        )
    )
    assert any(held_out) and actual == [
        build_expected_row(*document) for document in enumerate(texts)
    ]


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounted = good_turing_counts(count_of_counts)
    assert discounted[1] == pytest.approx((600 / 1000 - 0.216) / (1 - 0.216))
    assert sum(
        count_of_counts[count] * (count - discounted[count]) for count in range(1, 6)
    ) == pytest.approx(count_of_counts[1])
    assert (
        good_turing_counts({1: 10, 2: 900, 3: 2}).tolist()
        == good_turing_counts({}).tolist()
        == [0, 0.5]
    )


def test_scores_are_zero_for_empty_training_corpus(spark):
    model = fit_katz(make_corpus(spark, []))
    assert sorted(
        katz_scores(make_corpus(spark, [None, "some words"]), model).collect()
    ) == [(0, 0), (1, 0)]


@pytest.mark.parametrize("columns", [0, 1, 70_000])
def test_cell_codec_round_trips_matrix(columns):
    matrix = np.random.default_rng(0).integers(0, 2**64, (3, columns), np.uint64)
    matrix >>= np.array([[0], [40], [63]], np.uint64)
    assert np.array_equal(CellCodec(1).unpack(CellCodec(1).pack(matrix)), matrix)
