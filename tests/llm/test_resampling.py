import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docktally.llm import queries, resampling
from docktally.llm.hashed_ngrams import HashedNgrams
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, ascii_lower, generate_prose
from tests.plan_watch import nodes, recorded_plans, create_tracked_session


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_buckets(text, num_buckets=10_000, max_length=3):
    words = reference_words(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, max_length + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def reference_sample(texts, target, percent=5):
    """Compute (doc_id, n_features, weight, score, rank) for each text in pure Python."""
    features = {doc_id: reference_buckets(text) for doc_id, text in texts.items()}
    source_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    weights = {
        doc_id: sum(log_ratios[b] for b in buckets)
        for doc_id, buckets in features.items()
    }
    scores = {}
    for doc_id, weight in weights.items():
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        scores[doc_id] = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
    eligible = sorted(
        (n for n in texts if len(reference_words(texts[n])) >= 20),
        key=lambda n: (-scores[n], n),
    )
    ranks = {
        n: rank for rank, n in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [
        (n, len(features[n]), weights[n], scores[n], ranks.get(n))
        for n in sorted(texts)
    ]


def collect_sample_rows(sample_df):
    return (
        sample_df.select("doc_id", "n_features", "weight", "score", "rank")
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("letter", ["q", "é"])
def test_ngram_hashes_match_reference_across_word_lengths_and_positions(letter):
    lengths = [*range(1, 70), 5000, 1, 31, 32, 2, 33]
    text = " ".join(
        f"{letter * (length - 1)}{position % 10}"
        for position, length in enumerate(lengths)
    )
    batches = HashedNgrams(1 << 32, max_length=4).of(pa.array([text]))
    assert [
        bucket for ngrams in batches for bucket in ngrams.buckets
    ] == reference_buckets(text, 1 << 32, 4)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.text("abZ9éÉ\U0001f4e6 \n\x00_[`{", max_size=40), max_size=8),
    max_length=st.integers(1, 4),
    stretch_bytes=st.integers(0, 60),
)
def test_batch_ngrams_match_reference_regardless_of_chunk_size(
    texts, max_length, stretch_bytes
):
    batches = HashedNgrams(97, max_length, stretch_bytes).of(
        pa.array(["skipped", *texts])[1:]
    )
    actual = Counter(
        pair
        for ngrams in batches
        for pair in zip(ngrams.texts.tolist(), ngrams.buckets.tolist())
    )
    expected = (
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in reference_buckets(text, 97, max_length)
    )
    assert actual == Counter(expected)


def test_peak_memory_is_bounded_for_long_text():
    num_words = 1_500_000
    texts = pa.array(["ab " * num_words])
    tracemalloc.start()
    num_ngrams = sum(
        len(ngrams.buckets) for ngrams in HashedNgrams(max_length=1).of(texts)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_ngrams == num_words and peak < 3 * texts.nbytes + (24 << 20)


@pytest.mark.parametrize(
    "target", [[generate_prose(1, 80), generate_prose(1, 80), None, "", "La, la!"], []]
)
def test_resampling_matches_reference_on_edge_case_texts(spark, target):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(n % 50, 15 + n % 50) for n in range(150)),
            ],
            start=-4,
        )
    )
    docs_df = make_corpus(spark, texts)
    sample_df = resampling.resample(
        docs_df,
        resampling.fit_importance(docs_df, make_corpus(spark, target)),
        share=0.29,
    )
    assert collect_sample_rows(sample_df) == reference_sample(texts, target, percent=29)


@pytest.mark.parametrize("tables", ["year_dir", "odd_dir"])
def test_query_matches_reference_without_shuffling_text(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    docs, target = (
        pq.read_table(f"{input_dir}/{n}.parquet").to_pydict()
        for n in ("documents", "benchmark")
    )
    with recorded_plans() as plans:
        sample_df = queries.importance_sample(
            create_tracked_session(spark, "sample"), input_dir
        )
        assert collect_sample_rows(sample_df) == reference_sample(
            dict(zip(docs["doc_id"], docs["text"])), target["text"]
        )
    assert {dtype for _, dtype in sample_df.dtypes} == {"bigint"}
    shuffles = (
        node
        for plan in plans["sample"]
        for node in nodes(plan)
        if node.text.startswith("Exchange")
    )
    assert not [node.text for node in shuffles if "text#" in node.children[0].text]


@pytest.mark.parametrize(("share", "drawn"), [(0, 0), (0.001, 0), (0.29, 29), (1, 100)])
def test_breaks_ties_by_lowest_id_and_floors_sample_size_exactly(spark, share, drawn):
    tied_df = spark.range(200).selectExpr("id AS doc_id", "7L AS score")
    ranks = dict(
        resampling.rank_top_fraction(tied_df, F.expr("doc_id % 2 = 1"), share)
        .drop("score")
        .collect()
    )
    assert ranks == dict.fromkeys(range(200)) | {2 * n + 1: n + 1 for n in range(drawn)}


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    def make_parcel_text(seed):
        return " ".join(
            f"{word} parcel rate zone" for word in generate_prose(seed, 10).split()
        )

    texts = [
        make_parcel_text(n) if n % 10 == 0 else generate_prose(n, 40)
        for n in range(200)
    ]
    docs_df = make_corpus(spark, texts, rank=["own"] * 200, document=[1] * 200)
    docs_df = docs_df.select("rank", "text", "document", "doc_id")
    model = resampling.fit_importance(
        docs_df, make_corpus(spark, [make_parcel_text(n) for n in range(500, 600)])
    )
    sampled_df = resampling.filter_sampled(
        docs_df, resampling.resample(docs_df, model, share=0.1)
    )
    assert sampled_df.orderBy("doc_id").collect() == [
        ("own", texts[n], 1, n) for n in range(0, 200, 10)
    ]
