from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from docktally.llm import quality
from docktally.llm.corpus import read
from docktally.llm.line_crf import LineCrf, negative_log_likelihood
from docktally.llm.shared_lines import SharedLines
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_prose, split_words


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def make_nav_menu(num_lines: int) -> str:
    return "\n".join(
        f"HOME{n} | Shop{n} | Cart ({n}) | Sign in{n} >>" for n in range(num_lines)
    )


def compute_path_score(scores, labels, switch_cost: float) -> float:
    switches = sum(a != b for a, b in pairwise(labels))
    return (
        sum(score for score, is_content in zip(scores, labels) if is_content)
        - switch_cost * switches
    )


def test_metrics_match_reference(spark):
    distinct_words = " ".join(f"w{n}" for n in range(50))
    texts = [
        *EDGE_CASE_TEXTS,
        distinct_words,
        distinct_words[:-4],
        f"{distinct_words}{' a b' * 25}",
        f"{distinct_words}{' a b' * 25} a",
        "a b",
        "c a b",
        "c",
    ]
    texts += [
        f"{generate_prose(n, 30 * n)}\n{make_nav_menu(n)}\n{generate_prose(n, 9 * n)}"
        for n in range(12)
    ]
    actual = sorted(quality.assess_quality(make_corpus(spark, texts)).collect())
    assert [row[1:7] for row in actual] == [reference_metrics(text) for text in texts]
    assert not any(row.kept and row.base_failed for row in actual)


def test_filters_by_content_share_and_labels_short_lines_from_context(spark):
    article = f"{make_nav_menu(3)}\nNext\n{make_nav_menu(2)}\n{generate_prose(1, 66)}\n\nNext steps\n{generate_prose(2, 66)}"
    mostly_menu = f"{make_nav_menu(40)}\n{generate_prose(1, 66)}"
    good, bad = sorted(
        quality.assess_quality(make_corpus(spark, [article, mostly_menu])).collect()
    )
    assert good.line_is_content == [False] * 6 + [True] * 7
    assert good.kept and not bad.base_failed and not bad.kept
    assert bad.content_share < 0.5 < good.content_share < 1


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    for cost in (0.0, 0.7, 3.0, -0.7):
        features, model = rng.normal(size=(3, 7, 2)), LineCrf((1.0, -2.0), cost)
        decoded = model.decode(
            features.reshape(-1, 2), np.array([0, 7, 7, 14, 21])
        ).reshape(3, 7)
        params, expected_loss = np.array([*model.weights, cost]), 0.0
        for scores, labels in zip(features @ model.weights, decoded):
            path_scores = [
                compute_path_score(scores, path, cost)
                for path in product([False, True], repeat=7)
            ]
            assert compute_path_score(scores, labels, cost) == pytest.approx(
                max(path_scores)
            )
            expected_loss += np.logaddexp.reduce(path_scores) - max(path_scores)
        loss, gradient = negative_log_likelihood(params, features, decoded)
        perturbed_losses = [
            negative_log_likelihood(params + step, features, decoded)[0]
            for step in 1e-6 * np.eye(3)
        ]
        assert loss == pytest.approx(expected_loss)
        assert gradient == pytest.approx(
            (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
        )


def test_trained_model_matches_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read(spark, str(data_root / "sf0.01"), name) for name in ("documents", "labels")
    )
    model = quality.fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = quality.assess_quality(docs_df, model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    predictions = held_out_df.where("NOT base_failed").toPandas()

    assert model != quality.PRIOR_MODEL
    assert predictions.kept[predictions.quality == 1].mean() >= 0.99
    assert predictions.kept[predictions.quality == 0].mean() <= 0.05


def test_single_class_labels_fall_back_to_prior_model(spark):
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 1), (1, None), (None, 0)], "doc_id long, quality int"
    )
    assert (
        quality.fit_line_model(
            make_corpus(spark, [generate_prose(0, 3000), make_nav_menu(99)]), labels_df
        )
        == quality.PRIOR_MODEL
    )


def test_trains_with_fewer_lines_than_chain_length(spark):
    labels_df = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert (
        quality.fit_line_model(
            make_corpus(spark, [generate_prose(0, 60), make_nav_menu(4)]), labels_df
        )
        != quality.PRIOR_MODEL
    )


@pytest.mark.parametrize(("min_share", "least"), [(1e-5, 10), (0.04, 20)])
def test_shared_lines_match_reference_document_frequency(spark, min_share, least):
    notices = {num_docs: f"Notice {num_docs}" for num_docs in (1, 9, 10, 20, 40)}
    texts = [
        "\n".join(
            [
                generate_prose(n, 110),
                *(line for count, line in notices.items() if n < count for _ in "ab"),
            ]
        )
        for n in range(40)
    ]
    shared_lines = SharedLines.of(
        make_corpus(spark, [*texts, *EDGE_CASE_TEXTS]), min_share=min_share
    )
    line_stats, _ = quality.count_lines(pa.array(texts), shared_lines)

    doc_frequency = Counter(line for text in texts for line in set(text.split("\n")))
    expected = [
        doc_frequency[line] >= least for text in texts for line in text.split("\n")
    ]
    assert line_stats["is_borrowed"].tolist() == expected


def test_trained_model_flags_shared_boilerplate_but_not_duplicate_documents(spark):
    notice = generate_prose(1000, 11)
    story = generate_prose(1001, 88)
    with_notice = [
        f"{generate_prose(n, 44)}\n{notice}\n{generate_prose(100 + n, 44)}"
        for n in range(40)
    ]
    docs_df = make_corpus(
        spark, [*with_notice, *[story] * 40, *(make_nav_menu(20 + n) for n in range(6))]
    )
    labels = [(n, int(n < 80)) for n in range(0, 86, 2)]
    model = quality.fit_line_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    actual = sorted(quality.assess_quality(docs_df, model).collect())

    assert {tuple(row.line_is_content) for row in actual[:40]} == {
        (True, True, False, True, True)
    }
    assert {tuple(row.line_is_content) for row in actual[40:80]} == {(True,) * 4}
    assert [row.kept for row in actual] == [True] * 80 + [False] * 6
