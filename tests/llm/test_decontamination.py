import re

import pytest

from docktally.llm import phrase_index, queries
from docktally.llm.decontamination import find_matches, summarize_matches
from docktally.plans import joins
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    ascii_lower,
    generate_prose,
    statement,
)

QUESTION = (
    "Which of the nine old harbour cranes was painted green in the spring of 1921?"
)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"Quiz: {QUESTION}"),
    (2, "La"),
    (3, "É é"),
    (4, None),
    (5, "?!"),
    (None, "two words"),
]
BENCHMARK_ITEMS += [(6, "tick tock " * 7), (7, generate_prose(1, 30))]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{generate_prose(2, 50)} {QUESTION.upper().replace(' ', ' - ')} {generate_prose(3, 50)} {QUESTION}",
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[3:13]),
    QUESTION.replace("harbour", "rusty harbour"),
    QUESTION.replace("was painted", "painted was"),
    QUESTION.replace("cranes", "boats"),
    "tock tick " * 9,
    "é é",
]


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches() -> set[tuple]:
    matches = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_terms = terms(item_text)
        length = min(len(item_terms), 10)
        ngrams = {
            tuple(item_terms[n : n + length])
            for n in range(len(item_terms) - length + 1)
            if item_terms
        }
        for doc_id, doc_terms in enumerate(map(terms, TEXTS)):
            matches |= {
                (doc_id, item_id, n, length, 0)
                for n in range(len(doc_terms))
                if tuple(doc_terms[n : n + length]) in ngrams
            }
    return matches


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


def test_exact_matches_equal_reference_with_broadcast_disabled(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(phrase_index, "MAX_BROADCAST_TERMS", 0)
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    docs_df = make_corpus(spark, TEXTS)
    expected = reference_matches()
    matches = find_matches(docs_df, benchmark)
    assert (matches.by_item().count(), set(matches.by_item().collect())) == (
        len(expected),
        expected,
    )

    summary_df, item_sets_df = summarize_matches(docs_df, matches)
    item_ids_by_set = {None: []} | dict(item_sets_df.collect())
    for doc_id, (row, text) in enumerate(
        zip(sorted(summary_df.collect()), TEXTS, strict=True)
    ):
        doc_matches = [match for match in expected if match[0] == doc_id]
        hit_positions = {
            start + n for _, _, start, length, _ in doc_matches for n in range(length)
        }
        assert row == (
            doc_id,
            len(terms(text)),
            len(hit_positions),
            row.item_set,
            bool(doc_matches),
            0,
        )
        assert item_ids_by_set[row.item_set] == sorted(
            {match[1] for match in doc_matches} - {None}
        )


def test_shared_prompt_does_not_cross_join_occurrences_and_items(spark):
    prompt = " ".join(QUESTION.split()[:13])
    items_df = spark.createDataFrame(
        [(n, f"{prompt} item{n}") for n in range(200)], "item_id long, text string"
    )
    docs_df = make_corpus(spark, [f"page{n} {prompt} end{n}" for n in range(1000)])
    matches = find_matches(docs_df, items_df)
    summary_df, item_sets_df = summarize_matches(docs_df, matches)

    assert (matches.occurrences.count(), matches.items.count()) == (4 * 1000, 5 * 200)
    assert [row.item_ids for row in item_sets_df.collect()] == [list(range(200))]
    assert summary_df.groupBy("n_hit").count().collect() == [(13, 1000)]


def test_slop_matches_inserted_or_transposed_words_but_not_missing_words(
    spark, benchmark
):
    matches = (
        find_matches(make_corpus(spark, TEXTS), benchmark, slop=2).by_item().collect()
    )
    assert {row for row in matches if row.distance == 0} == reference_matches()
    near_matches = {
        TEXTS[row.doc_id] for row in matches if row.item_id == 10 and row.distance > 0
    }
    assert {TEXTS[-5], TEXTS[-4]} <= near_matches and TEXTS[-3] not in near_matches


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual = queries.benchmark_overlap(spark, data_dir).drop("n_near").toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_rows(actual, run_sql(data_dir, statement("exact_benchmark_overlap")))
