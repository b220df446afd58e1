"""Check that a single 32 MB document gives exact results within an executor's per-task memory budget."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from docktally.llm import language_id, quality
from docktally.llm.ngram_tables import grams_of
from docktally.llm.shared_lines import SharedLines
from docktally.llm.shingles import shingle_sets
from tests.llm.corpora import generate_prose

WORDS_PER_CHAPTER = 11_000
CHAPTER = generate_prose(1, WORDS_PER_CHAPTER) + "\n"
NUM_CHAPTERS = (32 << 20) // len(CHAPTER.encode())


@pytest.fixture(scope="module")
def book() -> pa.Array:
    return pa.array([CHAPTER * NUM_CHAPTERS])


def call_with_memory_limit(limit_mb: int, func, *args):
    tracemalloc.start()
    try:
        result = func(*args)
        assert tracemalloc.get_traced_memory()[1] < limit_mb << 20
    finally:
        tracemalloc.stop()
    return result


def test_token_ids(book, encoder, library):
    ids, _ = call_with_memory_limit(300, encoder.encode, book)
    assert np.array_equal(
        ids, np.tile(np.array(library.encode(CHAPTER).ids, np.int32), NUM_CHAPTERS)
    )
    assert call_with_memory_limit(150, encoder.count, book).tolist() == [len(ids)]


def test_character_ngrams(book):
    two_chapter_counts, three_chapter_counts = (
        language_id.count_ngrams(pa.array([CHAPTER * n])).values for n in (2, 3)
    )
    actual = call_with_memory_limit(50, language_id.count_ngrams, book)
    assert np.array_equal(
        actual.values,
        two_chapter_counts
        + (NUM_CHAPTERS - 2) * (three_chapter_counts - two_chapter_counts),
    )


def test_line_metrics(book):
    lines, _ = call_with_memory_limit(300, quality.count_lines, book, SharedLines())
    assert (
        lines["words"].sum()
        == lines["repeat_words"].sum()
        == WORDS_PER_CHAPTER * NUM_CHAPTERS
    )
    assert np.count_nonzero(~lines["is_duplicate"]) == CHAPTER.count("\n")


def test_shingles_and_bigrams(book):
    assert np.array_equal(
        call_with_memory_limit(300, shingle_sets, book, 5)[0],
        shingle_sets(pa.array([CHAPTER * 2]), 5)[0],
    )
    assert call_with_memory_limit(300, grams_of, book, 2)[0].shape == (
        2,
        WORDS_PER_CHAPTER * NUM_CHAPTERS + 1,
    )
