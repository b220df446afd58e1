import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docktally.llm import language_id, queries
from tests.llm.corpora import make_corpus, generate_prose

GREEK = str.maketrans("abcdefghijklmnoprstuv", "αβχδεφγηιξκλμνοπρστυω")
CYRILLIC = str.maketrans("abcdefghijklmnoprstuv", "абцдефгхийклмнопрстув")


def reference_ngram_counts(text: str) -> Counter:
    padded = " " + re.sub(r"[\W\d]", " ", text.lower()) + "  "
    ngrams = (
        padded[n : n + size]
        for size in (1, 2, 3)
        for n in range(len(padded) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def reference_classifier(texts: list[str], langs: list[str]):
    """Build a TF-IDF classifier returning (language, cosine, rejected), with one centroid per language and no hashing."""
    doc_freq = Counter(
        ngram for text in texts for ngram in reference_ngram_counts(text)
    )

    def l2_normalize(weights: dict) -> Counter:
        norm = math.hypot(*weights.values())
        return Counter({ngram: weight / norm for ngram, weight in weights.items()})

    def vectorize(text: str) -> Counter:
        idf = {
            ngram: 1 + math.log((1 + len(texts)) / (1 + doc_freq[ngram]))
            for ngram in reference_ngram_counts(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in reference_ngram_counts(text).items()
            }
        )

    def cosine(left: Counter, right: Counter) -> float:
        return sum(weight * right[ngram] for ngram, weight in left.items())

    examples = {
        lang: [vectorize(t) for t, label in zip(texts, langs) if label == lang]
        for lang in sorted({*langs})
    }
    centroids = {
        lang: l2_normalize(sum(vectors, Counter()))
        for lang, vectors in examples.items()
    }

    def classify(text: str) -> tuple[str, float, bool]:
        scores = {
            lang: cosine(vectorize(text), centroid)
            for lang, centroid in centroids.items()
        }
        lang = max(scores, key=scores.get)
        p01_score = np.quantile(
            [cosine(example, centroids[lang]) for example in examples[lang]], 0.01
        )
        return lang, scores[lang], scores[lang] < p01_score / 2

    return classify


def test_ngram_counts_match_reference():
    texts = ["Ab, ab!", "", "12 -- 3", "É"]
    vectors = language_id.count_ngrams(pa.array(texts))
    for text, start, stop in zip(texts, vectors.bounds, vectors.bounds[1:]):
        assert sorted(vectors.values[start:stop]) == sorted(
            reference_ngram_counts(text).values()
        )


@pytest.mark.parametrize("window_bytes", [1, 2, 7, 100])
def test_ngram_counts_are_independent_of_window_size(monkeypatch, window_bytes):
    text = pa.array(
        [
            f"{generate_prose(1, 20)}  日本語 12 -- é\U0001d4d0x {generate_prose(2, 9).translate(GREEK)}"
        ]
    )
    expected = language_id.count_ngrams(text)
    monkeypatch.setattr(language_id, "_SLICE_BYTES", window_bytes)
    assert language_id.count_ngrams(text).lists() == expected.lists()


def test_predictions_match_reference_classifier(spark):
    char_maps = {
        "latin": {},
        "greek": GREEK,
        "cyrillic": CYRILLIC,
        "dialect": str.maketrans("ae", "ea"),
    }
    langs = [*char_maps] * 8
    texts = [
        generate_prose(n, 30 + n).lower().translate(char_maps[lang])
        for n, lang in enumerate(langs)
    ]
    test_texts = [*texts[24:], f"{texts[24]} {texts[25][:80]}", "ba", "Wxyz qwyx zyq"]
    model = language_id.fit_language_model(
        make_corpus(spark, texts[:24], lang=langs[:24]), centroids_per_language=1
    )
    predictions = sorted(
        language_id.identify_languages(make_corpus(spark, test_texts), model).collect()
    )

    classify = reference_classifier(texts[:24], langs[:24])
    expected = [
        (lang, pytest.approx(score, abs=0.01), rejected)
        for lang, score, rejected in map(classify, test_texts[:-1])
    ]
    assert [row[1:] for row in predictions[:-1]] == expected
    assert {row.rejected for row in predictions[:-1]} == {False, True} and predictions[
        -1
    ].rejected


def test_distinguishes_hundreds_of_languages_and_breaks_ties_by_sort_order(spark):
    words = {
        f"l{n:03d}": "".join(chr(0x4E00 + 5 * n + offset) for offset in range(5))
        for n in range(300)
    }
    duplicates = {"l000 too": words["l000"], "zz": words["l001"]}
    examples = words | duplicates
    model = language_id.fit_language_model(
        make_corpus(spark, examples.values(), lang=list(examples))
    )
    predictions = sorted(
        language_id.identify_languages(
            make_corpus(spark, words.values()), model
        ).collect()
    )

    assert [row.lang_pred for row in predictions] == list(words)
    assert model.centroids.values.nbytes < 100 * len(examples)


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark):
    latin_texts = [generate_prose(n, 60).lower() for n in range(45)]
    texts = [
        *latin_texts[:15],
        *(t.translate(CYRILLIC) for t in latin_texts[15:26]),
        *(t.translate(GREEK) for t in latin_texts[26:40]),
    ]
    langs = ["two"] * 26 + ["one"] * 14 + [None, "mute", "mute"]
    model = language_id.fit_language_model(
        make_corpus(spark, [*texts, "日本語", None, "123"], lang=langs)
    )
    test_texts = [
        latin_texts[40],
        latin_texts[41].translate(CYRILLIC),
        latin_texts[42].translate(GREEK),
        "日本語のテキスト",
        None,
        "",
        "1 + 2",
    ]
    predictions = sorted(
        language_id.identify_languages(make_corpus(spark, test_texts), model).collect()
    )

    assert set(model.languages) == {"one", "two"}
    assert [(row.lang_pred, row.rejected) for row in predictions[:3]] == [
        ("two", False),
        ("two", False),
        ("one", False),
    ]
    assert min(row.score for row in predictions[:3]) > 0.7
    assert predictions[3].rejected and predictions[3].lang_pred in model.languages
    assert [row[1:] for row in predictions[4:]] == [("und", 0, True)] * 3


def test_predicts_undetermined_without_training_examples(spark):
    docs_df = make_corpus(spark, ["some text", "42"], lang=[None, "digits"])
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_language_model(docs_df)
    )
    assert {row[1:] for row in predictions_df.collect()} == {("und", 0, True)}


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels_df = spark.read.parquet(str(data_dir / "documents.parquet")).select(
        "doc_id", "lang"
    )
    predictions_pdf = (
        queries.languages(spark, str(data_dir)).join(labels_df, "doc_id").toPandas()
    )
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions_pdf.doc_id
    ]
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98
    assert (
        held_out_pdf.score.between(0, 1).all() and held_out_pdf.rejected.mean() < 0.02
    )
