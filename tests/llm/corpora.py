"""Synthetic test corpora and reference implementations of the tokenization rules."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from importlib import resources
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "two words",
    "É é İ ß ſ K\u212a",
    "no\u00a0break\u2003spaces\x85stay\x1cinside\x00words",
    "日本語のテキスト。\n\U0001f4e6 \U0001f4e6\n\n",
    "same line\nsame line\nsame line\r\n\n \nsame line",
    "x" * 70_000,
    "la " * 30_000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words, two sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[n : n + 11]).capitalize() + "." for n in range(0, num_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 2]) for n in range(0, len(sentences), 2)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace randomly chosen words with tokens unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[str | None],
    **extra_columns,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless given as mapping keys."""
    texts = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    columns = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        3, "doc_id"
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def statement(name: str) -> str:
    """Load the named DuckDB reference SQL, which is packaged alongside the queries."""
    return (
        resources.files("docktally.llm")
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
    )
