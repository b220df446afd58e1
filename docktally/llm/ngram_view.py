"""Expose a Katz model's tables as a DataFrame of words and statistics, for querying or export."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffers,
    factorize_keys,
    concat_ranges,
)
from docktally.llm.cells import map_shards
from docktally.llm.corpus import Columns, prepare_documents, map_texts
from docktally.llm.ngram_tables import END, START, KatzModel, Shard, context_keys
from docktally.llm.text import split_words
from docktally.plans.joins import skew_join, union_by_name
from docktally.plans.staging import stage

# These sentinels contain a space, so they cannot collide with a real word.
START_WORD = "<text start>"
END_WORD = "<text end>"


def _vocabulary_rows(batch: pa.RecordBatch) -> Iterator[Columns]:
    lowered = pc.ascii_lower(batch["text"])
    words = split_words(lowered)
    _, unique_indices = factorize_keys(words.hashes)
    sizes = words.ends[unique_indices] - words.starts[unique_indices]
    word_bytes = to_binary_array(
        to_byte_buffers(lowered)[0][concat_ranges(words.starts[unique_indices], sizes)],
        sizes_to_offsets(sizes),
    )
    yield {
        "hash": words.hashes[unique_indices].view(np.int64),
        "word": word_bytes.cast(pa.string()),
    }
    yield {
        "hash": np.array([START, END]).view(np.int64),
        "word": [START_WORD, END_WORD],
    }


def _rows_for_order(model: KatzModel, order: int, vocabulary: DataFrame) -> DataFrame:
    level = model.levels[order - 1]
    hash_cols = [f"hash{i}" for i in range(order)]

    def unpack_shard(
        _: int, cells: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[Columns]:
        for _, cell in cells:
            shard = Shard(level, cell)
            ngram_lookup, context_lookup = shard.lookups()
            (backoff,) = context_lookup.get(context_keys(shard.grams), backoff=1.0)
            yield {
                **dict(zip(hash_cols, shard.grams.view(np.int64))),
                **ngram_lookup.columns,
                "backoff": backoff,
            }

    schema = (
        "".join(f"{name} long, " for name in hash_cols)
        + "count long, probability double, backoff double"
    )
    ngrams = map_shards(model.tables[order - 1], model.codec, unpack_shard, schema)
    word_cols = [f"word{i}" for i in range(order)]
    for hash_col, word_col in zip(hash_cols, word_cols):
        ngrams = skew_join(
            stage(ngrams, "ngram-rows"),
            vocabulary.toDF(hash_col, word_col),
            hash_col,
            "inner",
        ).drop(hash_col)
    context = F.array(*word_cols[:-1]).cast("array<string>").alias("context")
    return ngrams.select(
        context, F.col(word_cols[-1]).alias("word"), "count", "probability", "backoff"
    )


def ngram_rows(model: KatzModel, training_docs: DataFrame) -> DataFrame:
    """Return the n-grams of all orders: ``context``, last ``word``, ``count`` and discounted ``probability``.

    The probability of a word not listed for a context is that context's ``backoff`` times the word's
    probability given the context without its first word. A word not listed for the empty context is
    one of the model's ``n_unseen`` words. The model stores only word hashes, so ``training_docs`` is
    scanned again to recover the words.
    """
    hashed_words = map_texts(
        prepare_documents(training_docs), _vocabulary_rows, "hash long, word string"
    )
    vocabulary = stage(hashed_words.distinct(), "vocabulary")
    return union_by_name(
        *(_rows_for_order(model, level.order, vocabulary) for level in model.levels)
    )
