"""Partitioned n-gram tables of a Katz backoff model, and training over a full corpus.

An n-gram is stored as a column of word hashes. N-grams are sharded by context, so each shard can
normalise its contexts independently. Hot contexts are salted by the predicted word, and their sums
are merged across shards. The most frequent n-grams (the head) are also shipped in the task closures,
so their occurrences are never shuffled to a single shard. No n-grams are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    combine_hashes,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from docktally.llm.cells import CELL_SCHEMA, CellCodec, shuffle_to_shards, map_shards
from docktally.llm.corpus import Columns, prepare_documents, map_texts
from docktally.llm.smoothing import (
    context_weights,
    discount_mass,
    good_turing_counts,
    estimate_unseen_words,
)
from docktally.llm.text import word_hashes
from docktally.plans.staging import stage, workspace
from docktally.session import get_shuffle_partitions

START, END = GOLDEN_RATIO_64, ~GOLDEN_RATIO_64

NGRAM_SLICE_BYTES = 4 << 20

# Cell kinds, in the order a shard reads them: the shard's table, n-grams (each with a numeric
# payload) to look up in that table, and records that need no further lookup.
TABLE, OPEN, SETTLED = range(3)


def grams_of(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per word and end token of the lower-cased texts, and the per-text offsets."""
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    text_starts = offsets[:-1] + order * np.arange(len(texts))
    padded = np.full(len(hashes) + order * len(texts), START)
    padded[concat_ranges(text_starts + order - 1, n_words)] = hashes
    padded[text_starts + order - 1 + n_words] = END
    ngram_starts = concat_ranges(text_starts, n_words + 1)
    return np.stack([padded[ngram_starts + i] for i in range(order)]), sizes_to_offsets(
        n_words + 1
    )


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram's context (all words but the last). Unigrams get 0."""
    return combine_hashes(ngrams[:-1]) if len(ngrams) > 1 else np.zeros_like(ngrams[0])


class LookupTable:
    """Numeric columns indexed by unique 64-bit keys."""

    def __init__(self, keys: np.ndarray, **columns: np.ndarray) -> None:
        self.keys = pd.Index(keys, dtype=np.uint64)
        self.columns = columns

    def get(self, keys: np.ndarray, **defaults: float) -> list[np.ndarray]:
        """Look up the named columns for ``keys``, using each column's default for missing keys."""
        indices = self.keys.get_indexer(keys)
        if self.keys.empty:
            return [np.full(len(keys), default) for default in defaults.values()]
        is_missing = indices < 0
        return [
            np.where(is_missing, default, self.columns[name][indices])
            for name, default in defaults.items()
        ]


@dataclass(frozen=True)
class Level:
    """The bounded-size part of the model for one n-gram order, small enough to ship in task closures.

    ``hot`` holds the ``salts``, ``denominator`` and ``backoff`` of the salted contexts, ``head`` the
    ``count`` and ``probability`` of the most frequent n-grams, and ``discounted`` the Good-Turing counts.
    """

    order: int
    shards: int
    hot: LookupTable
    discounted: np.ndarray | None = None
    head: LookupTable | None = None

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        contexts = context_keys(ngrams)
        (salts,) = self.hot.get(contexts, salts=1)
        return (
            (mix64(contexts) >> 1) + ngrams[-1] % salts.astype(np.uint64)
        ) % self.shards


class Shard:
    """One cell of an n-gram table, unpacked for lookups.

    The cell holds the words and count of each n-gram, grouped by context. Its last row stores each
    context's ``lower_mass`` at the context's first n-gram. That mass and the level's discounts
    determine the backoff weight.
    """

    def __init__(self, level: Level, cell: np.ndarray) -> None:
        self.level = level
        self.grams = cell[:-2]
        self.counts = cell[-2].view(np.int64)
        keys = context_keys(self.grams)
        self.bounds = run_offsets(keys)
        self.contexts, self.lower_mass = (
            keys[self.bounds[:-1]],
            cell[-1].view(float)[self.bounds[:-1]],
        )

    def lookups(self) -> tuple[LookupTable, LookupTable]:
        """Build two lookup tables: ``count`` and ``probability`` by n-gram, and ``backoff`` by context."""
        hot = self.level.hot
        discounts = discount_mass(self.counts, self.level.discounted)
        totals = segment_sums(self.counts, self.bounds)
        local_denom, backoff = context_weights(
            totals, segment_sums(discounts, self.bounds), self.lower_mass
        )
        (global_denom,) = hot.get(self.contexts, denominator=0)
        probability = (self.counts - discounts) / np.where(
            global_denom > 0, global_denom, local_denom
        )[parent_indices(self.bounds)]
        contexts = np.append(self.contexts[global_denom == 0], hot.keys)
        return (
            LookupTable(
                combine_hashes(self.grams), count=self.counts, probability=probability
            ),
            LookupTable(
                contexts,
                backoff=np.append(backoff[global_denom == 0], hot.columns["backoff"]),
            ),
        )


def iter_cells_with_lookups(
    level: Level, cells: Iterator[tuple[int, np.ndarray]]
) -> Iterator[tuple[int, np.ndarray, LookupTable, LookupTable]]:
    """Yield each non-table cell of a shard with the shard's n-gram and context lookup tables."""
    lookups = Shard(level, np.zeros((level.order + 2, 0), np.uint64)).lookups()
    for kind, matrix in cells:
        if kind == TABLE:
            lookups = Shard(level, matrix).lookups()
        else:
            yield kind, matrix, *lookups


@dataclass(frozen=True)
class KatzModel:
    """A trained model: a level and a materialized table for each order from 1 up, and corpus statistics."""

    levels: tuple[Level, ...]
    tables: tuple[DataFrame, ...]
    codec: CellCodec
    n_tokens: int
    n_distinct: int
    n_unseen: float


def _merged(matrix: np.ndarray, order: int) -> np.ndarray:
    """Merge duplicate n-grams by summing their counts, which are stored in the row after the words."""
    codes, uniques = pd.factorize(combine_hashes(matrix[:order]))
    representatives = np.empty(len(uniques), np.int64)
    representatives[codes] = np.arange(len(codes))
    merged = matrix.take(representatives, axis=1)
    merged[order] = np.bincount(codes, matrix[order])
    return merged


def _count_ngrams(
    texts: DataFrame,
    level: Level,
    codec: CellCodec,
    lower_model: tuple[Level, DataFrame] | None,
) -> DataFrame:
    """Count a level's n-grams by shard, looking up the next-lower-order probability of each."""
    order = level.order
    lower_level = lower_model and lower_model[0]

    def route_to_shards(
        ngram_counts: np.ndarray, lower_probability: np.ndarray
    ) -> Columns:
        matrix = np.vstack([ngram_counts, lower_probability.view(np.uint64)])
        return codec.deal(level.shard_of(ngram_counts[:order]), SETTLED, matrix)

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ngrams, _ = grams_of(batch["text"], order)
        ngram_counts = _merged(np.vstack([ngrams, np.ones_like(ngrams[0])]), order)
        if lower_level:
            is_rare = (
                lower_level.head.get(combine_hashes(ngram_counts[1:order]), count=0)[0]
                == 0
            )
            rare_counts = ngram_counts.compress(is_rare, axis=1)
            ngram_counts = ngram_counts.compress(~is_rare, axis=1)
            yield codec.deal(
                lower_level.shard_of(rare_counts[1:order]), OPEN, rare_counts
            )
        yield route_to_shards(ngram_counts, np.zeros(ngram_counts.shape[1]))

    def look_up_lower_order(
        shard_id: int, cells: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[Columns]:
        for kind, matrix, ngram_lookup, _ in iter_cells_with_lookups(
            lower_level, cells
        ):
            if kind == OPEN:
                yield route_to_shards(
                    matrix,
                    *ngram_lookup.get(combine_hashes(matrix[1:order]), probability=0.0),
                )
            else:
                yield codec.single(shard_id, kind, _merged(matrix, order))

    def merge_shard(
        shard_id: int, cells: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[Columns]:
        table = np.zeros((order + 2, 0), np.uint64)
        for _, matrix in cells:
            table = _merged(np.hstack([table, matrix]), order)
        table = table.take(np.argsort(context_keys(table[:order])), axis=1)
        probability = table[-1].view(float)
        if lower_level:
            probability += lower_level.head.get(
                combine_hashes(table[1:order]), probability=0.0
            )[0]
        context_offsets = run_offsets(context_keys(table[:order]))
        lower_mass = segment_sums(probability, context_offsets)
        probability[:] = 0
        probability[context_offsets[:-1]] = lower_mass
        yield codec.single(shard_id, TABLE, table)

    cells = map_texts(texts, count_batch, CELL_SCHEMA, NGRAM_SLICE_BYTES)
    if lower_model:
        cells = map_shards(
            shuffle_to_shards(cells, codec, lower_model[1]), codec, look_up_lower_order
        )
    return map_shards(shuffle_to_shards(cells, codec), codec, merge_shard)


def _count_histogram(table: DataFrame, level: Level, codec: CellCodec) -> pd.DataFrame:
    """Aggregate by salted context (-1 for all others) and by count, truncated to three significant bits."""

    def aggregate_shard(
        _: int, cells: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[Columns]:
        for _, cell in cells:
            shard = Shard(level, cell)
            dropped_bits = np.maximum(np.frexp(shard.counts)[1] - 3, 0)
            ngram_stats = pd.DataFrame(
                {
                    "hot": level.hot.keys.get_indexer(shard.contexts)[
                        parent_indices(shard.bounds)
                    ],
                    "seen": shard.counts >> dropped_bits << dropped_bits,
                    "grams": 1,
                    "total": shard.counts,
                    "lower_mass": cell[-1].view(float),
                }
            )
            yield ngram_stats.groupby(["hot", "seen"], as_index=False).sum().to_dict(
                "series"
            )

    partial_sums = map_shards(
        table,
        codec,
        aggregate_shard,
        "hot long, seen long, grams long, total long, lower_mass double",
    )
    histogram = partial_sums.groupBy("hot", "seen").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[2:])
    )
    return histogram.toArrow().to_pandas()


def _normalize_level(level: Level, histogram: pd.DataFrame) -> Level:
    """Return the level with its Good-Turing counts and the weights of its salted contexts filled in."""
    discounted = good_turing_counts(histogram.groupby("seen")["grams"].sum())
    histogram = histogram.assign(
        freed=histogram["grams"]
        * discount_mass(histogram["seen"].to_numpy(), discounted)
    )
    hot_totals = (
        histogram.groupby("hot").sum().reindex(range(len(level.hot.keys)), fill_value=0)
    )
    denominator, backoff = context_weights(
        *(hot_totals[name].to_numpy() for name in ("total", "freed", "lower_mass"))
    )
    hot = LookupTable(
        level.hot.keys, **level.hot.columns, denominator=denominator, backoff=backoff
    )
    return replace(level, hot=hot, discounted=discounted)


def _with_head(
    level: Level,
    table: DataFrame,
    codec: CellCodec,
    histogram: pd.DataFrame,
    head_size: int,
) -> Level:
    """Attach the head, using the lowest count threshold that selects at most ``head_size`` n-grams."""
    cumulative_ngrams = (
        histogram.groupby("seen")["grams"].sum().sort_index(ascending=False).cumsum()
    )
    min_count = min(
        cumulative_ngrams.index[cumulative_ngrams <= head_size], default=math.inf
    )

    def select_frequent(
        shard_id: int, cells: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[Columns]:
        for _, cell in cells:
            ngram_lookup, _ = Shard(level, cell).lookups()
            is_frequent = ngram_lookup.columns["count"] >= min_count
            keys = ngram_lookup.keys.to_numpy().view(np.int64)
            yield {
                name: column[is_frequent]
                for name, column in {"key": keys, **ngram_lookup.columns}.items()
            }

    head = map_shards(
        table, codec, select_frequent, "key long, count long, probability double"
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("key", "ascending")])
    key, count, probability = (column.to_numpy() for column in head.columns)
    return replace(
        level,
        head=LookupTable(key.view(np.uint64), count=count, probability=probability),
    )


def _build_next_level(lower_level: Level, n_texts: int, n_tokens: int) -> Level:
    """Create the next order's level, salting contexts that would fill over a quarter of a shard.

    Context frequencies come from the lower level's head.
    """
    start_context = combine_hashes(np.full((lower_level.order, 1), START))
    keys = np.append(lower_level.head.keys, start_context)
    counts = np.append(lower_level.head.columns["count"], n_texts)
    salts = np.minimum(
        np.ceil(counts * (4 * lower_level.shards / max(n_tokens, 1))),
        lower_level.shards,
    )
    return Level(
        lower_level.order + 1,
        lower_level.shards,
        LookupTable(keys[salts > 1], salts=salts[salts > 1]),
    )


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    head_size: int = 1 << 18,
    shard_bytes: int = 8 << 20,
) -> KatzModel:
    """Train a Katz backoff model of any ``order`` on all words of the documents, with ASCII lower-casing.

    Every text, including a null or empty one, ends with one end token. One shard is created per
    ``shard_bytes`` of text, and at most ``head_size`` n-grams per order are collected to the driver.
    Neither setting affects the probabilities. With no training text, every token has probability 1.
    """
    spark = docs.sparkSession
    texts = prepare_documents(docs).select("text")
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_shards = max(
        get_shuffle_partitions(spark), math.ceil((n_bytes or 0) / shard_bytes)
    )

    def finalize_level(
        level: Level, table: DataFrame, codec: CellCodec
    ) -> tuple[Level, pd.DataFrame]:
        histogram = _count_histogram(table, level, codec)
        return (
            _with_head(
                _normalize_level(level, histogram), table, codec, histogram, head_size
            ),
            histogram,
        )

    with workspace(spark, "ngram-counts") as materialize:
        level = Level(1, n_shards, LookupTable([0], salts=np.array([n_shards])))
        base_codec = CellCodec(n_shards)
        unigrams = materialize(_count_ngrams(texts, level, base_codec, None))
        level, unigram_histogram = finalize_level(level, unigrams, base_codec)
        n_tokens = int(unigram_histogram["total"].sum())
        count_of_counts = unigram_histogram.groupby("seen")["grams"].sum()

        codec = CellCodec(n_shards, base_codec.common.append(level.head.keys).unique())
        reencoded = map_shards(
            unigrams,
            base_codec,
            lambda shard_id, cells: (codec.single(shard_id, *cell) for cell in cells),
        )
        levels = [level]
        tables = [stage(reencoded, "ngrams")]
        while len(levels) < order:
            level = _build_next_level(levels[-1], n_texts, n_tokens)
            tables.append(
                stage(
                    _count_ngrams(texts, level, codec, (levels[-1], tables[-1])),
                    "ngrams",
                )
            )
            levels.append(finalize_level(level, tables[-1], codec)[0])
    return KatzModel(
        tuple(levels),
        tuple(tables),
        codec,
        n_tokens,
        int(count_of_counts.sum()),
        estimate_unseen_words(count_of_counts),
    )
