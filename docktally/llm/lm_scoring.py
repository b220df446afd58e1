"""Score documents with the language model tables from ``ngram_tables``. Scores are base-10 log probabilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from docktally.llm.arrays import combine_hashes, mix64
from docktally.llm.cells import (
    CELL_SCHEMA,
    CellCodec,
    shuffle_to_shards,
    map_shards,
    filter_by_kind,
)
from docktally.llm.corpus import Columns, prepare_documents, map_texts
from docktally.llm.ngram_tables import (
    NGRAM_SLICE_BYTES,
    OPEN,
    SETTLED,
    KatzModel,
    Level,
    LookupTable,
    iter_cells_with_lookups,
    context_keys,
    grams_of,
)
from docktally.plans.staging import Materializer, stage, workspace

# A scorer takes a token matrix (n-grams, with document ids in the last row) and the n-gram and context lookups.
# It returns per-document subtotals and the cells of any tokens that must back off to a lower order.
TokenScorer = Callable[
    [np.ndarray, LookupTable, LookupTable], tuple[np.ndarray, list[Columns]]
]

# Subtotals for this many consecutive ids go to the same shard, so they are usually shuffled as a single cell.
_ID_BLOCK_SIZE = 4096


def _sum_by_id(ids: np.ndarray, *measures: np.ndarray) -> np.ndarray:
    """Sum each measure by id. Return a row of distinct ids, then one row of sums per measure, bit-cast to uint64."""
    codes, unique_ids = pd.factorize(ids)
    totals = np.array([np.bincount(codes, measure) for measure in measures], float)
    return np.vstack([unique_ids, totals.view(np.uint64)])


def _route_subtotals(codec: CellCodec, subtotals: np.ndarray) -> Columns:
    return codec.deal(
        mix64(subtotals[0] // _ID_BLOCK_SIZE) % codec.shards, SETTLED, subtotals
    )


def _score_or_route_tokens(
    docs: DataFrame, codec: CellCodec, level: Level, scorer: TokenScorer
) -> DataFrame:
    """Score tokens map-side if their n-grams are in the head table, and route the rest to their shards."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ngrams, offsets = grams_of(batch["text"], level.order)
        tokens = np.vstack(
            [
                ngrams,
                np.repeat(batch["doc_id"].to_numpy().view(np.uint64), np.diff(offsets)),
            ]
        )
        in_head = level.head.keys.get_indexer(combine_hashes(ngrams)) >= 0
        subtotals, _ = scorer(tokens.compress(in_head, axis=1), level.head, level.hot)
        yield _route_subtotals(codec, subtotals)
        tokens = tokens.compress(~in_head, axis=1)
        yield codec.deal(level.shard_of(tokens[:-1]), OPEN, tokens)

    return map_texts(
        prepare_documents(docs), process_batch, CELL_SCHEMA, NGRAM_SLICE_BYTES
    )


def _score_on_shards(
    cells: DataFrame,
    table: DataFrame,
    codec: CellCodec,
    level: Level,
    scorer: TokenScorer,
) -> DataFrame:
    """Shuffle tokens to their shards and score them against each shard's lookup tables."""

    def score_shard(
        _: int, shard_cells: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[Columns]:
        for kind, matrix, ngrams, contexts in iter_cells_with_lookups(
            level, shard_cells
        ):
            subtotals, backoff_cells = (
                scorer(matrix, ngrams, contexts) if kind == OPEN else (matrix, [])
            )
            yield _route_subtotals(codec, subtotals)
            yield from backoff_cells

    return map_shards(shuffle_to_shards(cells, codec, table), codec, score_shard)


def _sum_by_document(
    cells: DataFrame, codec: CellCodec, *measure_cols: str
) -> DataFrame:
    """Aggregate the subtotals into one row per document."""

    def sum_shard(
        _: int, shard_cells: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[Columns]:
        totals = np.zeros((1 + len(measure_cols), 0), np.uint64)
        for _, matrix in shard_cells:
            combined = np.hstack([totals, matrix])
            totals = _sum_by_id(combined[0], *combined[1:].view(float))
        yield {
            "doc_id": totals[0].view(np.int64),
            **dict(zip(measure_cols, totals[1:].view(float))),
        }

    schema = "doc_id long" + "".join(f", {name} double" for name in measure_cols)
    return map_shards(
        shuffle_to_shards(filter_by_kind(cells, SETTLED), codec),
        codec,
        sum_shard,
        schema,
    )


def _make_backoff_scorer(model: KatzModel, order: int) -> TokenScorer:
    """Build a scorer for one step of Katz backoff.

    A seen n-gram gets its discounted probability. An unseen n-gram gets its context's backoff weight times
    the next lower order's probability, which is resolved immediately if it is in that order's head table.
    """
    codec = model.codec
    levels = model.levels
    n_unseen = model.n_unseen

    def score_tokens(
        tokens: np.ndarray, ngrams: LookupTable, contexts: LookupTable
    ) -> tuple[np.ndarray, list[Columns]]:
        (factor,) = ngrams.get(combine_hashes(tokens[:-1]), probability=0.0)
        is_unseen, backoff_cells = factor == 0, []
        unseen = tokens.compress(is_unseen, axis=1)
        (backoff,) = contexts.get(context_keys(unseen[:-1]), backoff=1.0)
        if order == 1:
            factor[is_unseen] = backoff / n_unseen
        else:
            lower_level = levels[order - 2]
            count, probability = lower_level.head.get(
                combine_hashes(unseen[1:-1]), count=0, probability=1.0
            )
            factor[is_unseen] = backoff * probability
            backoff_tokens = unseen[1:].compress(count == 0, axis=1)
            backoff_cells.append(
                codec.deal(
                    lower_level.shard_of(backoff_tokens[:-1]), OPEN, backoff_tokens
                )
            )
        return _sum_by_id(tokens[-1], np.log10(factor)), backoff_cells

    return score_tokens


def _score_with_backoff(
    cells: DataFrame, model: KatzModel, order: int, materialize: Materializer
) -> DataFrame:
    """Score tokens recursively, returning cells with the subtotals of this order and all lower orders."""
    scorer = _make_backoff_scorer(model, order)
    scored = materialize(
        _score_on_shards(
            cells, model.tables[order - 1], model.codec, model.levels[order - 1], scorer
        )
    )
    if order == 1:
        return scored
    return scored.union(
        _score_with_backoff(filter_by_kind(scored, OPEN), model, order - 1, materialize)
    )


def katz_scores(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return each document's ``doc_id`` and Katz backoff ``score`` over its words and end-of-document token.

    A null or empty text is scored on the end token alone. Out-of-vocabulary words share the probability
    mass left by unigram discounting, so every score is finite.
    """
    order = len(model.levels)
    with workspace(docs.sparkSession, "lm-scores") as materialize:
        tokens = _score_or_route_tokens(
            docs, model.codec, model.levels[-1], _make_backoff_scorer(model, order)
        )
        subtotals = _score_with_backoff(tokens, model, order, materialize)
        return stage(_sum_by_document(subtotals, model.codec, "score"), "lm-scores")


def add_one_scores(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Compute ``base_score``, a unigram baseline for ``katz_scores`` with add-one (Laplace) smoothing.

    Also returns each document's ``n_tokens``, including the end token, and ``n_known``, its in-vocabulary count.
    """
    codec = model.codec
    level = model.levels[0]
    denominator = model.n_tokens + model.n_distinct + 1

    def score_tokens(
        tokens: np.ndarray, ngrams: LookupTable, _: LookupTable
    ) -> tuple[np.ndarray, list[Columns]]:
        (count,) = ngrams.get(tokens[0], count=0)
        return (
            _sum_by_id(
                tokens[1],
                np.ones(len(count)),
                count > 0,
                np.log10((count + 1) / denominator),
            ),
            [],
        )

    with workspace(docs.sparkSession, "word-scores") as materialize:
        scored = materialize(
            _score_on_shards(
                _score_or_route_tokens(docs, codec, level, score_tokens),
                model.tables[0],
                codec,
                level,
                score_tokens,
            )
        )
        totals = stage(
            _sum_by_document(scored, codec, "n_tokens", "n_known", "base_score"),
            "word-scores",
        )
    return totals.withColumns(
        {name: totals[name].cast("long") for name in ("n_tokens", "n_known")}
    )
