from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from docktally.llm.grouping_ga import BinPacker
from docktally.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack,
)
from docktally.plans.staging import stage
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_prose

# These sizes fill exactly 9 bins of capacity 100, but best-fit decreasing needs 11.
BEST_FIT_WORST_CASE = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def compute_optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by filling bins sequentially for every ordering of the items."""

    @cache
    def solve(items: tuple[int, ...]) -> tuple[int, int]:
        candidates = []
        for i, size in enumerate(items):
            bins, load = solve(items[:i] + items[i + 1 :])
            candidates.append(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


@pytest.fixture(scope="module")
def hard_cases() -> list[tuple[list[int], int]]:
    """Return (sizes, optimal bin count) for 12-item cases where best fit is suboptimal at capacity 100."""
    rng, cases = np.random.default_rng(0), []
    while len(cases) < 20:
        packer = BinPacker(np.sort(rng.integers(18, 50, 12))[::-1].copy(), 100)
        greedy_bins = packer.cost(packer.founder(rng, blur=0))[0]
        sizes = packer.sizes.tolist()
        if greedy_bins > packer.least_bins() and greedy_bins > (
            optimum := compute_optimal_bin_count(sizes, 100)
        ):
            cases.append((sizes, optimum))
    return cases


def test_single_island_usually_finds_optimum_missed_by_best_fit(hard_cases):
    rng = np.random.default_rng(0)
    config = EvolutionConfig()
    excess_bins = []
    for sizes, optimum in hard_cases:
        packer = BinPacker(np.array(sizes), 100)
        population = [packer.founder(rng, blur=0) for _ in range(config.population)]
        assert packer.least_bins() <= optimum
        excess_bins.append(
            packer.cost(
                packer.evolve(population, config.epochs * config.births, rng)[0]
            )[0]
            - optimum
        )
    assert set(excess_bins) <= {0, 1} and excess_bins.count(0) >= 0.9 * len(excess_bins)


@pytest.mark.parametrize("case", range(3))
def test_longer_evolution_matches_exhaustive_search(spark, hard_cases, case):
    sizes, optimum = hard_cases[case]
    chunks_df = spark.createDataFrame(
        enumerate(sizes), "doc_id long, length long"
    ).selectExpr("*", "0 AS piece")
    packed_df = pack(chunks_df, capacity=100, plan=EvolutionConfig(births=1500))
    assert len({row.sequence_id for row in packed_df.collect()}) == optimum


def test_documents_round_trip_through_packed_sequences(spark, encoder, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * n for n in (1022, 1023, 1024, 2047)),
        *(generate_prose(n, 7 * n) for n in range(90)),
    ]
    chunks_df = chunk_documents(make_corpus(spark, texts), encoder)
    packed_df = stage(
        pack(chunks_df, plan=EvolutionConfig(shard_pieces=40, births=20)), "packed"
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id])
        assert row.length == 1024 or row.piece == 0
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert list(restored.values()) == [
        [*library.encode(text or "").ids, 2] for text in texts
    ]
    assert max(map(len, sequences.values())) == 1024
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_island_model_beats_best_fit_regardless_of_partitioning(spark):
    rows = [(n, 0, size, "kept", -1) for n, size in enumerate(BEST_FIT_WORST_CASE)]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, shard string, offset long"
    )
    first, second = (
        sorted(pack(chunks_df.repartition(n), capacity=100).collect()) for n in (1, 5)
    )

    packer = BinPacker(np.array(BEST_FIT_WORST_CASE), 100)
    assert packer.cost(packer.founder(np.random.default_rng(), blur=0))[0] == 11
    assert packer.least_bins() == 9 == len({row.sequence_id for row in first})
    assert first == second
    assert {row.shard for row in first} == {"kept"}


def test_crossover_always_produces_valid_packing():
    rng = np.random.default_rng(1)
    packer = BinPacker(np.sort(rng.integers(20, 101, 200))[::-1].copy(), 150)
    packings = [packer.founder(rng, noise) for noise in (0, 0.1, 1)]
    for i in range(300):
        child = packings[i % 3] = packer.cross(
            packings[i % 3], packings[(i + 1) % 3], rng
        )
        loads = packer.loads(child)
        assert len(child) == 200 and loads.min() > 0 and loads.max() <= 150
        assert len(loads) >= packer.least_bins()


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), capacity=8)
