import math
import zlib
from itertools import accumulate, product
from statistics import NormalDist

import numpy as np
import pyarrow.parquet as pq
import pytest

from docktally.llm import queries
from docktally.llm.hypergeometric import (
    HAT_OFFSET,
    HAT_SLOPE,
    communication_matrix,
    hypergeometric,
)
from docktally.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.plan_watch import (
    find_plan_violations,
    recorded_plans,
    create_tracked_session,
)

NUM_DRAWS = 40_000


def hypergeometric_pmf(population, successes, draws):
    combinations = (
        math.comb(successes, k) * math.comb(population - successes, draws - k)
        for k in range(draws + 1)
    )
    return np.array([n / math.comb(population, draws) for n in combinations])


def hypergeometric_variance(population, successes, draws):
    p = successes / population
    return draws * p * (1 - p) * (population - draws) / max(population - 1, 1)


def assert_goodness_of_fit(counts, expected, dof):
    """Run a two-sided chi-squared test, so counts that are too even to be random also fail."""
    statistic = ((counts - expected) ** 2 / expected).sum()
    assert abs(statistic - dof) < 5 * math.sqrt(2 * dof)


def assert_independent(table):
    expected = np.outer(table.sum(1), table.sum(0)) / table.sum()
    assert_goodness_of_fit(table, expected, (table.shape[0] - 1) * (table.shape[1] - 1))


def build_contingency_table(row_labels, col_labels):
    table = np.zeros((row_labels.max() + 1, col_labels.max() + 1))
    np.add.at(table, (row_labels, col_labels), 1)
    return table


def sample_hypergeometric(spark, *params):
    sample_expr = hypergeometric(*(f"{size}L" for size in params), key="id")
    return (
        spark.range(NUM_DRAWS)
        .selectExpr(f"{sample_expr} AS k")
        .toArrow()["k"]
        .to_numpy()
    )


def assert_balanced_and_contiguous(rows, num_shards):
    base_size, remainder = divmod(len(rows), num_shards)
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_hat_function_bounds_pmf_for_all_small_populations():
    for population in range(1, 31):
        for successes, draws in product(range(population + 1), repeat=2):
            pmf = hypergeometric_pmf(population, successes, draws)
            max_distance = (
                abs(np.arange(draws + 1) - draws * successes / population) + 0.5
            )
            width = (
                HAT_SLOPE
                * math.sqrt(hypergeometric_variance(population, successes, draws) + 0.5)
                + HAT_OFFSET
            )
            assert (max_distance * np.sqrt(pmf / pmf.max())).max() <= width / 2


@pytest.mark.parametrize(
    "urn", [(2, 1, 1), (10, 7, 6), (40, 20, 19), (1000, 3, 500), (3000, 1200, 900)]
)
def test_samples_follow_exact_distribution(spark, urn):
    expected = NUM_DRAWS * hypergeometric_pmf(*urn)
    counts = np.bincount(sample_hypergeometric(spark, *urn), minlength=len(expected))
    assert not counts[expected < 1e-6].any()
    assert_goodness_of_fit(
        counts[expected > 5], expected[expected > 5], (expected > 5).sum()
    )


def test_samples_from_trillion_rows_follow_normal_approximation(spark):
    population, successes, draws = params = 10**12, 3 * 10**11, 4 * 10**11
    edges = NormalDist(
        draws * successes / population, math.sqrt(hypergeometric_variance(*params))
    ).quantiles(50)
    assert_goodness_of_fit(
        np.bincount(np.searchsorted(edges, sample_hypergeometric(spark, *params))),
        np.full(50, NUM_DRAWS / 50),
        49,
    )


@pytest.mark.parametrize(
    ("urn", "outcome"), [((0, 0, 0), 0), ((9, 9, 4), 4), ((9, 0, 4), 0), ((9, 5, 9), 5)]
)
def test_degenerate_distribution_returns_single_outcome(spark, urn, outcome):
    assert set(sample_hypergeometric(spark, *urn)) == {outcome}


def test_communication_matrix_has_exact_marginals_and_passes_independence_test(spark):
    sizes = [2100 * (1 + n % 3) for n in range(37)]
    num_targets = 21
    sources_df = spark.createDataFrame(list(enumerate(sizes)), "source long, rows long")
    start_expr = f"target * {sum(sizes) // num_targets}"
    cells = (
        communication_matrix(sources_df, 40, start_expr, num_targets, seed=1)
        .orderBy("source", "target")
        .toPandas()
    )
    matrix = cells["rows"].to_numpy().reshape(len(sizes), num_targets)

    assert matrix.sum(1).tolist() == sizes and set(matrix.sum(0)) == {
        sum(sizes) // num_targets
    }
    assert cells["before"].tolist() == [
        n for row in matrix for n in accumulate(row[:-1], initial=0)
    ]
    assert_independent(matrix)


def test_assignment_is_independent_of_position_neighbours_and_other_seeds(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'one text for all' AS text"
    )
    first, second = (
        assign_shards(docs_df, 12, seed).orderBy("doc_id").toPandas() for seed in (0, 1)
    )
    ids, shards, slots = (
        first[name].to_numpy() for name in ("doc_id", "shard", "slot")
    )
    shuffled_ids = ids[np.lexsort([slots, shards])]

    assert_independent(build_contingency_table(ids // 1000, shards))
    assert_independent(build_contingency_table(ids // 1000, slots % 20))
    assert_independent(build_contingency_table(shards[:-1], shards[1:]))
    assert_independent(
        build_contingency_table(shuffled_ids[:-1] // 2000, shuffled_ids[1:] // 2000)
    )
    assert_independent(build_contingency_table(shards, second["shard"].to_numpy()))


@pytest.mark.parametrize(
    ("count", "shards"), [(1, 1), (5, 24), (48, 24), (3001, 1), (3001, 7)]
)
def test_shards_are_balanced_and_slots_contiguous(spark, count, shards):
    docs_df = spark.range(count).selectExpr("3 * id - 9 AS doc_id", "'' AS text")
    rows = assign_shards(docs_df, shards).collect()
    assert sorted(row.doc_id for row in rows) == list(range(-9, 3 * count - 9, 3))
    assert_balanced_and_contiguous(rows, shards)


def test_written_shards_match_assignment_regardless_of_input_layout(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 10
    assignments = assign_shards(make_corpus(spark, texts), 5, seed=3).collect()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    conflicting_cols = dict.fromkeys(
        ["shard", "slot", "row", "source", "target", "odd.name"], ["own"] * len(texts)
    )
    write_shards(
        make_corpus(session, texts, **conflicting_cols).coalesce(1),
        str(tmp_path / "shards"),
        5,
        seed=3,
    )

    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(
        (row.doc_id, row.text, row.shard, row.slot, row["odd.name"]) for row in written
    ) == sorted(
        (row.doc_id, texts[row.doc_id], row.shard, row.slot, "own")
        for row in assignments
    )
    for path in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_query_returns_metadata_for_every_document_without_python_udfs(spark, odd_dir):
    with recorded_plans() as plans:
        rows = queries.shard_assignments(
            create_tracked_session(spark, "shards"), odd_dir
        ).collect()
    assert not [
        plan
        for plan in plans["shards"]
        if find_plan_violations(plan) or "RDD" in plan or "Broadcast" in plan
    ]

    input_rows = pq.read_table(f"{odd_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in input_rows}
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert_balanced_and_contiguous(rows, 24)
