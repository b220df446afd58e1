"""Test ranking, hot-key handling, staging and the physical plans that matter most at scale."""

import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from docktally import Books
from docktally.functions.expressions import constant, with_columns
from docktally.operators import rating
from docktally.plans import joins, ranking, staging
from docktally.plans.joins import HotKeys, skew_join
from tests import awkward
from tests.comparison import assert_same_rows, get_physical_plan
from tests.plan_watch import ExecutionMetrics


@pytest.fixture(scope="module")
def amounts(spark):
    """Return a skewed DataFrame (half the rows share one amount and owner) and its rows as a sorted list."""
    rng = random.Random(3)
    rows = [
        (
            {"amount": 7, "name": f"n{i}", "owner": "big"}
            if i % 2
            else {"amount": rng.randrange(20), "name": f"it's \\{i}", "owner": None}
        )
        for i in range(3000)
    ]
    df = with_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        sort_key="struct(amount, name)",
    )
    return staging.stage(df, "test"), sorted(
        rows, key=lambda row: (row["amount"], row["name"])
    )


def test_running_sums_match_sequential_cumulative_sum(amounts):
    df, sorted_rows = amounts
    summed_df = ranking.with_running_sums(
        ranking.bucket_by_range(df), position="1", so_far="amount"
    )
    results = (
        ranking.with_running_sums(summed_df, ["owner"], own="1")
        .orderBy("position")
        .collect()
    )

    assert [(row.position, row.name) for row in results] == list(
        enumerate((r["name"] for r in sorted_rows), 1)
    )
    assert [row.so_far for row in results] == list(
        accumulate(row["amount"] for row in sorted_rows)
    )
    assert [row.own for row in results if row.owner is None] == list(range(1, 1501))
    assert max(Counter(row.slice for row in results).values()) < len(results) / 6


@pytest.mark.parametrize("sample_size", [100, ranking.SAMPLED_KEYS_PER_SEARCH])
def test_keys_at_positions_match_full_sort(spark, amounts, monkeypatch, sample_size):
    monkeypatch.setattr(ranking, "SAMPLED_KEYS_PER_SEARCH", sample_size)
    df, sorted_rows = amounts
    keys = ranking.find_keys_at_positions(df, [0, 1, 1400, 3000, 3001], max_rows=4000)

    assert sorted(keys) == [1, 1400, 3000]
    names = spark.sql(
        "SELECT " + ", ".join(f"{key}.name" for key in keys.values())
    ).first()
    assert list(names) == [sorted_rows[position - 1]["name"] for position in keys]


def test_key_search_recovers_from_empty_sample_and_missed_bracket(
    spark, amounts, monkeypatch
):
    df, sorted_rows = amounts
    original_probe, bracket_sizes = ranking._probe, []

    def faulty_probe(bracket, position, seed):
        bracket_sizes.append(bracket.size)
        too_high_bracket = bracket._replace(
            low="named_struct('amount', 19, 'name', '')"
        )
        return original_probe(
            too_high_bracket if seed == 1 else bracket, position, seed
        )

    monkeypatch.setattr(ranking, "_probe", faulty_probe)
    (key,) = ranking.find_keys_at_positions(df, [5], max_rows=10**15).values()

    assert spark.sql(f"SELECT {key}.name").first()[0] == sorted_rows[4]["name"]
    assert bracket_sizes == [10**15, 3000, 10**15, 3000]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "elt(int(id % 3) + 1, 'hot', NULL, string(id)) AS key"
    )
    lookup_df = spark.range(500).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS value"
    )

    assert set(HotKeys.find(skewed_df, "key").values) == {"hot", None}
    assert_same_rows(
        skew_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_skew_join_distributes_hot_key_in_single_pass_without_broadcast(spark, hot):
    key_expr = f"IF(id % 3 = 0, {constant(hot)}, string(id)) AS key"
    skewed_df = staging.stage(
        spark.range(30_000, numPartitions=1).selectExpr("id AS line", key_expr), "test"
    )
    lookup_df = staging.stage(
        spark.range(6).selectExpr("id AS value", key_expr), "test"
    )
    joined_df = skew_join(skewed_df, lookup_df, "key", "left").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_counts = Counter(
        row.task for row in joined_df.collect() if row.key == hot
    )

    assert max(partition_counts.values()) < 0.45 * partition_counts.total()
    assert (
        ExecutionMetrics(joined_df).rows_read("line"),
        ExecutionMetrics(joined_df).rows_shuffled("line"),
    ) == (30_000, 30_000)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df.drop("task"), skewed_df.join(lookup_df, "key", "left"))


def test_key_with_few_rows_relative_to_partition_size_is_not_hot(spark):
    df = spark.range(1_000_000).selectExpr(
        "IF(id < 20000, -1, IF(id < 200000, -2, id)) AS key"
    )
    assert HotKeys.find(df, "key").values == (-2,)


@pytest.mark.parametrize(
    ("words", "most_let_through"), [(1, 5000), (joins.BITMAP_WORDS, 505)]
)
def test_key_filter_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = spark.range(5000).selectExpr("'x' AS bits", "int(id) AS id")
    key_filter = joins.BitmapKeyFilter(spark.range(0, 5000, 10), "id")
    assert 500 <= key_filter.likely(df).count() <= most_let_through
    assert_same_rows(key_filter.only(df).select(*df.columns), df.filter("id % 10 = 0"))
    assert_same_rows(key_filter.without(df), df.filter("id % 10 > 0"))


def test_hot_tracking_id_is_distributed_across_partitions(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = Books(session, awkward_dir).reconciled.selectExpr(
        "tracking_id", "spark_partition_id()"
    )
    partition_counts = Counter(
        partition_id
        for tracking_id, partition_id in lines.collect()
        if tracking_id == awkward.HOT_TRACKING_ID
    )
    assert max(partition_counts.values()) < 0.3 * partition_counts.total()


def test_month_filter_prunes_partitions_through_pricing_barrier(spark, year_dir):
    books = Books(spark, year_dir)
    staged_df = staging.stage(books.shipments, "test", partition_by=("month",))
    priced_df = rating.add_pricing_barrier(
        with_columns(staged_df, doubled="2 * expected_total")
    )
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        priced_df.filter("month = 3 AND doubled > 9")
    )


def test_only_large_summaries_are_staged_in_session_checkpoint_dir(spark):
    large_df = staging.materialize_summary(spark.range(staging.MAX_INLINE_ROWS + 1))
    assert large_df.count() == staging.MAX_INLINE_ROWS + 1
    assert {
        spark.conf.get("spark.checkpoint.dir") in path for path in large_df.inputFiles()
    } == {True}
    assert staging.materialize_summary(spark.range(3)).inputFiles() == []


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_constants_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "é\n\t%_",
        "",
        0.1,
        -1e-7,
        3,
        True,
        [1.5, None],
    ]
    literals = [constant(value) for value in values]
    assert list(spark.range(1).selectExpr(*literals).first()) == values
