import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docktally.llm import chosen_path, queries, set_links
from docktally.llm.chosen_path import SimilarityConfig, find_candidate_groups
from docktally.llm.components import connected_components
from docktally.llm.corpus import prepare_documents, aggregate_per_key
from docktally.llm.near_duplicates import find_near_duplicates
from docktally.llm.shingles import compute_shingle_sets, shingle_sets, compute_sketches
from docktally.plans.staging import workspace
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    ascii_lower,
    generate_prose,
    statement,
    split_words,
)


def plain_set(text: str | None) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def find_min_reachable_ids(doc_ids, edges) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in doc_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {doc_id: min(component) for doc_id, component in components.items()}


def reference_components(sets: dict[int, frozenset]) -> dict[int, int]:
    pairs = combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    )
    return find_min_reachable_ids(sets, edges)


def make_numbered_words(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + count))


def test_components_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(chosen_path, "TASK_MEMBERS", 48)
    original = generate_prose(1, 150)
    passage = generate_prose(2, 200)
    footer = generate_prose(3, 45)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[original.upper()] * 40]
    texts += [replace_random_words(original, seed, seed % 7) for seed in range(70)]
    texts += [
        replace_random_words(
            replace_random_words(original, 500 + n // 2, 5), 600 + n, 1
        )
        for n in range(20)
    ]
    texts += [f"{passage} {generate_prose(100 + n, 15 + n)}" for n in range(60)]
    texts += [
        f"{replace_random_words(generate_prose(200 + n // 2, 60), n, 1)} {footer}"
        for n in range(120)
    ]
    texts += [make_numbered_words("chain", 8 * n, 80) for n in range(40)]
    texts += [
        make_numbered_words("tie", 0, 79),
        make_numbered_words("tie", 0, 104),
        make_numbered_words("short", 0, 78),
        make_numbered_words("short", 0, 104),
    ]
    texts = dict(zip(random.Random(0).sample(range(-500, 2**40), len(texts)), texts))

    sets = {doc_id: plain_set(text) for doc_id, text in texts.items()}
    component_ids = reference_components(sets)
    actual_df = find_near_duplicates(
        make_corpus(spark, texts), SimilarityConfig(leaf_size=16)
    )
    assert sorted(actual_df.collect()) == sorted(
        (d, len(sets[d]), component_ids[d], component_ids[d] == d) for d in texts
    )


def cluster_single_candidate_group(
    spark, texts, monkeypatch
) -> tuple[dict[int, int], int]:
    """Cluster the texts as one candidate group and return the components and the number of sets shuffled."""
    row_counts = []
    original_against_hubs = set_links._against_hubs
    original_tiles = set_links._tiles

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    with monkeypatch.context() as patch, workspace(spark, "links") as materialize:
        patch.setattr(set_links, "BLOCK_MEMBERS", 8)
        patch.setattr(
            set_links,
            "_against_hubs",
            lambda groups_df, *args: original_against_hubs(
                record_row_count(groups_df), *args
            ),
        )
        patch.setattr(
            set_links,
            "_tiles",
            lambda members_df: record_row_count(original_tiles(members_df)),
        )
        sets_df = materialize(compute_shingle_sets(make_corpus(spark, texts), 5))
        edges = set_links.verify_candidate_links(
            sets_df.selectExpr("0L AS hub", "doc_id"), sets_df, 75, materialize
        ).collect()
    return find_min_reachable_ids(range(len(texts)), edges), sum(row_counts)


def test_recrawled_site_shuffles_at_most_two_sets_per_document(spark, monkeypatch):
    template = generate_prose(1, 150)
    texts = [
        f"{template} {replace_random_words(generate_prose(10 + n // 2, 45), n, 1)}"
        for n in range(2000)
    ]
    components, num_shuffled = cluster_single_candidate_group(spark, texts, monkeypatch)
    assert components == {
        n: n - n % 2 for n in range(len(texts))
    } and num_shuffled <= 2 * len(texts)


def test_splitting_candidate_group_preserves_components_across_page_sizes(
    spark, monkeypatch
):
    rng = random.Random(3)
    templates = [generate_prose(1, 150), generate_prose(2, 90)]
    sidebars = [generate_prose(n, 30) for n in (3, 4, 5)]
    pages = [
        f"{rng.choice(templates)} {rng.choice(['', *sidebars])} {generate_prose(10 + n, rng.randint(5, 70))}"
        for n in range(250)
    ]
    texts = [
        replace_random_words(page, n, rng.randint(0, 3))
        for n, page in enumerate(pages * 2)
    ]
    components, _ = cluster_single_candidate_group(spark, texts, monkeypatch)
    assert components == reference_components(dict(enumerate(map(plain_set, texts))))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        run_sql(data_dir, statement("near_duplicates")),
    )


def test_tree_count_achieves_target_recall_at_similarity_threshold(spark):
    texts = [
        make_numbered_words(f"p{pair}w", 0, num_words)
        for pair in range(1500)
        for num_words in (34, 44)
    ]
    docs_df = prepare_documents(make_corpus(spark, texts))
    assert [
        SimilarityConfig(recall=recall).trees for recall in (0.7, 0.99, 0.99999)
    ] == [1, 3, 6]
    with workspace(spark, "recall") as materialize:
        for config in (SimilarityConfig(recall=0.7), SimilarityConfig()):
            groups = find_candidate_groups(
                materialize(compute_sketches(docs_df, 5, 2 * config.trees)),
                config,
                materialize,
            ).collect()
            assert all(hub // 2 == doc_id // 2 for hub, doc_id in groups)
            assert (
                config.recall
                <= len(groups) / len(texts)
                <= (1 if config.trees > 1 else 0.97)
            )


def test_connected_components_labels_chains_and_stars_with_min_id(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        *((9000, 5000 + n) for n in range(300)),
    ]
    edges += [(7, 7), (3, 2), (20_000, 20_000)]
    with workspace(spark, "graph") as materialize:
        actual = connected_components(
            spark.createDataFrame(edges, "doc_id long, other_id long"), materialize
        ).collect()
    expected = find_min_reachable_ids({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_joining_per_key_aggregate_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    skewed_df = session.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS node", "xxhash64(id) AS member"
    )
    joined_df = skewed_df.join(
        aggregate_per_key(skewed_df, "node", F.count("*").alias("size")), "node"
    )
    assert max(joined_df.toArrow()["size"].to_pylist()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_shingle_set_intersection_sizes_are_exact():
    long_text = generate_prose(4, 30_000)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        long_text,
        replace_random_words(long_text, 1, 900),
        replace_random_words(long_text, 2, 20),
    ]
    shingles, offsets = shingle_sets(pa.array(texts), 5)
    actual = set_links.intersection_sizes(
        pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
    )
    sets = [plain_set(text) for text in texts]
    assert actual.tolist() == [[len(a & b) for b in sets] for a in sets]


def test_rejects_threshold_too_low_for_binary_branching():
    with pytest.raises(ValueError, match="over 50"):
        SimilarityConfig(threshold_percent=50)
