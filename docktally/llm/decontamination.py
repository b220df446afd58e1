"""Benchmark decontamination: find training documents with benchmark passages using a positional index."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktally.llm.corpus import clean_text, prepare_documents, deduplicate_by_key
from docktally.llm.phrase_index import (
    PhraseSearch,
    build_postings,
    hash_terms,
    tokenize_words,
)
from docktally.plans.joins import BitmapKeyFilter
from docktally.plans.staging import stage, workspace


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct word windows. Identical windows share a ``phrase_id`` across items."""
    items = benchmark.select("item_id", hash_terms(clean_text()).alias("terms")).filter(
        "size(terms) > 0"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    )
    exploded = items.withColumn("first", F.explode(starts))
    windows = exploded.select(
        "item_id", F.slice("terms", "first", window_words).alias("terms")
    ).distinct()
    return windows.withColumn(
        "phrase_id", F.unhex(F.md5(F.col("terms").cast("string")))
    )


class Matches(NamedTuple):
    """Occurrences of benchmark windows in documents, and the items those windows belong to.

    The tables are kept separate to avoid join fan-out: a prompt shared by every item may also appear in
    millions of documents. ``occurrences`` has ``doc_id``, ``phrase_id``, ``start``, ``length`` and
    ``distance``; ``items`` has ``phrase_id`` and ``item_id``.
    """

    occurrences: DataFrame
    items: DataFrame

    def by_item(self) -> DataFrame:
        """Return one row per occurrence and matching item, for inspecting a subset of documents or items."""
        joined = self.occurrences.join(self.items, "phrase_id")
        return joined.select("doc_id", "item_id", "start", "length", "distance")


class Overlap(NamedTuple):
    """Per-document overlap statistics, and a lookup table from each ``item_set`` to its ``item_ids``."""

    documents: DataFrame
    item_sets: DataFrame


def find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> Matches:
    """Find all occurrences in the documents of windows from the benchmark items (``item_id``, ``text``).

    ``start`` and ``length`` are measured in words. ``distance`` is 0 for an exact match; otherwise it is
    how far words are displaced, up to ``slop``. A window is ``window_words`` consecutive words, or the
    whole item if it is shorter. Matching ignores ASCII case and punctuation. Null and empty texts never
    match, and duplicate items are counted once.
    """
    windows = stage(_build_benchmark_windows(benchmark, window_words), "windows")
    with workspace(docs.sparkSession, "decontamination") as stage_temp:
        search = PhraseSearch(
            windows.select("phrase_id", "terms").distinct(), stage_temp
        )
        postings = stage_temp(search.relevant(build_postings(prepare_documents(docs))))
        return Matches(
            stage(search.matches(postings, slop), "matches"), windows.drop("terms")
        )


def summarize_matches(docs: DataFrame, matches: Matches) -> Overlap:
    """Summarize the output of ``find_matches`` per document, alongside ``doc_id`` and ``n_words``.

    ``n_hit`` counts the words covered by exact matches, ``contaminated`` flags any exact match, and
    ``n_near`` counts inexact matches. Documents that exactly match the same windows share an ``item_set``,
    so its items are looked up only once; it is null for uncontaminated documents. Items with a null id
    count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    is_exact = F.col("distance") == 0
    end = F.when(is_exact, F.col("start") + F.col("length"))
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding)), F.lit(0)
    )
    per_document = (
        matches.occurrences.withColumn("newly_hit", new_hits)
        .groupBy("doc_id")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.count_if(~is_exact).alias("n_near"),
            F.sort_array(F.collect_set(F.when(is_exact, F.col("phrase_id")))).alias(
                "phrases"
            ),
        )
    )
    item_set = F.when(F.col("n_hit") > 0, F.unhex(F.md5(F.to_json("phrases"))))
    match_stats = stage(per_document.withColumn("item_set", item_set), "overlap")

    distinct_sets = (
        match_stats.filter("n_hit > 0")
        .groupBy("item_set")
        .agg(F.first("phrases").alias("phrases"))
    )
    set_phrases = distinct_sets.select(
        "item_set", F.explode("phrases").alias("phrase_id")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    item_sets = (
        set_phrases.join(matches.items.hint("merge"), "phrase_id")
        .groupBy("item_set")
        .agg(item_ids)
    )

    word_counts = prepare_documents(docs).select(
        "doc_id", F.size(tokenize_words("text")).cast("long").alias("n_words")
    )
    summary = word_counts.join(match_stats.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        "item_set",
        F.col("item_set").isNotNull().alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )
    return Overlap(stage(summary, "overlap"), stage(item_sets, "item-sets"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the deduplicated documents that have no benchmark match, preserving all columns."""
    matched_ids = (
        find_matches(docs, benchmark, window_words, slop)
        .occurrences.select("doc_id")
        .distinct()
    )
    return BitmapKeyFilter(matched_ids, "doc_id").without(deduplicate_by_key(docs))
