"""Positional inverted index and phrase search, implemented entirely in Spark SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktally.plans.joins import BitmapKeyFilter
from docktally.plans.staging import Materializer

# Any non-alphanumeric ASCII character separates words. The characters are listed individually because
# Java matches such a regex class with one table lookup, while a class of ranges is several times slower.
_SEPARATORS = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Broadcast the phrases if they total at most this many terms (about 100 bytes each); otherwise shuffle.
MAX_BROADCAST_TERMS = 600_000


def tokenize_words(text: Column | str) -> Column:
    """Split a text into an ordered array of words."""
    return F.array_remove(F.split(text, _SEPARATORS), "")


def hash_terms(text: Column | str) -> Column:
    """Return the 64-bit hashes of a text's words after ASCII lower-casing."""

    def hash_word(word: Column) -> Column:
        # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
        lowered = F.when(F.length(word) == F.octet_length(word), F.lower(word))
        return F.xxhash64(
            lowered.otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))
        )

    return F.transform(tokenize_words(text), hash_word)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return one row (``doc_id``, ``position``, ``term``) per term occurrence in each document."""
    return docs.select(
        "doc_id", F.posexplode(hash_terms("text")).alias("position", "term")
    )


class PhraseSearch:
    """Batch search for many phrases (``phrase_id``, ``terms``) in a positional index."""

    def __init__(self, phrases: DataFrame, keep: Materializer) -> None:
        self._keep = keep
        length = F.size("terms").alias("length")
        self._terms = keep(
            phrases.select(
                "phrase_id", length, F.posexplode("terms").alias("offset", "term")
            )
        )
        self._is_small = self._terms.count() <= MAX_BROADCAST_TERMS

    def relevant(self, postings: DataFrame) -> DataFrame:
        """Filter the postings to the phrases' terms, the only part of the index this search reads."""
        return self._lists(postings, self._terms)

    def _lists(self, postings: DataFrame, terms: DataFrame) -> DataFrame:
        return postings.join(
            self._send(terms.select("term").distinct()), "term", "semi"
        )

    def _send(self, term_df: DataFrame) -> DataFrame:
        """Broadcast a table no larger than the phrases, or materialize it so skewed joins can be split."""
        return F.broadcast(term_df) if self._is_small else self._keep(term_df)

    def matches(self, postings: DataFrame, slop: int = 0) -> DataFrame:
        """Find each phrase occurrence (``phrase_id``, ``doc_id``, ``start``, ``length``) in materialized postings.

        A phrase's rarest term anchors ``start``. Every other term must lie within ``slop`` positions
        of its expected position, and ``distance`` is the largest such deviation (0 for an exact match).
        The second rarest posting list is intersected first, so few candidates remain for the long
        lists, which are read only for the candidates' documents.
        """
        frequencies = self.relevant(postings).groupBy("term").count()
        by_rarity = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        term_counts = self._terms.join(self._send(frequencies), "term", "left")
        ranked = self._keep(
            term_counts.withColumn("rank", F.row_number().over(by_rarity))
        )

        anchors = postings.join(
            self._send(ranked.filter("rank = 1")), "term"
        ).selectExpr(
            "phrase_id",
            "doc_id",
            "position - offset AS start",
            "length",
            "0 AS distance",
        )
        # One- and two-term phrases recheck their last term, which avoids a separate code path.
        second_terms = ranked.filter("rank = least(2, length)")
        remaining_terms = ranked.filter("rank >= least(3, length)")
        candidates = self._intersect(
            self._keep(anchors), postings, second_terms, F.lit(1), slop
        )
        return self._intersect(
            self._keep(candidates),
            postings,
            remaining_terms,
            F.expr("greatest(1, length - 2)"),
            slop,
        )

    def _intersect(
        self,
        candidates: DataFrame,
        postings: DataFrame,
        terms: DataFrame,
        n_required: Column,
        slop: int,
    ) -> DataFrame:
        """Keep candidates whose ``n_required`` ``terms`` all occur within ``slop`` of their expected positions."""
        expected = candidates.join(
            self._send(terms.select("phrase_id", "offset", "term")), "phrase_id"
        )
        expected = expected.withColumn(
            "shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
        )
        expected = expected.withColumn("position", F.expr("start + offset + shift"))
        candidate_postings = self._lists(
            BitmapKeyFilter(candidates, "doc_id").likely(postings), terms
        )
        matched = expected.join(candidate_postings, ["doc_id", "position", "term"])
        occurrence_keys = ("phrase_id", "doc_id", "start", "length")
        # Repartition once so both aggregations share a single shuffle.
        by_term = matched.repartition(*occurrence_keys).groupBy(
            *occurrence_keys, "offset"
        )
        term_distances = by_term.agg(
            F.min(F.greatest("distance", F.abs("shift"))).alias("distance")
        )
        match_stats = term_distances.groupBy(*occurrence_keys).agg(
            F.max("distance").alias("distance"), F.count("*").alias("found")
        )
        return match_stats.filter(F.col("found") == n_required).drop("found")
