"""Predefined corpus queries. Each takes a Spark session and a directory containing ``documents``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktally.llm import (
    decontamination,
    language_id,
    lm_scoring,
    packing,
    quality,
    resampling,
)
from docktally.llm.bpe import Encoder
from docktally.llm.corpus import read
from docktally.llm.near_duplicates import find_near_duplicates
from docktally.llm.ngram_tables import fit_katz
from docktally.llm.sharding import assign_shards
from docktally.llm.token_counts import count_tokens

# Storage size of a document's id, counted in addition to its text.
ID_BYTES = 8


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at Jaccard similarity 0.75 over five-word shingles."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1,024-token context window."""
    return count_tokens(read(spark, data_dir, "documents"), Encoder(tokenizer_path))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using a line model trained on ``labels``."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_line_model(docs, read(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).drop("line_is_content")


def packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Assign each document piece a sequence and offset, replacing its token ids with their checksum."""
    pieces = packing.chunk_documents(docs, Encoder(tokenizer_path))
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def training_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Assemble the token ids of each sequence in the documents' ``packing_plan``."""
    assignments = plan.select("doc_id", "piece", "sequence_id", "offset")
    pieces = packing.chunk_documents(docs, Encoder(tokenizer_path))
    return packing.assemble_sequences(pieces.join(assignments, ["doc_id", "piece"]))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per piece."""
    return packing_plan(read(spark, data_dir, "documents"), tokenizer_path)


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's log probability under a Katz n-gram model.

    One seventh of the documents are ``held_out`` from training.
    """
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = fit_katz(docs.filter(~held_out), order)
    scores = lm_scoring.add_one_scores(docs, model).join(
        lm_scoring.katz_scores(docs, model), "doc_id"
    )
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with ten-word windows of ``benchmark``, with a digest of matched items.

    ``n_near`` counts the additional matches in which words are off by one position.
    """
    docs = read(spark, data_dir, "documents")
    matches = decontamination.find_matches(
        docs, read(spark, data_dir, "benchmark"), slop=1
    )
    summary, item_sets = decontamination.summarize_matches(docs, matches)

    def build_digest_columns(item_ids: Column) -> dict[str, Column]:
        joined_ids = F.array_join(F.sort_array(item_ids.cast("array<string>")), ",")
        return {
            "n_items": F.size(item_ids).cast("long"),
            "items_sha256": F.sha2(joined_ids, 256),
        }

    digests = (
        item_sets.withColumns(build_digest_columns(F.col("item_ids")))
        .drop("item_ids")
        .hint("merge")
    )
    uncontaminated = summary.filter("NOT contaminated").withColumns(
        build_digest_columns(F.array())
    )
    result = (
        summary.filter("contaminated")
        .join(digests, "item_set")
        .unionByName(uncontaminated)
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
        "n_near",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to ``benchmark``, and rank the 5% that are sampled."""
    docs = read(spark, data_dir, "documents")
    model = resampling.fit_importance(docs, read(spark, data_dir, "benchmark"))
    resampled = resampling.resample(docs, model)
    return resampled.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle.

    ``law`` names the balancing rule: shards are balanced by row count. Adding a shard requires a full
    reshuffle, so ``grown_shard`` is always null.
    """
    return assign_shards(read(spark, data_dir, "documents"), shards).select(
        "doc_id",
        (F.col("n_bytes") + ID_BYTES).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
