"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory, which also contains
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Nulls, duplicate rows, extra columns and empty tables are handled as described in ``docktally.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docktally.llm import decontamination, near_duplicates, quality, secret_scan
from docktally.llm.corpus import read
from docktally.llm.queries import packing_plan, training_sequences
from docktally.plans.staging import stage
from docktally.sources.publishing import Output, Publisher


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or mostly boilerplate."""
    return quality.drop_low_quality(
        docs, quality.fit_line_model(docs, read(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group. Documents with no words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No documents are dropped."""
    return secret_scan.redact_secrets(
        docs, secret_scan.calibrate(docs), length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 1,024-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    If ``output_dir`` is set, publish the training data there: the cleaned text as
    ``cleaned_documents.parquet`` and the token ids of the packed sequences as ``sequences.parquet``.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        cleaned_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    if output_dir:
        Publisher(spark, output_dir).publish(
            Output("cleaned_documents.parquet", cleaned_docs),
            Output("sequences.parquet", training_sequences(cleaned_docs, docs)),
        )
    return docs
