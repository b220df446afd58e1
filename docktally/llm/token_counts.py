"""Exact token counts, for budgeting a training run and finding documents that exceed the context length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.llm.bpe import ENCODE_SLICE_BYTES, Encoder
from docktally.llm.corpus import prepare_documents, apply_text_udf


def count_tokens(docs: DataFrame, encoder: Encoder, limit: int = 1024) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` flag.

    Pre-tokens that the encoder has verified to be a single token are counted directly, and only the
    rest go through BPE merging. A null or empty text has 0 bytes and 0 tokens. A special token's string
    counts as one token. The text column is not shuffled.
    """
    udf_result = apply_text_udf(
        docs.sparkSession,
        lambda texts: {"n": encoder.count(texts)},
        "n long",
        ENCODE_SLICE_BYTES,
    )
    counts = prepare_documents(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        udf_result["n"].alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
