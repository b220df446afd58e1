"""Logistic regression on categorical features, shared by the prediction jobs.

Features are encoded as tokens such as ``zone=5``. Rows with identical tokens are aggregated into
weighted examples before fitting, so the cost per iteration depends on the number of distinct token
combinations rather than the row count. The solver is sparse, so every training token gets a
coefficient, however rare. Tokens unseen in training are ignored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from docktally.functions.expressions import (
    array_expr,
    constant,
    with_columns,
    aggregate_by,
)
from docktally.plans.concurrency import run_concurrently
from docktally.plans.staging import stage


def feature_tokens_expr(**features: str) -> str:
    """Build a SQL array with one ``name=value`` token per feature; a null value yields only the name."""
    return array_expr(
        f"concat_ws('=', '{name}', string({sql}))" for name, sql in features.items()
    )


def predict(
    train_df: DataFrame, label_expr: str, inference_df: DataFrame, shrinkage: float
) -> DataFrame:
    """Fit on ``train_df`` and add the positive-class ``probability`` to ``inference_df``.

    Both DataFrames need a ``tokens`` column. Training rows with a null label are dropped, and the
    probability is null if none remain. ``shrinkage`` is the L2 regularization strength; it is divided
    by the number of training examples, so its effect decreases with more data.
    """
    labeled_df = with_columns(
        train_df.filter(f"({label_expr}) IS NOT NULL"), label=f"double({label_expr})"
    )
    weighted_df = stage(
        aggregate_by(labeled_df, ["tokens", "label"], weight="count(*)"), "training"
    )
    stats_df = aggregate_by(
        weighted_df, examples="sum(weight)", rate="sum(label * weight) / sum(weight)"
    )
    vocab_df = weighted_df.selectExpr("explode(tokens)").distinct()
    (num_examples, positive_rate), vocab_size = run_concurrently(
        weighted_df.sparkSession, stats_df.first, vocab_df.count
    )
    if positive_rate in (None, 0, 1):
        return with_columns(
            inference_df, probability=f"double({constant(positive_rate)})"
        )

    encoder = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=vocab_size
    ).fit(weighted_df)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=shrinkage / num_examples,
        standardization=False,
        tol=1e-5,
    )
    scored_df = regression.fit(encoder.transform(weighted_df)).transform(
        encoder.transform(inference_df)
    )
    return scored_df.select(
        *inference_df.columns,
        vector_to_array(scored_df.probability)[1].alias("probability"),
    )
