"""Connected components for small in-memory graphs and large distributed graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktally.llm.corpus import aggregate_per_key
from docktally.plans.staging import Materializer


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(new_labels[new_labels], labels)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges (``doc_id``, ``other_id``), map each non-root ID to its component's smallest ID, ``component_id``.

    Every edge points from a child to a smaller parent. Each iteration links a child's other parents to its
    smallest parent, then applies pointer jumping to the grandparents, which halves long chains. The loop
    converges when every component is a star. Adaptive query execution handles join skew on large star centres.
    """
    id_columns = ("doc_id", "other_id")
    edges_df = materialize(
        pairs_df.select(
            F.greatest(*id_columns).alias("child"), F.least(*id_columns).alias("parent")
        )
    )
    while True:
        edges_df = edges_df.select("child", "parent").filter("child > parent")
        min_parents_df = aggregate_per_key(
            edges_df, "child", F.min("parent").alias("least")
        )
        grandparents_df = min_parents_df.select(
            F.col("child").alias("parent"), F.col("least").alias("grandparent")
        )
        joined_df = edges_df.join(min_parents_df, "child").join(
            grandparents_df, "parent", "left"
        )
        source = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
            F.col("least")
        )
        target = F.coalesce("grandparent", "parent")
        edges_df = materialize(
            joined_df.select(
                F.greatest(source, target).alias("child"),
                F.least(source, target).alias("parent"),
                F.expr("parent != least OR grandparent IS NOT NULL").alias("moved"),
            )
        )
        if edges_df.filter("moved").isEmpty():
            return min_parents_df.toDF("doc_id", "component_id")
