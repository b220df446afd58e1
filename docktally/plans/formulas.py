"""Helpers that limit the planning and execution cost of deeply nested pricing expressions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from docktally.session import set_if_unset


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Make Spark fall back from whole-stage codegen when a generated method would be too large.

    HotSpot does not JIT-compile methods above 8000 bytes, which makes rate shopping several times slower.
    """
    set_if_unset(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def add_pushdown_barrier(df: DataFrame, given: Collection[str]) -> DataFrame:
    """Block predicate pushdown into ``df``, except for filters on the ``given`` columns.

    Spark pushes a filter down by recursively inlining the expression of each column it references.
    For prices derived from other prices, the expression tree grows until planning stalls. A filter
    cannot be pushed through a generator whose output it uses, so all other columns are made to depend
    on one that yields a single constant. This adds no shuffle, and unused columns are still pruned.
    """
    barrier_template = "IF(_fence, `{0}`, NULL) AS `{0}`"
    columns = (
        f"`{name}`" if name in given else barrier_template.format(name)
        for name in df.columns
    )
    return df.selectExpr("*", "explode(array(true)) AS _fence").selectExpr(*columns)
