"""Corpus loading and helpers for running Arrow batch functions over document text on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docktally.llm.arrays import run_offsets
from docktally.llm.text import SLICE_BYTES, iter_slices
from docktally.plans.joins import BitmapKeyFilter
from docktally.plans.staging import stage
from docktally.session import set_if_unset

Columns = Mapping[str, Any]

# Spark's default batch limit (10,000 rows or 64 MB) is tuned for rows much narrower than documents.
ARROW_BATCH_BYTES = 8 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per non-null key, keeping the row with the greatest ``order_by`` value.

    Full rows are shuffled only for duplicated keys; otherwise only the key column is shuffled.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    duplicate_keys = non_null_df.groupBy(key).count().where("count > 1")
    if duplicate_keys.isEmpty():
        return non_null_df
    duplicate_filter = BitmapKeyFilter(stage(duplicate_keys, "repeated-ids"), key)
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(order_by, F.to_json(row_struct))).alias(
        "chosen"
    )
    deduplicated_df = (
        duplicate_filter.only(non_null_df).groupBy(key).agg(max_row).select("chosen.*")
    )
    return duplicate_filter.without(non_null_df).unionByName(deduplicated_df)


def clean_text(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def prepare_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate documents and return ``doc_id`` as a long, the cleaned ``text`` and ``extra_cols``."""
    df = deduplicate_by_key(docs.select("doc_id", "text", *extra_cols))
    return df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        clean_text().alias("text"),
        *extra_cols,
    )


def hash_fraction(key: Column | str) -> Column:
    """Hash a key to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)


def aggregate_per_key(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by key so that the result can be joined back to ``df`` even if the key is skewed.

    Grouping by a struct-wrapped key hides the partitioning from Spark. The join then shuffles both sides,
    which is the only case in which adaptive query execution splits a skewed key across tasks.
    """
    return (
        df.groupBy(F.struct(key).alias(key))
        .agg(*agg_exprs)
        .withColumn(key, F.col(key)[key])
    )


def _parse_schemas(spark: SparkSession, ddl: str) -> tuple[StructType, pa.Schema]:
    set_if_unset(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
    )
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct column from ``text``. ``func`` must return one value per text for each field."""
    schema, arrow_schema = _parse_schemas(spark, ddl)

    def analyse_texts(texts: pa.Array) -> pa.Array:
        results = (func(texts[chunk]) for chunk in iter_slices(texts, slice_bytes))
        return pa.concat_arrays(
            [pa.record_batch(cols, arrow_schema).to_struct_array() for cols in results]
        )

    return F.arrow_udf(analyse_texts, schema)(clean_text())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    schema, arrow_schema = _parse_schemas(df.sparkSession, ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows from ``prepare_documents`` to any number of output rows."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], slice_bytes):
                yield from func(batch[chunk])

    return map_batches(df, process_slices, ddl)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    ddl: str,
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups. The caller must keep groups small.

    Unlike ``applyInArrow``, this amortizes the per-batch overhead over thousands of small groups.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(batch[key].to_numpy())[:-1]
            if len(offsets) > 1:
                yield func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield func(batch, np.array([0, len(batch)]))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by), process_groups, ddl
    )
