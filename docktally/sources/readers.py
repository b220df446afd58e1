"""Batch and streaming readers that apply the declared schemas to input tables.

Each table is stored at ``<folder>/<table>.parquet``, as a single Parquet file or a directory of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from docktally.sources.schemas import Schema

# Row limit for settings tables, such as contract terms and box sizes.
MAX_SETTINGS_ROWS = 10_000


class InputError(ValueError):
    """Raised when an input table is missing or fails validation."""


class MissingTableError(InputError):
    """Raised when an input table is not found in the input folder."""


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the declared columns and cast them to their types. Missing optional columns become null."""
    actual_dtypes = df.dtypes
    if actual_dtypes == list(schema.columns.items()):
        return df
    actual_columns = {name for name, _ in actual_dtypes}
    missing_columns = [
        name
        for name in schema.columns
        if name not in {*actual_columns, *schema.optional}
    ]
    if missing_columns:
        raise InputError(
            f"input table {schema.table} lacks the columns: {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST({name if name in actual_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.columns.items()
        )
    )


def _load_table(
    reader: DataFrameReader, folder: str, schema: Schema, source_format: str = "parquet"
) -> DataFrame:
    path = f"{folder}/{schema.table}.parquet"
    try:
        return reader.load(path, source_format)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise MissingTableError(
            f"input table {schema.table} is missing: no Parquet at {path}"
        ) from error


def read_table(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read an input table with its declared schema.

    The stored columns are validated first, because the Parquet reader would fill a missing one with nulls.
    """
    return conform_to_schema(_load_table(spark.read, folder, schema), schema)


class InputFile(NamedTuple):
    """The path, size in bytes and modification time of one file of an input table."""

    path: str
    size: int
    modified: int

    @property
    def stamp(self) -> str:
        """A short hash of the file's metadata, used for change detection."""
        return hashlib.blake2b(repr(tuple(self)).encode(), digest_size=10).hexdigest()


def list_table_files(
    spark: SparkSession, folder: str, schema: Schema
) -> list[InputFile]:
    """List the current files of an input table without opening them."""
    files_df = _load_table(spark.read, folder, schema, "binaryFile")
    files = files_df.selectExpr(
        "path", "length", "unix_micros(modificationTime)"
    ).collect()
    if not files:
        raise MissingTableError(
            f"input table {schema.table} is missing: it has no files in {folder}"
        )
    return [InputFile(*file) for file in files]


def read_files(
    spark: SparkSession, folder: str, schema: Schema, files: Iterable[InputFile]
) -> DataFrame:
    """Read the given files of an input table that is stored as a directory."""
    # Spark treats every path as a glob pattern, so escape the special characters.
    paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files)
    return conform_to_schema(
        spark.read.option("basePath", f"{folder}/{schema.table}.parquet").parquet(
            *paths
        ),
        schema,
    )


def read_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    read_table(spark, folder, schema)
    reader = spark.readStream.schema(schema.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only when the path is a glob pattern.
    return reader.parquet(f"{folder}/{{{schema.table}}}.parquet")


def collect_settings_rows(df: DataFrame, schema: Schema) -> list[Row]:
    """Collect a settings table, enforcing ``MAX_SETTINGS_ROWS`` and rejecting nulls in required columns."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise InputError(
            f"input table {schema.table} has over {MAX_SETTINGS_ROWS} rows"
        )
    required_columns = (name for name in schema.columns if name not in schema.optional)
    columns_with_nulls = [
        name for name in required_columns if any(row[name] is None for row in rows)
    ]
    if columns_with_nulls:
        raise InputError(
            f"input table {schema.table} lacks the columns or values of: {', '.join(columns_with_nulls)}"
        )
    return rows


def read_settings(spark: SparkSession, folder: str, schema: Schema) -> list[Row]:
    """Read and collect a contract settings table, whose size is independent of shipment volume."""
    return collect_settings_rows(
        _load_table(spark.read.schema(schema.ddl), folder, schema), schema
    )
