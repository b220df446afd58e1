"""Staging of intermediate tables on shared storage.

A result that is read more than once is written as Parquet under ``spark.checkpoint.dir``. This truncates
its lineage, survives executor loss, and lets each later pass read only the columns it needs.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from docktally.session import get_shuffle_partitions, temporarily
from docktally.sources.files import Folder

MAX_INLINE_ROWS = 1000

# This much Parquet holds about a million shipments or invoice lines, and expands 20-fold in task memory.
TASK_INPUT_BYTES = 16 << 20
# An estimate at or above this threshold means that Spark does not know the size.
_UNKNOWN_BYTES = 1 << 50

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the temp directory."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage that is deleted when the application ends."""
    folder = Folder(
        spark, f"{get_checkpoint_dir(spark)}/docktally-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.path


def stage(
    rows: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Materialize ``rows`` on shared storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a multi-step job's intermediate tables, and delete them on exit.

    Shuffle files are cleaned up as soon as each step ends. Use ``stage`` for results that must outlive the block.
    """
    folder = Folder(
        spark, f"{get_checkpoint_dir(spark)}/docktally-{purpose}-{uuid.uuid4().hex}"
    )

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{folder.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with folder.during_block(), temporarily(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        yield materialize


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def partitions_for(stored: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if needed to fit each partition in task memory."""
    size_bytes = estimate_size_bytes(stored)
    min_partitions = (
        math.ceil(size_bytes / TASK_INPUT_BYTES) if size_bytes < _UNKNOWN_BYTES else 0
    )
    return max(get_shuffle_partitions(stored.sparkSession), min_partitions)


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary as a local relation, or stage it if it exceeds ``MAX_INLINE_ROWS``."""
    arrow_table = summary.limit(MAX_INLINE_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_INLINE_ROWS:
        return stage(summary, "summary")
    return summary.sparkSession.createDataFrame(arrow_table)
