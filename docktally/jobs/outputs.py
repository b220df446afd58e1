"""Access to the tables and reports in a job's output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from docktally.plans.staging import create_scratch_dir
from docktally.sources.tables import CSV, Table


class Outputs:
    """Named tables and CSV reports under one folder.

    Defaults to a new scratch directory on shared storage that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_dir(spark, "outputs")

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        """Return the named Parquet table."""
        return Table(
            self.spark, f"{self.folder}/{name}", key=key, partition_by=partition_by
        )

    def report(self, name: str) -> Table:
        """Return the named CSV report. Reading its files in filename order preserves the row order."""
        return Table(self.spark, f"{self.folder}/reports/{name}", file_format=CSV)
