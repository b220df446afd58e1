"""Publish results to fixed paths for external tools that do not use this library.

All outputs of a version are fully written to a staging directory first, and only then renamed into place.
Replaced outputs are archived under ``_editions/<number>/replaced``. Concurrent publishers to the same
folder are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from docktally.plans.concurrency import run_concurrently
from docktally.sources.files import Folder
from docktally.sources.tables import CSV, PARQUET, FileFormat

_VERSIONS_DIR = "_editions"
_FORMATS_BY_SUFFIX = {".parquet": PARQUET, ".csv": CSV}


class Output(NamedTuple):
    """A DataFrame to publish, with its relative path and sort ``order``. The path suffix sets the format.

    By default the path is a directory of part files, whose names preserve the sort order. If the row count
    does not grow with the input, set ``one_file`` to write a single file that a spreadsheet can open.
    """

    path: str
    rows: DataFrame
    order: Sequence[Column | str] = ()
    one_file: bool = False


def get_file_format(path: str) -> FileFormat:
    """Validate a relative output path and return the file format for its suffix."""
    parsed_path = PurePosixPath(path)
    if (
        parsed_path.suffix not in _FORMATS_BY_SUFFIX
        or parsed_path.is_absolute()
        or ".." in parsed_path.parts
    ):
        raise ValueError(
            f"a published path must lie in its folder and end in .parquet or .csv: {path}"
        )
    return _FORMATS_BY_SUFFIX[parsed_path.suffix]


class Publisher:
    """Publishes outputs to fixed paths under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    def publish(self, *outputs: Output) -> None:
        """Overwrite each output's path with its rows.

        A failed or interrupted write leaves all paths unchanged. An interruption during the renames can leave
        some paths stale and one missing, but none with mixed data; publishing again repairs them. This relies
        on atomic renames, as on HDFS and local disks. On an object store, part files are moved one by one.
        """
        paths = [output.path for output in outputs]
        if len(set(paths)) < len(paths):
            raise ValueError(f"each output needs a path of its own: {', '.join(paths)}")
        version_names = Folder(
            self._spark, f"{self._folder.path}/{_VERSIONS_DIR}"
        ).entries()
        version_dir = f"{_VERSIONS_DIR}/{1 + max(map(int, filter(str.isdecimal, version_names)), default=0):06d}"
        writes = [
            partial(self._write, output, get_file_format(output.path), version_dir)
            for output in outputs
        ]
        for path, staging_path in zip(paths, run_concurrently(self._spark, *writes)):
            if self._folder.holds(path):
                self._folder.move(path, f"{version_dir}/replaced/{path}")
            self._folder.move(staging_path, path)

    def read(self, path: str) -> DataFrame:
        """Read a published path as an external reader would. CSV has no schema, so its columns are strings."""
        file_format = get_file_format(path)
        reader = self._spark.read.format(file_format.name).options(
            **file_format.read_options
        )
        return reader.load(f"{self._folder.path}/{path}")

    def register(self, path: str, table_name: str, schema: StructType) -> None:
        """Name a published path as an external table of the catalog, which gives a report its types too.

        The name lasts through later editions. One that stands for another place is refused and left as it is.
        """
        catalog = self._spark.catalog
        file_format = get_file_format(path)
        location = self._folder.full_path(path)
        if not catalog.tableExists(table_name):
            options = {
                name: str(value) for name, value in file_format.read_options.items()
            }
            catalog.createTable(
                table_name, location, file_format.name, schema, **options
            )
            return
        details = self._spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": table_name}
        ).collect()
        if ("Location", location) not in (row[:2] for row in details):
            raise ValueError(
                f"the table {table_name} exists, and does not lie at {location}"
            )
        catalog.refreshTable(table_name)

    def _write(self, output: Output, file_format: FileFormat, version_dir: str) -> str:
        df = output.rows
        staging_path = f"{version_dir}/written/{output.path}"
        if output.one_file:
            df = df.coalesce(1)
        if output.order:
            df = (df.sortWithinPartitions if output.one_file else df.orderBy)(
                *output.order
            )
        staging_dir = Folder(self._spark, f"{self._folder.path}/{staging_path}")
        df.write.format(file_format.name).options(**file_format.write_options).save(
            staging_dir.path
        )
        if not output.one_file:
            return staging_path
        (part_file,) = (
            name for name in staging_dir.entries() if name.startswith("part-")
        )
        return f"{staging_path}/{part_file}"
