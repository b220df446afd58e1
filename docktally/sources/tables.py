"""Versioned output tables with atomic commits.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker exists.
Nothing is overwritten or deleted, so readers always see the last committed snapshot and any write can be
retried. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docktally.functions.expressions import with_columns
from docktally.plans.joins import null_safe_join
from docktally.sources.files import Folder

_COMMIT_MARKER = "_COMPLETE"
_METADATA_FILE = "_layout.json"
_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?:full|(?P<added>added)|since(?P<first>\d+))(?:-(?P<tag>[\w-]+))?"
)

# When a read would have to open more versions than this, the newer ones are compacted into one.
MAX_MERGED_VERSIONS = 32


class FileFormat(NamedTuple):
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, object]
    read_options: Mapping[str, object]


PARQUET = FileFormat("parquet", {}, {})

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and the empty string as "". The reader distinguishes them only
# when nullValue is non-empty, so use a random sentinel that cannot collide with real data.
CSV = FileFormat(
    "csv",
    _CSV_DIALECT,
    {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex},
)


class _Version(NamedTuple):
    """A write that covers versions ``first`` through ``number``. It is a full snapshot if ``first`` is 0."""

    number: int
    first: int
    tag: str | None
    name: str

    @classmethod
    def named(cls, name: str) -> _Version | None:
        if match := _VERSION_NAME_PATTERN.fullmatch(name):
            first = match["number"] if match["added"] else match["first"] or 0
            return cls(int(match["number"]), int(first), match["tag"], name)
        return None


class _TableMetadata(NamedTuple):
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    notes: Mapping[str, Any] | None = None
    schema: Mapping[str, Any] | None = None


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY _version DESC)"
    )
    return with_columns(rows, _age=row_number_expr).filter("_age = 1").drop("_age")


class Table:
    """A versioned output table. If it has a ``key``, added rows are upserted on that key.

    The key, partitioning and schema are stored with the data, so a reader only needs the path and the
    format. A write can also include ``notes``, custom metadata committed atomically with its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._declared = _TableMetadata(tuple(key), tuple(partition_by))
        self._format = file_format

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest() is not None

    def version(self) -> int:
        """Return the latest committed version number, which ``read`` accepts as ``as_of``."""
        return self._current()[-1].number

    def notes(self) -> Mapping[str, Any]:
        """Return the notes of the latest committed version."""
        return self._stored_layout().notes or {}

    def tags(self) -> list[str]:
        """Return the distinct tags of the committed versions, oldest first."""
        return list(
            dict.fromkeys(
                v.tag for v in self._versions() if v.tag and self._is_complete(v)
            )
        )

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot, excluding superseded versions."""
        return [f"{self._folder.path}/{version.name}" for version in self._current()]

    def replace(
        self, rows: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as read back from storage."""
        version, metadata = self._write(
            rows, "full", None, self._declared._replace(notes=notes)
        )
        return self._load([version], metadata).drop("_version")

    def add(
        self,
        rows: DataFrame,
        tag: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows, or upsert them into a keyed table. Does nothing if ``tag`` is already committed."""
        if tag is not None and any(
            v.tag == tag and self._is_complete(v) for v in self._versions()
        ):
            return
        self._write(rows, "added", tag, self._stored_layout()._replace(notes=notes))
        active_versions = self._current()
        if len(active_versions) > MAX_MERGED_VERSIONS:
            # Compact a version only together with at least as many newer writes as it covers. This limits
            # write amplification to one rewrite of a row each time the table doubles.
            latest_number = active_versions[-1].number
            start = next(
                i
                for i, v in enumerate(active_versions)
                if v.number - v.first <= latest_number - v.number
            )
            self._fold(active_versions[start:], whole=start == 0)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single version, so that reads no longer need a merge."""
        self._fold(self._current(), whole=True)

    def read(
        self,
        pre_filter: Callable[[DataFrame], DataFrame] | None = None,
        as_of: float = math.inf,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``.

        ``pre_filter`` is applied before the versions of a keyed table are merged, so that fewer rows need
        merging. It must either keep or drop all versions of a given key.
        """
        return self._merged(self._current(as_of), pre_filter)

    def read_keys(self) -> DataFrame:
        """Read the key columns without the cost of a merge. Updated keys may appear more than once."""
        metadata = self._stored_layout()
        return self._load(self._current(), metadata).select(*metadata.key)

    def _merged(
        self,
        versions: Sequence[_Version],
        pre_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        metadata = self._layout(versions[-1])
        needs_merge = bool(metadata.key) and len(versions) > 1
        if needs_merge and versions[0].first == 0 and pre_filter is None:
            updates_df = _get_latest_records(
                self._load(versions[1:], metadata), metadata.key
            )
            unchanged_df = null_safe_join(
                self._load(versions[:1], metadata), updates_df, metadata.key, "anti"
            )
            return unchanged_df.unionByName(updates_df).drop("_version")
        rows = self._load(versions, metadata)
        rows = pre_filter(rows) if pre_filter else rows
        return (_get_latest_records(rows, metadata.key) if needs_merge else rows).drop(
            "_version"
        )

    def _fold(self, versions: Sequence[_Version], whole: bool) -> None:
        metadata = self._layout(versions[-1])
        rows = self._merged(versions)
        if metadata.partition_by:
            rows = rows.hint("rebalance", *metadata.partition_by)
        # Carry over the latest tag, so that a replayed batch is detected even if old directories are removed.
        tag = next((version.tag for version in reversed(versions) if version.tag), None)
        self._write(
            rows, "full" if whole else f"since{versions[0].first}", tag, metadata
        )

    def _versions(self) -> list[_Version]:
        """List all versions, including uncommitted ones, oldest first."""
        return sorted(filter(None, map(_Version.named, self._folder.entries())))

    def _is_complete(self, version: _Version) -> bool:
        return self._folder.holds(f"{version.name}/{_COMMIT_MARKER}")

    def _latest(self) -> _Version | None:
        return next(filter(self._is_complete, reversed(self._versions())), None)

    def _current(self, as_of: float = math.inf) -> list[_Version]:
        """List the committed versions not superseded at version ``as_of``, oldest first."""
        active_versions = []
        for version in reversed(self._versions()):
            if version.number <= as_of and self._is_complete(version):
                active_versions.append(version)
                as_of = version.first - 1
        if not active_versions:
            raise FileNotFoundError(f"no complete table at {self._folder.path}")
        return active_versions[::-1]

    def _layout(self, version: _Version) -> _TableMetadata:
        return _TableMetadata(
            **json.loads(self._folder.read_text(f"{version.name}/{_METADATA_FILE}"))
        )

    def _stored_layout(self) -> _TableMetadata:
        latest = self._latest()
        return self._layout(latest) if latest else self._declared

    def _write(
        self, rows: DataFrame, kind: str, tag: str | None, metadata: _TableMetadata
    ) -> tuple[_Version, _TableMetadata]:
        version_number = 1 + max((v.number for v in self._versions()), default=0)
        version = _Version.named(
            f"{version_number:06d}-{kind}" + ("" if tag is None else f"-{tag}")
        )
        if version is None:
            raise ValueError(f"a tag may hold only letters, digits, '_' and '-': {tag}")
        if metadata.key:
            rows = with_columns(rows, _version=str(version_number))
        writer = rows.write.format(self._format.name).options(
            **self._format.write_options
        )
        writer.partitionBy(*metadata.partition_by).save(
            f"{self._folder.path}/{version.name}"
        )
        metadata = metadata._replace(schema=rows.schema.jsonValue())
        self._folder.write_text(
            f"{version.name}/{_METADATA_FILE}", json.dumps(metadata._asdict())
        )
        self._folder.write_text(f"{version.name}/{_COMMIT_MARKER}", "")
        return version, metadata

    def _load(
        self, versions: Sequence[_Version], metadata: _TableMetadata
    ) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        reader = self._spark.read.schema(schema)
        reader = reader.format(self._format.name).options(**self._format.read_options)
        paths = [f"{self._folder.path}/{version.name}" for version in versions]
        if not metadata.partition_by:
            return reader.load(paths)
        # Partition discovery cannot span several root paths, so load each one separately. Partition columns
        # come last unless a directory is empty, so union by name and restore the column order.
        return reduce(DataFrame.unionByName, map(reader.load, paths)).selectExpr(
            *schema.names
        )
