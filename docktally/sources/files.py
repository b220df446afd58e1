"""Directory listing and marker file helpers built on the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._child("").getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def full_path(self, name: str) -> str:
        """Return the fully qualified path of a file or subdirectory."""
        return self._files.makeQualified(self._child(name)).toString()

    def holds(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def entries(self) -> list[str]:
        """Return the file and subdirectory names, or an empty list if the directory does not exist."""
        if not self.holds(""):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._child(""))
        )
        # Fetch the whole listing in one Py4J call to avoid several round trips per entry.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return [path.rpartition("/")[2] for path in listing.split(",") if path]

    def write_text(self, name: str, content: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(content.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(self._child(new_name).getParent())
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        if self.holds(""):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._child(""))
        self._files.deleteOnExit(self._child(""))

    @contextmanager
    def during_block(self) -> Iterator[None]:
        """Create this directory, which must not exist, and delete it when the ``with`` block exits."""
        self.create_temporary()
        try:
            yield
        finally:
            self._files.delete(self._child(""), True)
