"""Hadoop FileSystem helpers for any storage accessible to the Spark session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on local disk, HDFS or an object store, opened with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._storage.makeQualified(hadoop_path)
        self.url: str = self._path.toString()

    def _child(self, name: str):
        return self._new_path(f"{self.url}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._storage.exists(self._child(name))

    def names_in(self, name: str = "") -> list[str]:
        entries = self._storage.listStatus(self._child(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        return self._storage.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._storage.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.url}/{name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory, deleted on application exit, and return its URL."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._storage.mkdirs(temp_dir)
        self._storage.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, deleted on context exit, and yield its URL."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._storage.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._storage.delete(temp_dir, True)
