"""Directory operations on any file system supported by the cluster's Hadoop configuration."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession

ABSOLUTE_PATH = re.compile(r"(?s)([\w+.-]+):(?://([^/]*))?(.*)")

_filesystem_cache: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


class FileSystemClient:
    """Hadoop FileSystem wrapper that lists, creates and renames directories on the file system of `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified `path`, in the format reported by Spark's file sources."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names directly under `path`, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )

    def create(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def create_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under `parent` that is deleted when the application exits."""
        path = self._create_new(parent, prefix)
        self._system.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory under `parent` that is deleted when the context exits."""
        path = self._create_new(parent, prefix)
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    def _create_new(self, parent: str, prefix: str) -> str:
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self.create(path)
        return path

    def rename(self, source: str, target: str) -> None:
        """Move `source` to `target`, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def superseded_path(path: str) -> str:
    """Return a timestamped archive path for a file or directory that is being replaced."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/_superseded/{name}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def get_executor_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified `path` to a PyArrow file system and a path within it, for use on executors."""
    scheme, authority, fs_path = ABSOLUTE_PATH.fullmatch(path).groups("")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = pyarrow.fs.FileSystem.from_uri(root_uri)
    fs, base_path = _filesystem_cache[root_uri]
    return fs, base_path.rstrip("/") + fs_path
