"""File metadata utilities for any file system that Spark can access."""

from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for one file. ``uri`` is percent-encoded, and ``is_hidden`` marks files that Spark's readers skip."""

    path: str
    uri: str
    size: int
    is_hidden: bool


class HadoopFileSystem:
    """A thin wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def matches(self, pattern: str) -> bool:
        """Return whether a path or glob matches any file or directory."""
        return self.exists(pattern) or bool(
            self._system.globStatus(self._path(pattern))
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def walk(self, pattern: str) -> Iterator[FileEntry]:
        """Recursively yield every file at or under a path or glob."""
        path = self._path(pattern)
        statuses = (
            [self._system.getFileStatus(path)]
            if self.exists(pattern)
            else self._system.globStatus(path)
        )
        for status in statuses or []:
            yield from self._walk(
                status, status.isFile() and _is_hidden(status.getPath().getName())
            )

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def _walk(self, status: Any, is_hidden: bool) -> Iterator[FileEntry]:
        path = status.getPath()
        if status.isFile():
            yield FileEntry(
                path.toString(), path.toUri().toString(), status.getLen(), is_hidden
            )
        else:
            for child in self._system.listStatus(path):
                yield from self._walk(
                    child, is_hidden or _is_hidden(child.getPath().getName())
                )


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
