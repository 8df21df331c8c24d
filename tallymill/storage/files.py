"""File utilities for any file system available to the Spark session (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class TemporaryFolder(NamedTuple):
    """A temporary directory created by this run. The library never deletes any other kind of path."""

    path: str
    remove: Callable[[], None]


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark readers expand glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Hadoop FileSystem wrapper for file operations other than reading and writing DataFrames."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def _glob(self, directory: str, pattern: str):
        fs, hadoop_path = self._locate(join(literal(str(directory)), pattern))
        return fs.globStatus(hadoop_path) or ()

    def matches(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(directory, pattern)]

    def last_match(self, directory: str, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the others from the JVM."""
        sorted_statuses = self._glob(directory, pattern)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def list(self, directory: str) -> list[DirectoryEntry]:
        """List directory entries sorted by name, excluding those that Spark ignores (`_SUCCESS`, `.hidden`)."""
        fs, hadoop_path = self._locate(directory)
        entries = (
            DirectoryEntry(
                status.getPath().toString(), status.getLen(), status.isDirectory()
            )
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a uniquely named directory under `parent`. Only that directory is deleted, on Spark exit at the latest."""
        path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return TemporaryFolder(path, remove)
