"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class _HadoopFileSystem:
    """A Hadoop file system handle. Derived paths share one, as the lookup takes many JVM calls."""

    def __init__(self, spark: SparkSession, uri: str):
        self.path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.files = self.path_class(uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )


class HadoopPath:
    """A Hadoop path for directory listings and small marker files. Use DataFrames for data."""

    def __init__(
        self, spark: SparkSession, uri: str, fs: _HadoopFileSystem | None = None
    ):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._store = fs or _HadoopFileSystem(spark, self.uri)

    def __truediv__(self, child: str) -> HadoopPath:
        return self._related(f"{self.uri}/{child}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.uri)

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return self._related(posixpath.dirname(self.uri) or ".")

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._store.files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._store.files.isFile(self._path)

    def usage(self) -> tuple[int, int]:
        """Return the number of files at or below this path and their total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._store.files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def glob(self, pattern: str) -> list[HadoopPath]:
        """Return the sorted glob matches under this directory; empty if it does not exist."""
        matches = self._matches(pattern)
        uris = [matches[index].getPath().toString() for index in range(len(matches))]
        return [self._related(uri) for uri in sorted(uris)]

    def has(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._store.files.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename to ``target``. Fails if it already exists, so nothing is overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._store.files.mkdirs(target._path.getParent())
        if not self._store.files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def modified_ms(self) -> int:
        """Return the modification time in epoch milliseconds, by the file system's clock."""
        return self._store.files.getFileStatus(self._path).getModificationTime()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._store.files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically."""
        temp_path = self.draft()
        stream = self._store.files.create(temp_path._path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        temp_path.move_to(self)

    def draft(self) -> HadoopPath:
        """Return a unique temporary sibling path that Spark's readers ignore."""
        return self.parent / f"_draft-{uuid.uuid4().hex}"

    @cached_property
    def _path(self) -> Any:
        return self._store.path_class(self.uri)

    def _related(self, uri: str) -> HadoopPath:
        return HadoopPath(self.spark, uri, self._store)

    def _matches(self, pattern: str) -> Sequence[Any]:
        full_pattern = self._store.path_class(f"{escape_glob(self.uri)}/{pattern}")
        matches = self._store.files.globStatus(full_pattern)
        return () if matches is None else matches


class ScratchFolder(HadoopPath):
    """A new temporary directory under ``parent`` that is deleted when the application exits.

    Its name is randomly generated and cannot be passed in, so it never contains unrelated files.
    """

    def __init__(self, parent: HadoopPath):
        super().__init__(parent.spark, f"{parent.uri}/scratch-{uuid.uuid4().hex}")
        self.make_folder()
        self._store.files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._store.files.delete(self._path, True)
        self._store.files.cancelDeleteOnExit(self._path)


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters so that ``uri`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", uri)
