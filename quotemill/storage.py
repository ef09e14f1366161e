"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import cached_property
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    size: int
    files: int


class SharedPath:
    """A path accessed through the Hadoop FileSystem API, using the Spark session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern, fetched in a single call."""
        statuses = self._fs.globStatus((self / pattern)._path)
        if not statuses:
            return []
        jvm = self._spark._jvm
        depth = pattern.count("/") + 1
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return ["/".join(path.split("/")[-depth:]) for path in listing.split("\0")]

    def usage(self) -> StorageUsage:
        if not self.exists():
            return StorageUsage(0, 0)
        summary = self._fs.getContentSummary(self._path)
        return StorageUsage(summary.getLength(), summary.getFileCount())

    def create(self, content: bytes = b"") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a new JSON file atomically."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_file = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.create(json.dumps(value, indent=2).encode())
        if not self._fs.rename(temp_file._path, self._path):
            raise OSError(f"Could not create {self}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def remembered(self, default_factory: Callable[[], Any]) -> Any:
        """Return this file's JSON value, initializing it from ``default_factory`` if the file does not exist.

        Jobs use this to keep a value stable across restarts.
        """
        if not self.exists():
            self.write_json(default_factory())
        return self.read_json()


class OwnedFolder:
    """A uniquely named folder created by this process. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.path = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.path._fs.mkdirs(self.path._path)

    def remove(self) -> None:
        self.path._fs.delete(self.path._path, True)
