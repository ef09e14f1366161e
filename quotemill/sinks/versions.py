"""Versioned output storage, where each version is written once and becomes visible only when complete.

Each version is written to its own directory and then committed with an empty marker file. Nothing is renamed or
overwritten, so this is safe on object stores, and failed writes are never visible to readers. Using the micro-batch
id as the version number gives ``foreachBatch`` exactly-once output.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.storage import OwnedFolder, SharedPath
from quotemill.workspace import empty_table

_PUBLISHED_MARKER = "_PUBLISHED"


class Version(NamedTuple):
    number: int
    path: SharedPath


class VersionStore:
    """A store of numbered versions that supports one writer at a time and any number of readers.

    If ``keep`` is set, a writer retains only the latest ``keep`` of the versions it published itself. Versions from
    earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self._spark = spark
        self._root = SharedPath(spark, root)
        self._keep = keep
        self._published_here: list[OwnedFolder] = []

    def get(self, number: int) -> Version | None:
        return next(self._newest_first(_format_version(number)), None)

    def has(self, number: int) -> bool:
        return self.get(number) is not None

    def latest(self) -> Version | None:
        """Return the latest published version, if any, without scanning the directories of older versions."""
        numbers = {
            int(name.partition("-")[0]) for name in self._root.matches("[0-9]*-*")
        }
        return next(filter(None, map(self.get, sorted(numbers, reverse=True))), None)

    def all(self) -> list[Version]:
        """Return the published versions, oldest first."""
        by_number = {
            version.number: version for version in reversed(list(self._newest_first()))
        }
        return list(by_number.values())

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def publishing(self, number: int) -> Iterator[SharedPath]:
        """Yield a directory to write to, and publish it if the block exits without an exception."""
        version_dir = OwnedFolder(self._root, _format_version(number))
        yield version_dir.path
        (version_dir.path / _PUBLISHED_MARKER).create()
        if self._keep is not None:
            self._published_here.append(version_dir)
            while len(self._published_here) > self._keep:
                self._published_here.pop(0).remove()

    def write_once(self, number: int, df: DataFrame) -> None:
        """Publish ``df`` as version ``number``, unless that version is already published."""
        if not self.has(number):
            with self.publishing(number) as path:
                df.write.parquet(f"{path}/rows")

    def read_all(
        self, schema: StructType | None = None, subdir: str = "rows"
    ) -> DataFrame:
        """Read the union of all versions. With ``schema``, the result has its columns even if no version exists."""
        return self.read(self.all(), schema, subdir)

    def read_latest(
        self, schema: StructType | None = None, subdir: str = "rows"
    ) -> DataFrame:
        latest = self.latest()
        return self.read([latest] if latest else [], schema, subdir)

    def read(
        self,
        versions: list[Version],
        schema: StructType | None = None,
        subdir: str = "rows",
    ) -> DataFrame:
        if not versions:
            return empty_table(self._spark, schema or StructType())
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(*[f"{version.path}/{subdir}" for version in versions])

    def _newest_first(self, version_glob: str = "[0-9]*") -> Iterator[Version]:
        for marker in reversed(
            self._root.matches(f"{version_glob}-*/{_PUBLISHED_MARKER}")
        ):
            yield Version(
                int(marker.partition("-")[0]), self._root / marker.partition("/")[0]
            )


def _format_version(number: int) -> str:
    return f"{number:010d}"
