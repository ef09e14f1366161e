"""Storage and recovery of quarantined records.

A job adds one numbered part per batch. A recovery reprocesses all quarantined records and publishes the retained
and released ones together. Its output supersedes the parts it processed, so no record is released twice.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.sinks.files import write_table
from quotemill.sinks.versions import VersionStore
from quotemill.storage import SharedPath

_LAST_PART = "last_part.json"


@dataclass(frozen=True)
class Recovery:
    """A recovery run. Each of the quarantined ``records`` must be passed to either ``keep`` or ``release``."""

    records: DataFrame
    folder: SharedPath

    def keep(self, df: DataFrame) -> None:
        write_table(df, f"{self.folder}/rows")

    def release(self, df: DataFrame) -> DataFrame:
        return write_table(df, f"{self.folder}/released")


class Quarantine:
    """A store of rejected records. ``schema`` covers their original columns plus ``reason``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._parts = VersionStore(spark, path)
        self._recoveries = VersionStore(spark, f"{path}/recoveries")
        self._schema = schema

    def add(self, batch_id: int, df: DataFrame) -> None:
        if not df.isEmpty():
            self._parts.write_once(batch_id, df)

    def read(self) -> DataFrame:
        """Return the records currently in quarantine."""
        return self._held()[0]

    @contextmanager
    def recovering(self) -> Iterator[Recovery]:
        """Yield a recovery that is committed only if the block exits without an exception."""
        quarantined_df, last_part = self._held()
        with self._recoveries.publishing(
            self._recoveries.next_number()
        ) as recovery_dir:
            yield Recovery(quarantined_df, recovery_dir)
            (recovery_dir / _LAST_PART).write_json(last_part)

    def _held(self) -> tuple[DataFrame, int]:
        recovery = self._recoveries.latest()
        last_processed_part = (
            (recovery.path / _LAST_PART).read_json() if recovery else -1
        )
        new_parts = [
            part for part in self._parts.all() if part.number > last_processed_part
        ]
        quarantined_df = self._parts.read(
            [recovery, *new_parts] if recovery else new_parts, self._schema
        )
        return quarantined_df, (
            new_parts[-1].number if new_parts else last_processed_part
        )
