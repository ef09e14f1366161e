"""A sink that writes a job's accepted and quarantined rows to one output directory.

A single write partitions them into ``status=accepted`` and ``status=quarantined``. The input is
computed once, and neither partition can be committed without the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import DataStreamWriter

from quotemill.sources.logs import FileLog

ACCEPTED, QUARANTINED = "accepted", "quarantined"
ROW_COUNTS = "rows"


class ValidatedOutput:
    """Accepts the rows of ``df`` whose ``reason`` column is null and quarantines the rest.

    Accepted rows are stored with ``columns``, and quarantined rows with ``quarantine_columns`` and the reason.
    """

    def __init__(
        self,
        df: DataFrame,
        path: str,
        columns: Sequence[str],
        quarantine_columns: Sequence[str],
    ):
        is_rejected = col("reason").isNotNull()
        self._path = str(path)
        self._columns = columns
        self._rows = df.select(
            *columns,
            when(is_rejected, struct(*quarantine_columns, "reason")).alias("fault"),
            when(is_rejected, QUARANTINED).otherwise(ACCEPTED).alias("status"),
        )

    @property
    def log(self) -> FileLog:
        """The output directory as a log that downstream jobs can consume."""
        return FileLog(self._rows.sparkSession, self._path, self._rows.schema)

    def write(self) -> dict[str, int]:
        """Write a batch DataFrame to a new directory and return the row count per status."""
        observation = Observation()
        self._rows.observe(observation, *_row_counts()).write.partitionBy(
            "status"
        ).parquet(self._path)
        return observation.get

    def stream_writer(self) -> DataStreamWriter:
        """Return a streaming writer. Each micro-batch reports its counts as the observed metrics ``ROW_COUNTS``."""
        observed_df = self._rows.observe(ROW_COUNTS, *_row_counts())
        return (
            observed_df.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self._path)
        )

    def accepted(self) -> DataFrame:
        return self._read(ACCEPTED).select(*self._columns)

    def quarantined(self) -> DataFrame:
        return self._read(QUARANTINED).select("fault.*")

    def _read(self, status: str) -> DataFrame:
        return self.log.read().filter(col("status") == status)


def _row_counts() -> list[Column]:
    return [
        count(when(col("status") == status, 1)).alias(status)
        for status in (ACCEPTED, QUARANTINED)
    ]
