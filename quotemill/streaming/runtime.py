"""Helpers for starting streaming queries and reading their committed output."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.sinks.keyed import KeyedSink, KeyedTable
from quotemill.sinks.quarantine import Quarantine
from quotemill.sinks.screened import ROW_COUNTS, ValidatedOutput
from quotemill.workspace import SHUFFLE_PARTITIONS, cached, get_parallelism

logger = logging.getLogger(__name__)

# State that is never evicted outgrows the heap, so use RocksDB unless the session configures a state store provider.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_START_LOCK = threading.Lock()
_POLL_SECONDS = 5

# Constant columns added to output rows so that they can be traced to the run that wrote them.
LiteralColumns = Mapping[str, int | str]


@dataclass(frozen=True)
class StreamJob:
    """A handle to a started query. ``result`` and ``set_aside`` read its committed output and rejected records.

    ``feeders`` are the running upstream queries that produce its input.
    """

    query: StreamingQuery
    result: Callable[[], DataFrame]
    set_aside: Callable[[], DataFrame] | None = None
    feeders: Sequence[StreamingQuery] = ()

    def stop(self) -> None:
        for query in (*self.feeders, self.query):
            query.stop()

    def wait(self) -> StreamJob:
        """Block until the query terminates, raising any error from it or an upstream query."""
        try:
            while not self.query.awaitTermination(_POLL_SECONDS):
                for error in filter(
                    None, (upstream.exception() for upstream in self.feeders)
                ):
                    raise error
        finally:
            self.stop()
        if logger.isEnabledFor(logging.INFO):
            for progress in self.query.recentProgress:
                counts = progress.observedMetrics.get(ROW_COUNTS, "")
                logger.info(
                    "Batch %d read %d rows %s",
                    progress.batchId,
                    progress.numInputRows,
                    counts,
                )
        return self


def with_literal_columns(df: DataFrame, literals: LiteralColumns | None) -> DataFrame:
    return df.withColumns(
        {name: lit(value) for name, value in (literals or {}).items()}
    )


def start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query checkpointed in ``folder``, with trigger interval ``every``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _START_LOCK, _state_settings(spark):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_batches(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed after a restart."""
    return start_query(
        df.sparkSession,
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        folder,
        every,
    )


def start_validated_appends(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    quarantine_columns: Sequence[str],
    every: str | None,
) -> StreamJob:
    """Append ``df`` to ``folder/output``, quarantining rows with a non-null ``reason``."""
    output = ValidatedOutput(df, f"{folder}/output", columns, quarantine_columns)
    query = start_query(df.sparkSession, output.stream_writer(), folder, every)
    return StreamJob(query, output.accepted, output.quarantined)


def start_keyed_upserts(
    df: DataFrame,
    folder: str,
    key: Sequence[str],
    order_by: Sequence[str],
    every: str | None,
    aggregated: bool = False,
) -> StreamJob:
    """Upsert ``df`` into the keyed table ``folder/output``. An ``aggregated`` stream upserts only its updated rows."""
    table = KeyedTable(df.sparkSession, f"{folder}/output", df.schema, key, order_by)
    query = start_batches(
        df,
        lambda batch_df, _: table.upsert(batch_df, aggregated),
        folder,
        every,
        mode="update",
    )
    return StreamJob(query, table.read)


def start_validated_upserts(
    df: DataFrame, target: KeyedSink, folder: str, every: str | None
) -> StreamJob:
    """Upsert rows whose ``fault`` struct is null, and append the non-null structs to ``folder/quarantine``."""
    quarantine = Quarantine(
        df.sparkSession, f"{folder}/quarantine", df.schema["fault"].dataType
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            target.upsert(batch_df.filter(col("fault").isNull()).drop("fault"))
            quarantine.add(
                batch_id, batch_df.filter(col("fault").isNotNull()).select("fault.*")
            )

    query = start_batches(df, process_batch, folder, every)
    return StreamJob(query, target.read, quarantine.read)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset session configs. A query copies its config at startup, so they are unset on exit."""
    default_conf = {SHUFFLE_PARTITIONS: str(get_parallelism(spark))}
    if spark.conf.get(STATE_STORE, None) is None:
        default_conf |= STATE_SETTINGS
    missing_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, default_conf[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
