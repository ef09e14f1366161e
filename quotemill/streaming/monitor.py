"""Stateless, shuffle-free jobs that append a topic's records to a folder as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill import defaults
from quotemill.functions.dates import date_matches, year_month_or_unknown
from quotemill.schemas import POSITION
from quotemill.sources.logs import EARLIEST, StartPosition
from quotemill.sources.topics import AvroTopic, Topic
from quotemill.streaming.runtime import (
    LiteralColumns,
    StreamJob,
    with_literal_columns,
    start_query,
    start_validated_appends,
)

MONITORED_COLUMNS = ("stockid", "date", "ticker", "close")


def start_monitor(
    quotes: Topic,
    folder: str,
    *,
    date_pattern: str | None = defaults.MONITOR_DATES,
    start: StartPosition = EARLIEST,
    group: str = defaults.MONITOR_GROUP,
    stamp: LiteralColumns | None = None,
    every: str | None = None,
) -> StreamJob:
    """Emit the log position and ``MONITORED_COLUMNS`` of every quote matching ``date_pattern``.

    All revisions and duplicates are emitted. Undecodable records are quarantined with their raw bytes.
    """
    decoded_df = quotes.decode(
        quotes.log.stream(start, folder, group), MONITORED_COLUMNS
    ).filter(~col("tombstone"))
    filtered_df = decoded_df.filter(
        date_matches(date_pattern) | col("reason").isNotNull()
    )
    columns = [*POSITION, *MONITORED_COLUMNS, *(stamp or {})]
    return start_validated_appends(
        with_literal_columns(filtered_df, stamp),
        folder,
        columns,
        quotes.log.schema.names,
        every,
    )


def start_decoding(
    topic: AvroTopic,
    folder: str,
    *,
    start: StartPosition = EARLIEST,
    group: str = "decoding",
    every: str | None = None,
) -> StreamJob:
    """Write each record of a raw topic as a typed row with its event time. Tombstones are skipped."""
    decoded_df = topic.decode(topic.log.stream(start, folder, group)).filter(
        ~col("tombstone")
    )
    columns = [*POSITION, "event_time", *topic.fields.names]
    return start_validated_appends(
        decoded_df, folder, columns, topic.log.schema.names, every
    )


def start_archive(
    quotes: DataFrame, folder: str, *, every: str | None = None
) -> StreamJob:
    """Archive all quotes partitioned by ``year_month``, so that a monthly job reads only one partition."""
    df = quotes.withColumn("year_month", year_month_or_unknown())
    return start_appending(df, folder, partition_by=["year_month"], every=every)


def start_appending(
    df: DataFrame,
    folder: str,
    *,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamJob:
    """Write an append-only stream, such as a SQL query over the topics, to Parquet with exactly-once semantics."""
    spark, path = df.sparkSession, f"{folder}/output"
    writer = (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )
    query = start_query(spark, writer, folder, every)
    return StreamJob(query, lambda: spark.read.schema(df.schema).parquet(path))
