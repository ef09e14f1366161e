"""Deduplication of redelivered and resent records in the quote stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from quotemill.functions.prices import normalize_price
from quotemill.schemas import PRICES, QUOTE
from quotemill.sinks.versions import VersionStore
from quotemill.streaming.runtime import StreamJob, start_batches

DEDUP_COLUMNS = ("event_time", *QUOTE)


def start_dropping_repeats(
    quotes: DataFrame, folder: str, *, every: str | None = None
) -> StreamJob:
    """Deduplicate on ``DEDUP_COLUMNS``, appending only the first occurrence no matter how late duplicates arrive.

    A streaming ``dropDuplicates`` shuffles every copy of a record to one task. This uses ``groupBy`` instead, since
    partial aggregation merges duplicates before the shuffle. A record is new if it has been seen only in this batch.
    """
    normalized_df = quotes.select(
        *[normalize_price(name) if name in PRICES else name for name in DEDUP_COLUMNS]
    )
    flagged_df = (
        normalized_df.withColumn("batch_time", current_timestamp())
        .groupBy(*DEDUP_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    output = VersionStore(quotes.sparkSession, f"{folder}/output")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.has(batch_id):
            # The batch was already written, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").save(mode="append")
        else:
            output.write_once(batch_id, batch_df)

    query = start_batches(
        flagged_df.filter("is_new").drop("is_new"),
        append_batch,
        folder,
        every,
        mode="update",
    )
    return StreamJob(query, lambda: output.read_all(normalized_df.schema))
