"""Topic health reports: schema usage, consumer lag and late-arriving records."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from quotemill.functions import framing
from quotemill.functions.dates import utc_millis
from quotemill.operators.ordered import ordered_scan, running_max
from quotemill.schemas import POSITION
from quotemill.sources.logs import is_unread, lookup_by_partition
from quotemill.sources.registry import WriterSchema
from quotemill.workspace import small_table

_CONSUMER_OFFSET_SCHEMA = "struct<consumer_group: string, next_offset: long>"


def summarize_schema_usage(
    raw_topics: Mapping[str, DataFrame], registry: Sequence[WriterSchema]
) -> DataFrame:
    """Report the distinct record count and time range per topic and header schema id, without decoding payloads."""
    schema_id = framing.schema_id(col("msg_value")).alias("schema_id")
    headers = [
        records.select(lit(source).alias("source"), schema_id, *POSITION, "msg_time")
        for source, records in raw_topics.items()
    ]
    usage = (
        reduce(DataFrame.union, headers)
        .filter(col("schema_id").isNotNull())
        .groupBy("source", "schema_id")
        .agg(
            count_distinct(*POSITION).alias("record_count"),
            utc_millis(F.min("msg_time")).alias("first_time"),
            utc_millis(F.max("msg_time")).alias("last_time"),
        )
    )
    registry_rows = [
        (schema.schema_id, schema.subject, schema.field_count) for schema in registry
    ]
    schema_lookup = small_table(
        usage.sparkSession,
        registry_rows,
        "schema_id BIGINT, subject STRING, field_count INT",
    )
    return usage.join(schema_lookup, "schema_id", "left").select(
        "source",
        "schema_id",
        "subject",
        "field_count",
        "record_count",
        "first_time",
        "last_time",
    )


def compute_consumer_lag(
    records: DataFrame, next_offsets: Mapping[str, Mapping[int, int]]
) -> DataFrame:
    """Report the count and oldest event time of records at or after the committed offset, per group and partition.

    Offsets have gaps, so lag is measured by counting unread records. These are deduplicated once for all groups, and
    records already consumed by every group are aggregated to one row per partition before the shuffle.
    """
    group_offsets = next_offsets.values()
    common_partitions = [
        partition
        for partition in next(iter(group_offsets), ())
        if all(partition in offsets for offsets in group_offsets)
    ]
    min_offsets = {
        partition: min(offsets[partition] for offsets in group_offsets)
        for partition in common_partitions
    }
    offset_structs = [
        struct(lit(group), lookup_by_partition(offsets)).cast(_CONSUMER_OFFSET_SCHEMA)
        for group, offsets in next_offsets.items()
    ]
    is_unconsumed = coalesce(col("msg_offset") >= col("next_offset"), lit(True))
    return (
        records.groupBy(
            "msg_partition",
            when(is_unread(min_offsets), col("msg_offset")).alias("unread_offset"),
        )
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            F.min("event_time").alias("event_time"),
        )
        .select(
            *POSITION,
            "event_time",
            inline(array(*offset_structs).cast(f"array<{_CONSUMER_OFFSET_SCHEMA}>")),
        )
        .groupBy("consumer_group", "msg_partition", "next_offset")
        .agg(
            F.max("msg_offset").alias("last_offset"),
            count_if(is_unconsumed).alias("unread_records"),
            F.min(when(is_unconsumed, col("event_time"))).alias("oldest_unread"),
        )
    )


def compute_lateness_by_partition(records: DataFrame) -> DataFrame:
    """Report out-of-order record counts and the maximum event-time lateness per partition."""
    event_times = records.select(*POSITION, "event_time")
    scans = {"newest": running_max(col("event_time"))}
    lateness = col("newest") - col("event_time")
    return (
        ordered_scan(
            event_times, ["msg_partition"], ["msg_offset"], scans, drop_copies=True
        )
        .groupBy("msg_partition")
        .agg(
            count("*").alias("record_count"),
            count_if(lateness > timedelta(0)).alias("out_of_order"),
            count_if(lateness > timedelta(hours=1)).alias("over_hour"),
            count_if(lateness > timedelta(days=1)).alias("over_day"),
            call_function("div", F.max(lateness), lit(timedelta(milliseconds=1))).alias(
                "max_lateness_ms"
            ),
        )
    )
