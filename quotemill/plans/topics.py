"""Queries that read, validate and report on the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, when

from quotemill import defaults
from quotemill.batch import quality, topic_health
from quotemill.functions.dates import date_matches
from quotemill.plans import sql_parts as sql
from quotemill.schemas import POSITION
from quotemill.sources.logs import StartPosition, get_saved_offsets
from quotemill.sources.tables import Tables
from quotemill.sources.topics import Topic
from quotemill.sources.views import register_views
from quotemill.streaming.ingest import NO_ID
from quotemill.streaming.landing import Feed, start_on_decoded
from quotemill.streaming.monitor import (
    MONITORED_COLUMNS,
    start_appending,
    start_archive,
    start_decoding,
    start_monitor,
)
from quotemill.streaming.repeats import start_dropping_repeats
from quotemill.streaming.runtime import StreamJob
from quotemill.workspace import new_folder


def monitor_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor January 2024 closing prices on the raw quote topic.

    Emits a row for every matching record, including revisions and duplicates, to show how each close changed.
    """
    job = start_monitor(
        Tables(spark, data_dir).quote_topic, new_folder(spark, "monitor")
    )
    return job.wait().result().select(*MONITORED_COLUMNS)


MONITOR_CLOSES_SQL = f"""
    SELECT stockid, date, ticker, close FROM ({sql.TOPIC_QUOTES}) WHERE date LIKE '%2024-01%'
"""


def monitor_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor January 2024 closing prices, skipping the backlog.

    Reading starts at the saved offsets of the consumer group ``monitor``; partitions without one are read in full.
    """
    tables = Tables(spark, data_dir)
    start = StartPosition(
        "latest", get_saved_offsets(tables.group_offsets).get("monitor", {})
    )
    return (
        start_monitor(tables.quote_feed, new_folder(spark, "monitor"), start=start)
        .wait()
        .result()
    )


MONITOR_FROM_LATEST_SQL = """
    SELECT msg_partition, msg_offset, stockid, date, ticker, close
    FROM quote_feed
    LEFT JOIN (SELECT * FROM group_offsets WHERE consumer_group = 'monitor') USING (msg_partition)
    WHERE date LIKE '%2024-01%' AND (next_offset IS NULL OR msg_offset >= next_offset)
"""


def decode_quote_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw quote topic into a typed table so that downstream jobs do not have to handle Avro.

    Event times are truncated to milliseconds. Tombstones are skipped, and undecodable values are quarantined.
    """
    return (
        start_decoding(Tables(spark, data_dir).quote_topic, new_folder(spark, "quotes"))
        .wait()
        .result()
    )


DECODE_QUOTE_TOPIC_SQL = f"""
    SELECT msg_partition, msg_offset, event_time, stockid, {sql.BAR_COLUMNS} FROM ({sql.TOPIC_QUOTES})
"""


def decode_company_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw company topic into a typed table, preserving names and inline logos exactly."""
    job = start_decoding(
        Tables(spark, data_dir).company_topic, new_folder(spark, "companies")
    )
    return job.wait().result()


DECODE_COMPANY_TOPIC_SQL = f"""
    SELECT msg_partition, msg_offset, event_time, companyid, ticker, name, logo FROM ({sql.TOPIC_COMPANIES})
"""


def temp_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the decoded quote stream with the DataFrame API, then query it with SQL through a temp view.

    Returns the documents that the ingest job would store, before revisions are merged. As in that job,
    undecodable records and records without an id are quarantined.
    """
    output_dir = new_folder(spark, "statement")

    def start_view_query(quotes: Topic) -> StreamJob:
        register_views({"wanted_quotes": quotes}, streaming=True)
        statement = "SELECT stockid AS _id, ticker, date, open, high, low, close, volume FROM wanted_quotes"
        return start_appending(spark.sql(statement), output_dir)

    no_id_reason = when(col("stockid").isNull(), NO_ID)
    feed = Feed(
        Tables(spark, data_dir).quote_topic,
        wanted=date_matches(defaults.INGEST_DATES),
        fault=no_id_reason,
    )
    return (
        start_on_decoded(
            {"quotes": feed}, start_view_query, output_dir, group="statement"
        )
        .wait()
        .result()
    )


TEMP_VIEW_QUERY_SQL = f"""
    SELECT stockid AS _id, {sql.BAR_COLUMNS} FROM ({sql.TOPIC_QUOTES})
    WHERE date LIKE '%2023-06-2%' AND stockid IS NOT NULL
"""


def undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the undecodable records of both raw topics, with their raw bytes, for repair.

    Each record is listed once, with the reason ``bad_header``, ``unknown_schema`` or ``bad_body``.
    """
    tables = Tables(spark, data_dir)
    topics = {"quote_topic": tables.quote_topic, "company_topic": tables.company_topic}
    quarantined_df = quality.quarantine_undecodable(
        topics, new_folder(spark, "quarantine")
    )
    return quarantined_df.select(
        "source", *POSITION, "reason", length("msg_value").alias("value_bytes")
    )


UNDECODABLE_RECORDS_SQL = f"""
    SELECT DISTINCT source, msg_partition, msg_offset, reason, octet_length(msg_value)::INT AS value_bytes
    FROM (SELECT 'quote_topic' AS source, * FROM ({sql.QUOTE_RECORDS})
          UNION ALL BY NAME
          SELECT 'company_topic' AS source, * FROM ({sql.COMPANY_RECORDS}))
    WHERE reason IS NOT NULL
"""


def writer_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count and time range per topic and schema version, to show which are still in use.

    Schema ids missing from the registry are included with a null subject.
    """
    tables = Tables(spark, data_dir)
    raw_topics = {
        "quote_topic": tables.quote_topic.log.read(),
        "company_topic": tables.company_topic.log.read(),
    }
    return topic_health.summarize_schema_usage(raw_topics, tables.registry)


WRITER_SCHEMA_USAGE_SQL = """
    WITH headers AS (
        SELECT DISTINCT source, msg_partition, msg_offset, epoch_ms(epoch_us(msg_time) // 1000) AS time,
               ('0x' || hex(msg_value[2:5]))::BIGINT AS id
        FROM (SELECT 'quote_topic' AS source, * FROM quote_topic
              UNION ALL SELECT 'company_topic', * FROM company_topic)
        WHERE octet_length(msg_value) >= 5 AND hex(msg_value[1:1]) = '00'
    )
    SELECT source, id AS schema_id, subject, json_array_length(definition, '$.fields')::INT AS field_count,
           count(*) AS record_count, min(time) AS first_time, max(time) AS last_time
    FROM headers LEFT JOIN writer_schemas ON id::VARCHAR = writer_schemas.schema_id
    GROUP BY ALL
"""


def archive_quotes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the quote stream partitioned by trading month, and summarize each partition written.

    Quotes whose date has no valid month go to the ``unknown`` partition.
    """
    job = start_archive(
        Tables(spark, data_dir).quote_feed.stream(), new_folder(spark, "archive")
    )
    archive_df = job.wait().result()
    return archive_df.groupBy("year_month").agg(
        count("*").alias("row_count"),
        count_distinct("stockid").alias("id_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


ARCHIVE_QUOTES_BY_MONTH_SQL = f"""
    SELECT coalesce({sql.YEAR_MONTH}, 'unknown') AS year_month, count(*) AS row_count,
           count(DISTINCT stockid) AS id_count, min(event_time) AS first_time, max(event_time) AS last_time
    FROM quote_feed GROUP BY ALL
"""


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the quote stream, dropping broker redeliveries and producer resends.

    Records are duplicates if their event time and all quote fields match, regardless of partition and offset.
    """
    job = start_dropping_repeats(
        Tables(spark, data_dir).quote_feed.stream(), new_folder(spark, "distinct")
    )
    return job.wait().result()


STREAM_DROP_REPEATS_SQL = (
    f"SELECT DISTINCT event_time, stockid, {sql.BAR_COLUMNS} FROM quote_feed"
)


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid quotes to a table, quarantine the rest, and return each rejected row's rejection reason.

    ``quality.quote_rejection_reason`` defines the checks and their order. Invalid rows are not repaired.
    """
    quotes_df = Tables(spark, data_dir).quote_feed.read()
    output = quality.validate_and_write_quotes(
        quotes_df, new_folder(spark, "validated")
    )
    return output.quarantined().select(*POSITION, "stockid", "reason")


VALIDATE_QUOTES_SQL = f"""
    SELECT msg_partition, msg_offset, stockid, CASE
        WHEN coalesce(stockid, '') = '' THEN 'no_id'
        WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
        WHEN NOT {sql.IS_VALID_DATE} THEN 'bad_date'
        WHEN ({sql.IS_TRAINABLE}) IS NOT TRUE THEN 'missing_price'
        WHEN least(open, high, low, close) <= 0 THEN 'price_not_positive'
        WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range'
        WHEN volume < 0 THEN 'bad_volume' END AS reason
    FROM quote_feed WHERE reason IS NOT NULL
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and partition: the unread record count and the oldest unread event time."""
    tables = Tables(spark, data_dir)
    return topic_health.compute_consumer_lag(
        tables.quote_feed.read(), get_saved_offsets(tables.group_offsets)
    )


CONSUMER_LAG_SQL = """
    WITH records AS (
        SELECT DISTINCT msg_partition, msg_offset, event_time,
               unnest((SELECT list(DISTINCT consumer_group) FROM group_offsets)) AS consumer_group
        FROM quote_feed
    ), marked AS (
        SELECT *, next_offset IS NULL OR msg_offset >= next_offset AS unread
        FROM records LEFT JOIN group_offsets USING (consumer_group, msg_partition)
    )
    SELECT consumer_group, msg_partition, next_offset, max(msg_offset) AS last_offset,
           count(*) FILTER (unread) AS unread_records, min(event_time) FILTER (unread) AS oldest_unread
    FROM marked GROUP BY ALL
"""


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order record counts and lateness per partition, to help choose a watermark delay."""
    return topic_health.compute_lateness_by_partition(
        Tables(spark, data_dir).quote_feed.read()
    )


LATE_RECORD_REPORT_SQL = """
    WITH lateness AS (
        SELECT msg_partition, epoch_us(max(event_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset))
                              - epoch_us(event_time) AS micros
        FROM (SELECT DISTINCT msg_partition, msg_offset, event_time FROM quote_feed)
    )
    SELECT msg_partition, count(*) AS record_count, count(*) FILTER (micros > 0) AS out_of_order,
           count(*) FILTER (micros > 3600e6) AS over_hour, count(*) FILTER (micros > 86400e6) AS over_day,
           max(micros) // 1000 AS max_lateness_ms
    FROM lateness GROUP BY ALL
"""
