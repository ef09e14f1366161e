"""Queries that load, read and audit the quote collections. None of them modifies the exported tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill import defaults
from quotemill.batch import loading, quality, revisions
from quotemill.plans import sql_parts as sql
from quotemill.schemas import LEGACY_FIELDS, QUOTE_STORE
from quotemill.sinks.files import write_table
from quotemill.sinks.keyed import quote_table
from quotemill.sources.collections import parse_legacy, preview
from quotemill.sources.tables import Tables
from quotemill.streaming.ingest import start_ingest
from quotemill.streaming.replay import simulate_replay
from quotemill.workspace import new_folder


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quotes dated 20 to 29 June 2023 from the raw topic into a copy of the keyed collection.

    The last record to arrive for each id is inserted or replaces the whole row. Other rows are unchanged,
    and nothing is deleted.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "ingest")
    target = quote_table(spark, f"{output_dir}/table").start_from(tables.quote_store)
    stored_df = start_ingest(tables.quote_topic, target, output_dir).wait().result()
    return stored_df.select("_id", "ticker", "date", "close")


INGEST_QUOTES_SQL = f"SELECT _id, ticker, date, close FROM ({sql.INGESTED_STORE})"


def ingest_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw topic as a changelog to a copy of the keyed collection, with no date filter.

    A tombstone deletes the row for its key, and a later record reinserts it.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "mirror")
    target = quote_table(spark, f"{output_dir}/table").start_from(tables.quote_store)
    job = start_ingest(
        tables.quote_topic, target, output_dir, date_pattern=None, deletes=True
    )
    return job.wait().result().select(*QUOTE_STORE.names)


INGEST_WITH_DELETES_SQL = f"""
    WITH changes AS (
        SELECT *, CASE WHEN msg_value IS NULL THEN decode(msg_key) ELSE stockid END AS _id
        FROM ({sql.QUOTE_RECORDS})
    ), winners AS ({sql.latest_per_key_sql("changes", "_id")})
    SELECT _id, {sql.BAR_COLUMNS} FROM winners WHERE msg_value IS NOT NULL
    UNION ALL
    SELECT _id, {sql.BAR_COLUMNS} FROM quote_store ANTI JOIN winners USING (_id)
"""


def ingest_replay_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that replay is idempotent by ingesting the stream twice into one copy of the keyed collection.

    Returns one row of counts per pass. The second pass must not insert or change any rows.
    """
    tables = Tables(spark, data_dir)
    return simulate_replay(
        tables.quote_feed, tables.quote_store, new_folder(spark, "replay")
    )


INGEST_REPLAY_FROM_START_SQL = f"""
    WITH kept AS (SELECT * FROM quote_feed WHERE date LIKE '%2023-06-2%' AND stockid IS NOT NULL),
    winners AS (SELECT stockid AS _id, ({sql.BAR_COLUMNS}) AS new FROM ({sql.latest_per_key_sql("kept", "stockid")})),
    first_pass AS (
        SELECT (SELECT count(*) FROM kept) AS kept_rows, count(*) FILTER (old IS NULL) AS inserted,
               count(old) FILTER (old IS DISTINCT FROM new) AS changed,
               count(*) FILTER (old IS NOT DISTINCT FROM new) AS unchanged,
               (SELECT count(*) FROM quote_store) + inserted AS target_rows
        FROM winners LEFT JOIN (SELECT _id, ({sql.BAR_COLUMNS}) AS old FROM quote_store) USING (_id)
    )
    SELECT 1 AS pass_no, * FROM first_pass
    UNION ALL
    SELECT 2, kept_rows, 0, 0, inserted + changed + unchanged, target_rows FROM first_pass
"""


def backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the keyed collection from the full quote history in one batch.

    ``outcome`` indicates whether a row was ``inserted``, ``replaced`` or ``kept``.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "backfill")
    target = quote_table(spark, f"{output_dir}/table", loading.OUTCOME_AUDIT_SCHEMA)
    result = loading.backfill(
        tables.quote_feed.read(), target, f"{output_dir}/runs", tables.quote_store
    )
    return result.table.select(*QUOTE_STORE.names, "outcome")


BACKFILL_UPSERT_SQL = f"""
    WITH winners AS ({sql.latest_per_key_sql("quote_feed", "stockid")})
    SELECT stockid AS _id, {sql.BAR_COLUMNS},
           CASE WHEN stockid IN (SELECT _id FROM quote_store) THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM winners
    UNION ALL
    SELECT _id, {sql.BAR_COLUMNS}, 'kept' FROM quote_store ANTI JOIN winners ON _id = stockid
"""


def keyed_collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document in the keyed collection with its eight declared fields."""
    return Tables(spark, data_dir).quote_store


KEYED_COLLECTION_SCAN_SQL = f"SELECT _id, {sql.BAR_COLUMNS} FROM quote_store"


def legacy_collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy collection export into typed columns, one row per document.

    A price that is not a JSON number becomes null. If the body is not a JSON object, all parsed fields are null.
    """
    return parse_legacy(Tables(spark, data_dir).legacy_docs).select(
        "doc_key", *LEGACY_FIELDS.names
    )


_JSON_PRICES = ", ".join(
    f"CASE WHEN json_type(doc, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
    f"THEN (doc ->> '$.{name}')::DOUBLE END AS {name}"
    for name in ("open", "high", "low", "close")
)
LEGACY_COLLECTION_SCAN_SQL = f"""
    SELECT doc_key, doc ->> '$.id' AS id, doc ->> '$.ticker' AS ticker, doc ->> '$.date' AS date,
           {_JSON_PRICES}
    FROM (SELECT doc_key, CASE WHEN json_valid(body) THEN body END AS doc FROM legacy_docs)
"""


def preview_legacy_quotes(
    spark: SparkSession, data_dir: str, limit: int = defaults.PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``limit`` arbitrary parsed documents from the legacy collection."""
    return preview(parse_legacy(Tables(spark, data_dir).legacy_docs), limit)


def legacy_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the legacy documents to show what data a migration would lose.

    ``is_lost`` flags values of undeclared fields and non-numeric prices.
    """
    return quality.profile_legacy_fields(Tables(spark, data_dir).legacy_docs)


LEGACY_FIELD_INVENTORY_SQL = """
    WITH fields AS (
        SELECT unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
        FROM (SELECT CASE WHEN json_valid(body) THEN body END AS doc FROM legacy_docs)
    )
    SELECT field,
           CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
           count(*) AS occurrences,
           CASE WHEN json_type = 'null' OR field IN ('id', 'ticker', 'date') THEN false
                WHEN field IN ('open', 'high', 'low', 'close') THEN json_type <> 'number' ELSE true END AS is_lost
    FROM fields GROUP BY field, json_type
"""


def migrate_legacy_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy collection into a copy of the keyed collection, inserting only missing ids.

    The latest document per id is inserted with a null volume. ``origin`` distinguishes migrated from existing rows.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "migration")
    target = quote_table(spark, f"{output_dir}/table", loading.ORIGIN_AUDIT_SCHEMA)
    result = loading.migrate_legacy(
        tables.legacy_docs, target, f"{output_dir}/runs", tables.quote_store
    )
    return result.table.select(*QUOTE_STORE.names, "origin")


MIGRATE_LEGACY_QUOTES_SQL = f"""
    SELECT _id, {sql.BAR_COLUMNS}, 'store' AS origin FROM quote_store
    UNION ALL
    SELECT id, ticker, date, open, high, low, close, NULL, 'legacy'
    FROM ({LEGACY_COLLECTION_SCAN_SQL}) ANTI JOIN quote_store ON _id = id
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_key DESC) = 1
"""


def latest_quote_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and the revision count for each id."""
    return revisions.get_latest_quotes(Tables(spark, data_dir).quote_feed.read())


LATEST_QUOTE_PER_ID_SQL = f"""
    SELECT stockid, {sql.BAR_COLUMNS}, revisions
    FROM ({sql.latest_per_key_sql("quote_feed", "stockid")})
    JOIN (SELECT stockid, count(DISTINCT (msg_partition, msg_offset)) AS revisions FROM quote_feed GROUP BY ALL)
    USING (stockid)
"""


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that last-write-wins leaves stale because an older revision arrived after a newer one."""
    return revisions.find_stale_overwrites(Tables(spark, data_dir).quote_feed.read())


STALE_OVERWRITES_SQL = f"""
    WITH records AS (SELECT *, ({sql.BAR_COLUMNS}) AS bar FROM quote_feed), newest AS (
        SELECT * FROM records
        QUALIFY row_number() OVER (PARTITION BY stockid ORDER BY event_time DESC, {sql.NEWEST_FIRST}) = 1
    )
    SELECT stockid, if(s.msg_partition = n.msg_partition, 'late_record', 'partition_change') AS cause,
           s.event_time AS stored_time, s.close AS stored_close, n.event_time AS newest_time, n.close AS newest_close
    FROM ({sql.latest_per_key_sql("records", "stockid")}) s JOIN newest n USING (stockid)
    WHERE s.event_time < n.event_time AND s.bar IS DISTINCT FROM n.bar
"""


def quotes_as_of_time(
    spark: SparkSession, data_dir: str, time: str = "2024-01-11 06:00:00"
) -> DataFrame:
    """Return a point-in-time snapshot: each bar's latest revision by event time as of ``time``.

    ``close_revised`` flags bars whose final close differs from the close at that time.
    """
    return revisions.get_quotes_as_of(Tables(spark, data_dir).quote_feed.read(), time)


QUOTES_AS_OF_TIME_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER newest AS age, first_value(close) OVER newest AS final_close
        FROM quote_feed WHERE stockid IS NOT NULL
        WINDOW newest AS (PARTITION BY stockid ORDER BY event_time DESC, {sql.NEWEST_FIRST})
    )
    SELECT stockid, event_time, {sql.BAR_COLUMNS}, close IS DISTINCT FROM final_close AS close_revised
    FROM ranked WHERE event_time <= TIMESTAMP '2024-01-11 06:00:00'
    QUALIFY age = min(age) OVER (PARTITION BY stockid)
"""


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit log of the changes to each stored close.

    Each record is classified as ``insert``, ``update`` or ``none`` against its id's previous record or stored row.
    """
    tables = Tables(spark, data_dir)
    change_log_df = revisions.build_change_log(
        tables.quote_feed.read(), tables.quote_store
    )
    return write_table(change_log_df, new_folder(spark, "change-log"))


UPSERT_CHANGE_LOG_SQL = f"""
    WITH records AS (
        SELECT DISTINCT msg_partition, msg_offset, stockid, struct_pack({sql.BAR_COLUMNS}) AS new
        FROM quote_feed WHERE stockid IS NOT NULL
    ), steps AS (
        SELECT *, coalesce(lag(new) OVER (PARTITION BY stockid ORDER BY msg_offset, msg_partition), kept) AS old
        FROM records
        LEFT JOIN (SELECT _id, struct_pack({sql.BAR_COLUMNS}) AS kept FROM quote_store) ON _id = stockid
    )
    SELECT msg_partition, msg_offset, stockid,
           CASE WHEN old IS NULL THEN 'insert' WHEN old IS DISTINCT FROM new THEN 'update' ELSE 'none' END AS effect,
           old['close'] AS old_close, new['close'] AS new_close
    FROM steps
"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the keyed collection against the latest record per id in the quote stream.

    Mismatched ids are ``missing``, ``extra`` or ``different``. For ``different``, the differing columns are listed.
    """
    tables = Tables(spark, data_dir)
    return revisions.reconcile(tables.quote_feed.read(), tables.quote_store)


_DIFFERING = ", ".join(
    f"CASE WHEN f.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in sql.BAR_COLUMNS.split(", ")
)
STORE_RECONCILIATION_SQL = f"""
    SELECT coalesce(s._id, stockid) AS _id,
           CASE WHEN s._id IS NULL THEN 'missing' WHEN stockid IS NULL THEN 'extra' ELSE 'different' END AS status,
           CASE WHEN status = 'different' THEN concat_ws(',', {_DIFFERING}) END AS differing_columns,
           f.close AS feed_close, s.close AS store_close
    FROM ({sql.latest_per_key_sql("quote_feed", "stockid")}) f FULL JOIN quote_store s ON s._id = stockid
    WHERE differing_columns IS DISTINCT FROM ''
"""
