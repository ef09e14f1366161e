"""Streaming upserts from a topic into a keyed collection, keeping the latest record per id by arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_validate_utf8, when
from pyspark.sql.types import StringType

from quotemill import defaults
from quotemill.functions.dates import date_matches
from quotemill.schemas import POSITION, QUOTE, QUOTE_STORE, build_schema
from quotemill.sinks.keyed import DELETED, KeyedSink, KeyedTable
from quotemill.sinks.quarantine import Quarantine
from quotemill.sources.logs import EARLIEST, StartPosition
from quotemill.sources.topics import Topic
from quotemill.streaming.runtime import (
    LiteralColumns,
    StreamJob,
    with_literal_columns,
    start_validated_upserts,
)
from quotemill.workspace import materialize

NO_ID = "no_id"


def start_ingest(
    quotes: Topic,
    target: KeyedSink,
    folder: str,
    *,
    date_pattern: str | None = defaults.INGEST_DATES,
    start: StartPosition = EARLIEST,
    group: str = defaults.INGEST_GROUP,
    deletes: bool = False,
    stamp: LiteralColumns | None = None,
    every: str | None = None,
) -> StreamJob:
    """Upsert quotes matching ``date_pattern`` into ``target``, using ``stockid`` as ``_id``.

    If ``deletes`` is set, a tombstone deletes the id in its message key. Tombstones have no date, so they bypass
    the date filter. Undecodable records and matching records without an id are quarantined in their raw form.
    """
    changes = _build_changes(
        quotes, quotes.log.stream(start, folder, group), date_pattern, deletes
    )
    return start_validated_upserts(
        with_literal_columns(changes, stamp), target, folder, every
    )


def ingest_quarantine(quotes: Topic, folder: str) -> Quarantine:
    """Return the quarantine for the ingest job in ``folder``."""
    return Quarantine(
        quotes.log.spark,
        f"{folder}/quarantine",
        build_schema(quotes.log.schema, reason=StringType()),
    )


def recover_quarantined(
    quarantine: Quarantine,
    quotes: Topic,
    target: KeyedTable,
    *,
    date_pattern: str | None = defaults.INGEST_DATES,
    stamp: LiteralColumns | None = None,
) -> DataFrame:
    """Reprocess undecodable records with the current ``quotes`` decoder and return those released from quarantine.

    The topic's log is not read. Records keep their original log position, so they never overwrite a later revision.
    Every record that now decodes is released, unless it matches ``date_pattern`` and has no id. The ingest job must
    be stopped during recovery. Recovery is idempotent and can be rerun after an interruption.
    """
    with quarantine.recovering() as recovery:
        undecodable_df = recovery.records.filter(col("reason") != NO_ID).drop("reason")
        changes = materialize(
            with_literal_columns(
                _build_changes(quotes, undecodable_df, date_pattern, deletes=False),
                stamp,
            )
        )
        target.upsert(changes.filter(col("fault").isNull()).drop("fault"))
        invalid_df = changes.filter(col("fault").isNotNull()).select("fault.*")
        recovery.keep(
            invalid_df.unionByName(recovery.records.filter(col("reason") == NO_ID))
        )
        return recovery.release(
            undecodable_df.join(invalid_df, list(POSITION), "anti").distinct()
        )


def start_company_directory(
    companies: DataFrame, folder: str, *, every: str | None = None
) -> StreamJob:
    """Maintain the latest record per company id. Records without an id are quarantined."""
    fault = when(
        col("companyid").isNull(),
        struct(*companies.columns, lit(NO_ID).alias("reason")),
    )
    changes = companies.withColumn("fault", fault).withColumnRenamed(
        "event_time", "updated_at"
    )
    table = KeyedTable(
        changes.sparkSession,
        f"{folder}/output",
        changes.drop("fault").schema,
        ["companyid"],
    )
    return start_validated_upserts(changes, table, folder, every)


def _build_changes(
    quotes: Topic, raw_df: DataFrame, date_pattern: str | None, deletes: bool
) -> DataFrame:
    """Decode and filter raw records into upserts and deletes. Invalid records get a non-null ``fault``."""
    raw_columns = quotes.log.schema.names
    is_tombstone = col("tombstone")
    is_undecodable = col("reason").isNotNull()
    predicate = when(is_tombstone, deletes).otherwise(
        is_undecodable | date_matches(date_pattern)
    )
    decoded_df = quotes.decode(raw_df).filter(predicate)
    if deletes and "msg_key" in raw_columns:
        deleted_id = try_validate_utf8(col("msg_key").cast("string"))
        decoded_df = decoded_df.withColumn(
            "stockid", when(is_tombstone, deleted_id).otherwise(col("stockid"))
        )

    reason = coalesce("reason", when(col("stockid").isNull(), NO_ID))
    return decoded_df.select(
        *[
            col(field).alias(column)
            for field, column in zip(QUOTE, QUOTE_STORE.names, strict=True)
        ],
        *POSITION,
        *([is_tombstone.alias(DELETED)] if deletes else []),
        when(reason.isNotNull(), struct(*raw_columns, reason.alias("reason"))).alias(
            "fault"
        ),
    )
