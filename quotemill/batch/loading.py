"""Bulk loads into the keyed quote collection.

Each load computes the full new table and publishes it as a single snapshot. A load that fails midway leaves the
table unchanged and is safe to retry. A new table is seeded from ``initial``, which is never modified.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.types import StringType

from quotemill.operators.latest import last_row, latest_per_key
from quotemill.schemas import BAR, LEGACY_FIELDS, POSITION, build_schema
from quotemill.sinks.keyed import KeyedTable, is_deleted
from quotemill.sinks.screened import ValidatedOutput
from quotemill.sinks.versions import VersionStore
from quotemill.sources.collections import parse_legacy

# Optional audit columns that record how the last load affected each row.
OUTCOME_AUDIT_SCHEMA = build_schema(outcome=StringType())
ORIGIN_AUDIT_SCHEMA = build_schema(origin=StringType())


@dataclass(frozen=True)
class LoadResult:
    """The table as read back after a load, and the quarantined input rows with their rejection reasons."""

    table: DataFrame
    quarantined: DataFrame


def backfill(
    quotes: DataFrame,
    target: KeyedTable,
    output_dir: str,
    initial: DataFrame | None = None,
) -> LoadResult:
    """Upsert a quote history into ``target``, keeping the latest record per id by arrival order.

    Each row's ``outcome`` is ``inserted`` (source only), ``kept`` (target only) or ``replaced`` (id in both).
    """
    rejected = quotes.filter(col("stockid").isNull()).withColumn("reason", lit("no_id"))
    run_store = VersionStore(target.spark, output_dir)
    run_store.write_once(run_store.next_number(), rejected)

    updates = quotes.filter(col("stockid").isNotNull()).select(
        col("stockid").alias("_id"), *BAR, *POSITION
    )
    existing = _read_existing_rows(target, initial).withColumn(
        "_was_stored", ~is_deleted()
    )
    merged = latest_per_key(
        existing.unionByName(updates, allowMissingColumns=True),
        target.key,
        _in_table=bool_or("_was_stored"),
        _in_history=bool_or(col("_was_stored").isNull()),
    )
    outcome = (
        when(~col("_in_history"), "kept")
        .when(col("_in_table"), "replaced")
        .otherwise("inserted")
    )
    target.replace(merged.withColumn("outcome", outcome))
    return LoadResult(target.read(), run_store.read_latest(rejected.schema))


def migrate_legacy(
    documents: DataFrame,
    target: KeyedTable,
    output_dir: str,
    initial: DataFrame | None = None,
) -> LoadResult:
    """Insert the latest legacy document for each id that has never been in ``target``. Existing rows are unchanged.

    Each row's ``origin`` is ``legacy`` if this load inserted it, and ``store`` otherwise.
    """
    reason = when(~col("valid"), "invalid_body").when(col("id").isNull(), "no_id")
    parsed = parse_legacy(documents).withColumn("reason", reason)
    run_store = VersionStore(target.spark, output_dir)
    with run_store.publishing(run_store.next_number()) as path:
        validated = ValidatedOutput(
            parsed, f"{path}/rows", ["doc_key", *LEGACY_FIELDS.names], documents.columns
        )
        validated.write()

    fields = [name for name in LEGACY_FIELDS.names if name != "id"]
    latest = (
        validated.accepted()
        .groupBy(col("id").alias("_id"))
        .agg(last_row(fields, ["doc_key"]).alias("bar"))
    )
    existing = _read_existing_rows(target, initial).withColumn("origin", lit("store"))
    inserts = latest.select("_id", "bar.*", lit("legacy").alias("origin")).join(
        existing, "_id", "left_anti"
    )
    target.replace(existing.unionByName(inserts, allowMissingColumns=True))
    return LoadResult(target.read(), validated.quarantined())


def _read_existing_rows(target: KeyedTable, initial: DataFrame | None) -> DataFrame:
    existing = target.read(with_deleted=True)
    return (
        initial.to(existing.schema)
        if initial is not None and target.is_new()
        else existing
    )
