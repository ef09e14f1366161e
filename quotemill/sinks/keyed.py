"""Upsert sinks that insert new keys and overwrite existing ones."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, StructType

from quotemill.operators.latest import latest_per_key
from quotemill.schemas import ARRIVAL_ORDER, POSITION_FIELDS, QUOTE_STORE, build_schema
from quotemill.sinks.versions import VersionStore
from quotemill.sources.collections import MongoCollection
from quotemill.storage import SharedPath
from quotemill.workspace import empty_table, get_parallelism

DELETED = "_deleted"
BUCKET = "_bucket"
BUCKETS_PER_TASK = 4

# Changes are compacted once their read cost, in bytes, exceeds both the snapshot's and this minimum.
COMPACTION_FLOOR = 256 << 20

_BYTES_PER_OPENED_FILE = 1 << 20
_METADATA_FILE = "table.json"


class KeyedSink(Protocol):
    def upsert(self, df: DataFrame) -> None:
        """Upsert the latest row for each key. This operation is idempotent."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""


class KeyedTable:
    """A merge-on-read keyed table in plain Parquet, stored as a snapshot plus appended changes.

    Reads return the row with the greatest ``order`` values for each key. An upsert therefore only has to write its
    own rows, and upserts can be repeated, reordered or retried after a partial failure with the same result.
    A row with a null ``order`` ranks lowest. A row with ``DELETED`` set is a tombstone: it hides its key and is
    retained so that a replay cannot reinsert the key.

    With ``bucket_by``, rows are hash-partitioned on that column so that a job can read only the buckets its batch
    touches. The bucket count is derived from the session's parallelism when the table is created.

    Keys must not be null. Only one writer is supported at a time. See ``VersionStore`` for ``keep``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = ARRIVAL_ORDER,
        keep: int | None = 3,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.key = list(key)
        self.order = list(order)
        self.schema = build_schema(**{field.name: field.dataType for field in schema})
        self._stored_schema = build_schema(self.schema, **{DELETED: BooleanType()})
        self._snapshots = VersionStore(spark, path, keep)
        definition = {
            "key": self.key,
            "order": self.order,
            "schema": self.schema.jsonValue(),
        }
        layout = (
            {
                "bucket_by": bucket_by,
                "buckets": BUCKETS_PER_TASK * get_parallelism(spark),
            }
            if bucket_by
            else {}
        )
        metadata = (SharedPath(spark, path) / _METADATA_FILE).remembered(
            lambda: definition | layout
        )
        self._bucket_by = metadata.pop("bucket_by", None)
        self._n_buckets = metadata.pop("buckets", 1)
        if metadata != definition:
            raise ValueError(
                f"{path} holds a keyed table with other columns, key or order"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at ``path`` using its saved metadata."""
        metadata = (SharedPath(spark, path) / _METADATA_FILE).read_json()
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            metadata["key"],
            metadata["order"],
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        root = SharedPath(spark, path)
        return not root.is_file() and (root / _METADATA_FILE).exists()

    def is_new(self) -> bool:
        """Return True if no snapshot has been written yet."""
        return self._snapshots.latest() is None

    def start_from(self, df: DataFrame) -> KeyedTable:
        """Seed a new table from ``df``, which must have one row per key. No-op if a snapshot already exists."""
        if self.is_new():
            self.replace(df)
        return self

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``, which must have one row per key."""
        with self._snapshots.publishing(self._snapshots.next_number()) as path:
            self._append(df.to(self._stored_schema), path / "rows")

    def upsert(self, df: DataFrame, one_per_key: bool = False) -> None:
        """Upsert ``df``, matching columns by name and storing missing columns as null.

        Set ``one_per_key`` if the keys are already unique to skip the deduplication shuffle.
        """
        df = df.to(self._stored_schema)
        latest_df = df if one_per_key else self._winners(df)
        snapshot = self._snapshots.latest()
        if snapshot is None:
            self.replace(latest_df)
        elif _estimate_read_cost(snapshot.path / "changes") > max(
            _estimate_read_cost(snapshot.path / "rows"), COMPACTION_FLOOR
        ):
            self.replace(self._winners(*self._parts(), latest_df))
        else:
            self._append(latest_df, snapshot.path / "changes")

    def compact(self) -> None:
        """Compact the changes into a new snapshot so that reads become a plain scan."""
        self.replace(self._winners(*self._parts()))

    def bucket(self) -> Column:
        """Return an expression for a row's bucket id."""
        return pmod(xxhash64(self._bucket_by), lit(self._n_buckets)).cast("int")

    def buckets_of(self, df: DataFrame) -> list[int]:
        return [row[0] for row in df.select(self.bucket()).distinct().collect()]

    def read(
        self, with_deleted: bool = False, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table state, optionally pruned to ``buckets``. The result excludes later writes."""
        snapshot_df, *change_dfs = self._parts(buckets)
        current_df = (
            self._overlay(snapshot_df, *change_dfs) if change_dfs else snapshot_df
        )
        return (
            current_df
            if with_deleted
            else current_df.filter(~is_deleted()).drop(DELETED)
        )

    def _append(self, df: DataFrame, path: SharedPath) -> None:
        writer = df.write
        if self._bucket_by:
            # Rebalancing keeps the file count per bucket low while still splitting large buckets across tasks.
            writer = (
                df.withColumn(BUCKET, self.bucket())
                .hint("rebalance", BUCKET)
                .write.partitionBy(BUCKET)
            )
        writer.parquet(str(path), mode="append")

    def _parts(self, buckets: Collection[int] | None = None) -> list[DataFrame]:
        """Return the snapshot, followed by the changes if there are any."""
        latest = self._snapshots.latest()
        if latest is None:
            return [empty_table(self.spark, self._stored_schema)]
        paths = [
            latest.path / "rows",
            *filter(SharedPath.exists, [latest.path / "changes"]),
        ]
        reader = self.spark.read.schema(
            build_schema(self._stored_schema, **{BUCKET: IntegerType()})
        )
        bucket_filter = (
            lit(True) if buckets is None else col(BUCKET).isin(list(buckets))
        )
        return [
            reader.parquet(str(path)).filter(bucket_filter).drop(BUCKET)
            for path in paths
        ]

    def _winners(self, *dfs: DataFrame) -> DataFrame:
        return latest_per_key(reduce(DataFrame.unionByName, dfs), self.key, self.order)

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the changes with the snapshot.

        Uses anti-joins rather than aggregating both inputs so that filters push down to the snapshot scan.
        """
        old_df = snapshot_df.alias("old")
        new_df = self._winners(changes_df).alias("new")
        keys_match = [col(f"old.{name}") == col(f"new.{name}") for name in self.key]
        old_rank, new_rank = (
            struct(*[f"{side}.{name}" for name in self.order])
            for side in ("old", "new")
        )
        ranked_old_df = old_df.filter(col(self.order[0]).isNotNull())
        unchanged_df = old_df.join(
            changes_df.alias("new"), [*keys_match, new_rank >= old_rank], "left_anti"
        )
        return unchanged_df.unionByName(
            new_df.join(ranked_old_df, [*keys_match, old_rank > new_rank], "left_anti")
        )


def _estimate_read_cost(path: SharedPath) -> int:
    size_bytes, file_count = path.usage()
    return size_bytes + file_count * _BYTES_PER_OPENED_FILE


def is_deleted() -> Column:
    return col(DELETED).eqNullSafe(True)


def quote_table(
    spark: SparkSession,
    path: str,
    audit_schema: StructType | None = None,
    keep: int | None = 3,
) -> KeyedTable:
    """Return the keyed quote table: eight quote columns, the log position and any ``audit_schema`` columns."""
    schema = build_schema(QUOTE_STORE, POSITION_FIELDS, audit_schema or StructType())
    return KeyedTable(spark, path, schema, ["_id"], ARRIVAL_ORDER, keep)


@dataclass(frozen=True)
class MongoSink:
    """Upserts by ``_id`` into a MongoDB collection.

    Documents do not store a log position, so batches must be written in arrival order, as Kafka delivers them.
    """

    collection: MongoCollection

    def upsert(self, df: DataFrame) -> None:
        if DELETED in df.columns:
            raise ValueError(
                "The MongoDB connector cannot delete documents; use a KeyedTable"
            )
        latest_df = latest_per_key(df, ["_id"]).select(*self.collection.schema.names)
        upsert_options = {
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
        }
        latest_df.write.format("mongodb").options(
            **self.collection.connection(), **upsert_options
        ).save(mode="append")

    def read(self) -> DataFrame:
        return self.collection.read()
