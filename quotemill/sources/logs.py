"""Partitioned, append-only logs of records: a Kafka topic, or Parquet files captured from one."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
)
from pyspark.sql.types import StructType

from quotemill.schemas import GROUP_OFFSETS, RAW_TOPIC
from quotemill.storage import SharedPath
from quotemill.workspace import (
    collect_at_most,
    materialize,
    small_table,
    get_parallelism,
)

MAX_PARTITIONS = 100_000
BATCH_BYTES_PER_TASK = 1 << 30
BATCH_RECORDS_PER_TASK = 2_000_000

_GROUP_FILE = "group.json"


@dataclass(frozen=True)
class StartPosition:
    """Starting offsets for a job without a checkpoint: ``earliest`` or ``latest``.

    ``next_offsets`` pins ``latest`` to an explicit starting offset per partition. Unlisted partitions are treated
    as new and read from the beginning. Defaults to the log's end offsets when the job first starts.
    """

    position: str = "earliest"
    next_offsets: Mapping[int, int] | None = None

    def __post_init__(self) -> None:
        if self.position not in ("earliest", "latest"):
            raise ValueError(
                f"The start position is earliest or latest, not {self.position!r}"
            )
        if self.position == "earliest" and self.next_offsets is not None:
            raise ValueError("Offsets can only be given for the latest position")


EARLIEST = StartPosition("earliest")
LATEST = StartPosition("latest")


class Log(Protocol):
    spark: SparkSession
    schema: StructType

    def read(self) -> DataFrame:
        """Read all records currently in the log."""

    def stream(
        self,
        start: StartPosition = EARLIEST,
        job_folder: str | None = None,
        group: str | None = None,
    ) -> DataFrame:
        """Stream records from ``start`` for a consumer ``group``. Both persist in the job folder across restarts."""

    def next_offsets(self, job_folder: str, batch_id: int) -> dict[int, int]:
        """Return each partition's highest consumed offset plus one after a batch. The job must read only this log."""


@dataclass(frozen=True)
class FileLog:
    """A log backed by a Parquet file or an append-only folder. ``options`` are passed to the stream reader."""

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: RAW_TOPIC)
    options: Mapping[str, str | int] = field(default_factory=dict)
    known_extents: DataFrame | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(
        self,
        start: StartPosition = EARLIEST,
        job_folder: str | None = None,
        group: str | None = None,
    ) -> DataFrame:
        _claim_job_folder(self.spark, job_folder, group)
        options = dict(self.options)
        if "maxFilesPerTrigger" not in options:
            # Split a large backlog into micro-batches so that a failure only replays one of them.
            options.setdefault(
                "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * get_parallelism(self.spark)
            )
        records = (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self._watched_path())
        )
        if start.position == "earliest":
            return records
        offsets = (
            self._first_seen_ends(job_folder)
            if start.next_offsets is None
            else start.next_offsets
        )
        return records.filter(is_unread(offsets))

    def next_offsets(self, job_folder: str, batch_id: int) -> dict[int, int]:
        offset_ranges = (
            self.extents() if self.known_extents is None else self.known_extents
        )
        consumed_ranges = offset_ranges.join(
            self._files_read(job_folder, batch_id), "file", "semi"
        )
        return collect_by_partition(consumed_ranges, F.max("last_offset") + 1)

    def measured(self) -> FileLog:
        """Return a copy with offset ranges materialized for reuse across jobs. The ranges omit files added later."""
        return replace(self, known_extents=materialize(self.extents()))

    def extents(self) -> DataFrame:
        """Return the ``first_offset`` and ``last_offset`` per partition for each ``file`` currently in the log."""
        grouped = self.read().groupBy(
            _strip_scheme(col("_metadata.file_path")).alias("file"), "msg_partition"
        )
        return grouped.agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )

    def first_unread(
        self, offset_ranges: DataFrame, job_folder: str, batch_id: int
    ) -> dict[int, int]:
        """Return the lowest unread offset in ``offset_ranges`` after a batch, for each partition that has one."""
        return collect_by_partition(
            offset_ranges.join(self._files_read(job_folder, batch_id), "file", "anti"),
            F.min("first_offset"),
        )

    def _files_read(self, job_folder: str, batch_id: int) -> DataFrame:
        source_log = self.spark.read.schema("path STRING, batchId BIGINT").json(
            f"{job_folder}/checkpoint/sources/0"
        )
        consumed_files = source_log.filter(
            col("batchId")
            <= _read_batch_end_offsets(self.spark, job_folder, batch_id)["logOffset"]
        )
        return consumed_files.select(_strip_scheme(col("path")).alias("file"))

    def _watched_path(self) -> str:
        """Return the source path. The stream reader requires a folder or a glob, so a single file becomes a glob."""
        if not SharedPath(self.spark, self.path).is_file():
            return self.path
        folder, slash, name = self.path.rpartition("/")
        return f"{folder}{slash}{{{name}}}"

    def _first_seen_ends(self, job_folder: str | None) -> dict[int, int]:
        if job_folder is None:
            raise ValueError(
                "Starting at the latest offsets needs a job folder to remember them in"
            )
        offsets_file = SharedPath(self.spark, job_folder) / "start.json"
        return dict(
            offsets_file.remembered(
                lambda: list(
                    collect_by_partition(self.read(), F.max("msg_offset") + 1).items()
                )
            )
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic, read through Spark's Kafka connector. ``options`` are passed to the connector."""

    spark: SparkSession
    servers: str
    topic: str
    group_prefix: str = "quotemill"
    options: Mapping[str, str | int] = field(default_factory=dict)
    schema: ClassVar[StructType] = RAW_TOPIC

    def read(self) -> DataFrame:
        return self._load(
            self.spark.read, self.group_prefix, startingOffsets="earliest"
        )

    def stream(
        self,
        start: StartPosition = EARLIEST,
        job_folder: str | None = None,
        group: str | None = None,
    ) -> DataFrame:
        """Stream the topic. The connector checkpoints its own start. Explicit offsets must cover every partition."""
        _claim_job_folder(self.spark, job_folder, group)
        offsets = (
            start.position
            if start.next_offsets is None
            else json.dumps({self.topic: dict(start.next_offsets)})
        )
        return self._load(
            self.spark.readStream,
            f"{self.group_prefix}-{group}" if group else self.group_prefix,
            startingOffsets=offsets,
            maxOffsetsPerTrigger=BATCH_RECORDS_PER_TASK * get_parallelism(self.spark),
        )

    def next_offsets(self, job_folder: str, batch_id: int) -> dict[int, int]:
        end_offsets = _read_batch_end_offsets(self.spark, job_folder, batch_id).get(
            self.topic, {}
        )
        return {int(partition): offset for partition, offset in end_offsets.items()}

    def _load(
        self, reader, group_id_prefix: str, **reader_options: str | int
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "groupIdPrefix": group_id_prefix,
            **reader_options,
            # Otherwise Spark runs one task per Kafka partition, even if partitions are few or skewed.
            "minPartitions": get_parallelism(self.spark),
            **self.options,
        }
        return (
            reader.format("kafka")
            .options(**options)
            .load()
            .select(
                col("partition").cast("long").alias("msg_partition"),
                col("offset").alias("msg_offset"),
                col("timestamp").alias("msg_time"),
                col("key").alias("msg_key"),
                col("value").alias("msg_value"),
            )
        )


def get_saved_offsets(group_offsets: DataFrame) -> dict[str, dict[int, int]]:
    """Return each consumer group's first unread offset per partition."""
    offsets_by_group = {}
    for row in collect_at_most(group_offsets, MAX_PARTITIONS, "saved offsets"):
        offsets_by_group.setdefault(row.consumer_group, {})[
            row.msg_partition
        ] = row.next_offset
    return offsets_by_group


def get_committed_offsets(log: Log, job_folder: str) -> DataFrame:
    """Return the job's committed offsets and consumer group as ``GROUP_OFFSETS`` rows."""
    folder = SharedPath(log.spark, job_folder)
    batch_ids = [
        int(name)
        for name in (folder / "checkpoint/commits").matches("[0-9]*")
        if name.isdigit()
    ]
    offsets = log.next_offsets(str(job_folder), max(batch_ids)) if batch_ids else {}
    group = (folder / _GROUP_FILE).read_json()
    return small_table(
        log.spark, [(group, *position) for position in offsets.items()], GROUP_OFFSETS
    )


def collect_by_partition(records: DataFrame, agg_expr: Column) -> dict:
    """Aggregate records by log partition and collect the results to the driver."""
    return dict(
        collect_at_most(
            records.groupBy("msg_partition").agg(agg_expr), MAX_PARTITIONS, "partitions"
        )
    )


def lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up a record's partition in ``values``, returning null if it is missing."""
    entries = [lit(number).cast("long") for entry in values.items() for number in entry]
    return try_element_at(create_map(*entries).cast("map<long, long>"), "msg_partition")


def is_unread(next_offsets: Mapping[int, int]) -> Column:
    """Return whether a record is at or after its partition's next offset. Always true for unlisted partitions."""
    if not next_offsets:
        return lit(True)
    offset = col("msg_offset")
    is_new_partition = ~col("msg_partition").isin(*next_offsets)
    # The first predicate is implied by the second, but can be pushed down to Parquet to skip the backlog.
    return (is_new_partition | (offset >= min(next_offsets.values()))) & coalesce(
        offset >= lookup_by_partition(next_offsets), lit(True)
    )


def _claim_job_folder(
    spark: SparkSession, job_folder: str | None, group: str | None
) -> None:
    """Bind the job folder to one consumer group so that no other group can advance its checkpoint."""
    if job_folder is not None and group is not None:
        owner = (SharedPath(spark, job_folder) / _GROUP_FILE).remembered(lambda: group)
        if owner != group:
            raise ValueError(
                f"{job_folder} holds the progress of consumer group {owner!r}, not of {group!r}"
            )


def _read_batch_end_offsets(
    spark: SparkSession, job_folder: str, batch_id: int
) -> dict:
    """Parse a batch's offset log: a version line, a metadata line, then one JSON line of end offsets per source."""
    _, _, *sources = (
        (SharedPath(spark, job_folder) / f"checkpoint/offsets/{batch_id}")
        .read_text()
        .splitlines()
    )
    if len(sources) != 1:
        raise ValueError(
            f"The job in {job_folder} reads {len(sources)} sources, not one"
        )
    return json.loads(sources[0])


def _strip_scheme(path: Column) -> Column:
    return regexp_replace(path, "^[a-z0-9]+:/+", "")
