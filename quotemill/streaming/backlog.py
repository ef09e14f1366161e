"""Deliver a backlog to a job in offset order, regardless of how its files are split into micro-batches.

Each file's offset ranges are computed at the start of a run, so each partition's lowest unread offset is known after
every batch. Records below that offset are *ready*. The rest are written once to a buffer for a later batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from quotemill.sinks.versions import VersionStore
from quotemill.sources.logs import collect_by_partition, is_unread, lookup_by_partition
from quotemill.sources.topics import Topic
from quotemill.storage import OwnedFolder, SharedPath
from quotemill.streaming.runtime import start_batches
from quotemill.workspace import materialize


class OrderedBatch(NamedTuple):
    """The ``records`` that are ready in batch ``number``, and the partitions whose backlog is ``unfinished``.

    ``is_behind`` flags a record if an earlier batch delivered the same or a higher offset for its partition.
    """

    number: int
    records: DataFrame
    unfinished: frozenset[int]


def start_in_order(
    topic: Topic,
    transform: Callable[[DataFrame], DataFrame],
    handler: Callable[[OrderedBatch], None],
    folder: str,
    every: str | None,
    across_partitions: bool = False,
) -> StreamingQuery:
    """Apply ``transform`` to a file-backed typed topic and pass the rows to ``handler`` in per-partition offset order.

    With ``across_partitions``, records are ordered globally by offset and then partition. After a failure,
    the last batch may be redelivered to ``handler`` with the same records.
    """
    spark, log = topic.log.spark, topic.log
    records = transform(topic.stream())
    offset_ranges = materialize(log.extents())
    plan_store = VersionStore(spark, f"{folder}/turns", keep=3)
    buffer_folders: list[OwnedFolder] = []

    def plan_batch(batch: DataFrame, batch_id: int) -> None:
        last_plan = plan_store.latest()
        prev_progress = (
            _Progress.load(last_plan.path / "after.json") if last_plan else _Progress()
        )
        unread_offsets = log.first_unread(offset_ranges, folder, batch_id)
        next_offsets = prev_progress.next_offsets | collect_by_partition(
            get_ready_records(batch, prev_progress, unread_offsets).filter(
                "NOT is_behind"
            ),
            _next_offset(),
        )
        buffer_paths = []
        if unread_offsets:
            buffer_folders.append(OwnedFolder(SharedPath(spark, folder), "waiting"))
            buffer_paths = [*prev_progress.waiting, f"{buffer_folders[-1].path}/rows"]
            batch.filter(
                is_unread(prev_progress.next_offsets)
                & ~_is_ready(unread_offsets, across_partitions)
            ).write.parquet(buffer_paths[-1])
        with plan_store.publishing(batch_id) as path:
            prev_progress.save(path / "before.json")
            _Progress(next_offsets, unread_offsets, buffer_paths).save(
                path / "after.json"
            )

    def get_ready_records(
        batch: DataFrame, prev_progress: _Progress, unread_offsets: dict[int, int]
    ) -> DataFrame:
        is_new = is_unread(prev_progress.next_offsets)
        if prev_progress.waiting:
            batch = batch.union(
                spark.read.schema(records.schema)
                .parquet(*prev_progress.waiting)
                .filter(is_new)
            )
        return batch.filter(
            ~is_new | _is_ready(unread_offsets, across_partitions)
        ).withColumn("is_behind", ~is_new)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not plan_store.has(batch_id):
            plan_batch(batch, batch_id)
        prev_progress, next_progress = (
            _Progress.load(plan_store.get(batch_id).path / name)
            for name in ("before.json", "after.json")
        )
        handler(
            OrderedBatch(
                batch_id,
                get_ready_records(batch, prev_progress, next_progress.unread),
                frozenset(next_progress.unread),
            )
        )
        while (
            buffer_folders and not prev_progress.waiting and not next_progress.waiting
        ):
            buffer_folders.pop().remove()

    return start_batches(records, process_batch, folder, every)


@dataclass(frozen=True)
class _Progress:
    """Each partition's next offset to deliver and first ``unread`` offset, plus the buffer paths (``waiting``)."""

    next_offsets: dict[int, int] = field(default_factory=dict)
    unread: dict[int, int] = field(default_factory=dict)
    waiting: list[str] = field(default_factory=list)

    @classmethod
    def load(cls, path: SharedPath) -> _Progress:
        data = path.read_json()
        return cls(dict(data["next_offsets"]), dict(data["unread"]), data["waiting"])

    def save(self, path: SharedPath) -> None:
        offsets = {
            "next_offsets": list(self.next_offsets.items()),
            "unread": list(self.unread.items()),
        }
        path.write_json(offsets | {"waiting": self.waiting})


def _next_offset() -> Column:
    return F.max("msg_offset") + 1


def _is_ready(unread_offsets: dict[int, int], across_partitions: bool) -> Column:
    """Return whether a record strictly precedes all unread records, including any duplicates of itself."""
    offset = col("msg_offset")
    if not unread_offsets:
        return lit(True)
    if not across_partitions:
        return coalesce(offset < lookup_by_partition(unread_offsets), lit(True))
    first_offset, first_partition = min(
        (unread_offset, partition)
        for partition, unread_offset in unread_offsets.items()
    )
    return (offset < first_offset) | (
        (offset == first_offset) & (col("msg_partition") < first_partition)
    )
