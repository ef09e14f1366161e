"""Append-only hourly candles, each emitted exactly once, with bounded state.

Each partition has an event-time clock: the maximum event time seen so far. A record advances the clock only if its
timestamp is plausible relative to the previous record's, so a single outlier cannot move it. A record is late if its
partition's clock is past the end of its hourly window by the watermark delay, or if that window is closed. A window
closes once every non-idle partition is that far past it. State holds only the clocks and the open windows' candles.

Spark's built-in watermark is not used. It drops late records silently and advances only between batches, so the
candles would depend on how a backlog is split into micro-batches.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    nullif,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StringType

from quotemill.functions.dates import epoch_micros, hour_start
from quotemill.operators.ordered import ordered_scan, previous, running_max
from quotemill.schemas import build_schema
from quotemill.sinks.versions import VersionStore
from quotemill.sources.logs import collect_by_partition, lookup_by_partition
from quotemill.sources.topics import Topic
from quotemill.storage import SharedPath
from quotemill.streaming.backlog import OrderedBatch, start_in_order
from quotemill.streaming.candles import (
    as_partial_candles,
    finalize_candles,
    merge_candles,
    timed_closes,
)
from quotemill.streaming.landing import Feed, start_on_decoded
from quotemill.streaming.runtime import StreamJob
from quotemill.workspace import cached

WATERMARK_DELAY = timedelta(hours=1)
IDLE_TIMEOUT = timedelta(days=1)
MAX_TIME_JUMP = timedelta(days=30)
LATE, TOO_FAR_AHEAD = "late", "too_far_ahead"

_SEQUENCE_KEY = ("msg_partition", "is_behind")


def start_final_candles(
    quotes: Topic,
    folder: str,
    *,
    wait: timedelta = WATERMARK_DELAY,
    idle_after: timedelta = IDLE_TIMEOUT,
    max_leap: timedelta = MAX_TIME_JUMP,
    now: Callable[[], float] = time.time,
    every: str | None = None,
) -> StreamJob:
    """Append each candle once event time is ``wait`` past the end of its window, and quarantine late records.

    Records more than ``max_leap`` ahead of both the partition's clock and the previous record are also quarantined. A
    partition with unread backlog keeps windows open; one that is idle for ``idle_after`` of processing time does not.
    """
    spark = quotes.log.spark
    closes = timed_closes(quotes.stream())
    partial_candles = as_partial_candles(closes)
    output_store = VersionStore(spark, f"{folder}/output")
    state_store = VersionStore(spark, f"{folder}/state", keep=3)

    def process_batch(batch: OrderedBatch) -> None:
        if state_store.has(batch.number):
            return
        latest_version = state_store.latest()
        prev_state = (
            _WatermarkState.load(latest_version.path)
            if latest_version
            else _WatermarkState()
        )
        with (
            cached(
                batch.records.groupBy(*batch.records.columns).agg(
                    count("*").alias("copies")
                )
            ) as deduplicated,
            cached(prev_state.with_time_before(deduplicated)) as with_prev_time,
            cached(prev_state.judge(with_prev_time, wait, max_leap)) as classified,
        ):
            next_state = prev_state.advanced_by(classified, now()).closing(
                batch.unfinished, wait, now() - idle_after.total_seconds()
            )
            commit_batch(batch.number, classified, next_state)

    def commit_batch(
        batch_id: int, classified: DataFrame, watermark_state: _WatermarkState
    ) -> None:
        new_candles = as_partial_candles(classified.filter("reason IS NULL"), "copies")
        rejected = classified.filter("reason IS NOT NULL").withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        is_closed = coalesce(
            _hour_end(col("hour_start")) <= watermark_state.closing_time(), lit(False)
        )
        # Save the state last so that a retried batch starts from the same state.
        with cached(
            merge_candles(
                state_store.read_latest(partial_candles.schema).unionByName(new_candles)
            )
        ) as candles:
            if not output_store.has(batch_id):
                with output_store.publishing(batch_id) as path:
                    finalize_candles(candles.filter(is_closed)).write.parquet(
                        f"{path}/rows"
                    )
                    rejected.select(*closes.columns, "reason").write.parquet(
                        f"{path}/late"
                    )
            with state_store.publishing(batch_id) as path:
                candles.filter(~is_closed).write.parquet(f"{path}/rows")
                watermark_state.save(path)

    def start_job(quotes: Topic) -> StreamJob:
        return StreamJob(
            start_in_order(quotes, timed_closes, process_batch, folder, every),
            result=lambda: output_store.read_all(
                finalize_candles(partial_candles).schema
            ),
            set_aside=lambda: output_store.read_all(
                build_schema(closes.schema, reason=StringType()), "late"
            ),
        )

    return start_on_decoded(
        {"quotes": Feed(quotes)}, start_job, folder, group="final-candles", every=every
    )


class _PartitionClock(NamedTuple):
    """A partition's maximum plausible event ``time`` (if any), ``last`` event time and last activity (``heard``)."""

    time: int | None
    last: int
    heard: float


@dataclass(frozen=True)
class _WatermarkState:
    """Per-partition clocks and the watermark up to which windows are closed. Event times are in microseconds."""

    clocks: dict[int, _PartitionClock] = field(default_factory=dict)
    closed_until: int | None = None

    @classmethod
    def load(cls, folder: SharedPath) -> _WatermarkState:
        data = (folder / "clocks.json").read_json()
        return cls(
            {partition: _PartitionClock(*clock) for partition, clock in data["clocks"]},
            data["closed_until"],
        )

    def save(self, folder: SharedPath) -> None:
        (folder / "clocks.json").write_json(
            {"clocks": list(self.clocks.items()), "closed_until": self.closed_until}
        )

    def closing_time(self) -> Column:
        return lit(self.closed_until).cast("long")

    def with_time_before(self, records: DataFrame) -> DataFrame:
        """Add each record's event ``time`` and the previous record's as ``before``.

        ``before`` is null if the two are equal, because a repeated timestamp is no evidence that it is valid.
        """
        with_time = records.withColumn("time", epoch_micros(col("event_time")))
        scanned = ordered_scan(
            with_time, _SEQUENCE_KEY, ["msg_offset"], {"before": previous(col("time"))}
        )
        last_event_time = lookup_by_partition(
            {partition: clock.last for partition, clock in self.clocks.items()}
        )
        return scanned.withColumn(
            "before", nullif(coalesce("before", last_event_time), col("time"))
        )

    def judge(
        self, records: DataFrame, wait: timedelta, max_leap: timedelta
    ) -> DataFrame:
        """Add the partition's ``clock`` as of each record, and a ``reason`` if the record should be quarantined."""
        event_time = col("time")
        prev_time = col("before")
        clock = col("clock")
        max_jump = _to_micros(max_leap)
        plausible_time = when(
            ~col("is_behind") & (event_time <= prev_time + max_jump), event_time
        )
        scanned = ordered_scan(
            records,
            _SEQUENCE_KEY,
            ["msg_offset"],
            {"clock": running_max(plausible_time)},
        )
        saved_clock = lookup_by_partition(
            {
                partition: partition_clock.time
                for partition, partition_clock in self.clocks.items()
            }
        )
        is_late = _hour_end(hour_start(col("event_time"))) <= greatest(
            clock - _to_micros(wait), self.closing_time()
        )
        reason = when(
            event_time > greatest(clock, prev_time) + max_jump, TOO_FAR_AHEAD
        ).when(is_late, LATE)
        return scanned.withColumn("clock", greatest(clock, saved_clock)).withColumn(
            "reason", reason
        )

    def advanced_by(
        self, classified: DataFrame, processing_time: float
    ) -> _WatermarkState:
        times_by_partition = collect_by_partition(
            classified.filter("NOT is_behind"),
            struct(F.max("clock"), max_by("time", "msg_offset")),
        )
        updated_clocks = {
            partition: _PartitionClock(*times, processing_time)
            for partition, times in times_by_partition.items()
        }
        return _WatermarkState(self.clocks | updated_clocks, self.closed_until)

    def closing(
        self, backlog_partitions: Collection[int], wait: timedelta, idle_cutoff: float
    ) -> _WatermarkState:
        """Advance the watermark. An unvalidated timestamp can keep a window open, but cannot close one."""
        active_clocks = {
            p: clock
            for p, clock in self.clocks.items()
            if p in backlog_partitions or clock.heard >= idle_cutoff
        }
        validated_partitions = {
            partition
            for partition, clock in active_clocks.items()
            if clock.time is not None
        }
        if not validated_partitions or not validated_partitions.issuperset(
            backlog_partitions
        ):
            return self
        watermark = min(
            clock.last if clock.time is None else clock.time
            for clock in active_clocks.values()
        ) - _to_micros(wait)
        return _WatermarkState(
            self.clocks,
            (
                watermark
                if self.closed_until is None
                else max(watermark, self.closed_until)
            ),
        )


def _hour_end(start: Column) -> Column:
    return epoch_micros(start) + _to_micros(timedelta(hours=1))


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
