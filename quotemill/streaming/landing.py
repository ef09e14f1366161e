"""Stage decoded copies of raw topics for a downstream streaming job.

A stateful query has a single sink, so it cannot quarantine undecodable records without decoding its topics a second
time. Instead, a lightweight query decodes each topic once into a staging folder that holds both typed and
quarantined rows, and the job streams from those folders.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from quotemill.schemas import POSITION
from quotemill.sinks.screened import ValidatedOutput
from quotemill.sources.logs import EARLIEST, StartPosition
from quotemill.sources.topics import AvroTopic, LandedTopic, Topic
from quotemill.streaming.runtime import StreamJob, start_query


@dataclass(frozen=True)
class Feed:
    """An input ``topic``. If raw, ``wanted`` filters its rows and a non-null ``fault`` gives a quarantine reason."""

    topic: Topic
    wanted: Column | bool = True
    fault: Column | None = None


def start_on_decoded(
    feeds: Mapping[str, Feed],
    start_job: Callable[..., StreamJob],
    folder: str,
    *,
    group: str,
    start: StartPosition = EARLIEST,
    every: str | None = None,
) -> StreamJob:
    """Decode each raw feed's backlog into ``folder/decoded``, then pass the topics to ``start_job`` by feed name.

    Typed topics are passed through unchanged. If ``every`` is set, decoding continues alongside the job. Records
    quarantined during decoding are unioned with the job's rejected records, with the feed name as ``source``.
    """
    raw_feeds = {
        name: feed for name, feed in feeds.items() if isinstance(feed.topic, AvroTopic)
    }
    folders = {name: f"{folder}/decoded/{name}" for name in raw_feeds}
    outputs = {
        name: _build_decoded_output(feed, folders[name], start, group)
        for name, feed in raw_feeds.items()
    }

    with ExitStack() as on_failure:

        def start_decoders(interval: str | None) -> list[StreamingQuery]:
            queries = []
            for name, output in outputs.items():
                queries.append(
                    start_query(
                        output.log.spark,
                        output.stream_writer(),
                        folders[name],
                        interval,
                    )
                )
                on_failure.callback(queries[-1].stop)
            return queries

        for query in start_decoders(None):
            query.awaitTermination()
        decoder_queries = start_decoders(every) if every else []
        topics = {
            name: LandedTopic(outputs[name].log) if name in raw_feeds else feed.topic
            for name, feed in feeds.items()
        }
        job = start_job(**topics)
        on_failure.pop_all()

    def read_rejected() -> DataFrame:
        dfs = [
            output.quarantined().withColumn("source", lit(name))
            for name, output in outputs.items()
        ]
        dfs += [job.set_aside()] if job.set_aside else []
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    return (
        replace(job, set_aside=read_rejected, feeders=[*decoder_queries, *job.feeders])
        if raw_feeds
        else job
    )


def _build_decoded_output(
    feed: Feed, folder: str, start: StartPosition, group: str
) -> ValidatedOutput:
    topic = feed.topic
    decoded_df = topic.decode(topic.log.stream(start, folder, group)).filter(
        ~col("tombstone")
    )
    filtered_df = decoded_df.filter(col("reason").isNotNull() | feed.wanted)
    validated_df = filtered_df.withColumn("reason", coalesce("reason", lit(feed.fault)))
    columns = [*POSITION, "event_time", *topic.fields.names]
    return ValidatedOutput(
        validated_df, f"{folder}/output", columns, topic.log.schema.names
    )
