"""Incrementally maintained summary tables of the quote stream. Late records are never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, lit, struct
from pyspark.sql.types import LongType, StringType

from quotemill.batch.bars import is_valid_bar
from quotemill.functions.prices import is_finite, is_positive
from quotemill.operators.latest import latest_per_key
from quotemill.schemas import ARRIVAL_ORDER, POSITION, build_schema
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.versions import VersionStore
from quotemill.streaming.runtime import StreamJob, start_batches, start_keyed_upserts
from quotemill.workspace import cached

ALERT_RATIO = 1.25

_MEASURES = ("bars", "advancing", "declining", "total_volume")
_TOTALS_SCHEMA = build_schema(date=StringType(), **dict.fromkeys(_MEASURES, LongType()))


def start_price_board(
    quotes: DataFrame, folder: str, *, every: str | None = None
) -> StreamJob:
    """Maintain each ticker's latest trading day and close. Corrections to earlier days never overwrite them."""
    valid_df = quotes.filter(is_valid_bar())
    prices = valid_df.select(
        "ticker", "date", "close", "volume", "event_time", *POSITION
    )
    return start_keyed_upserts(
        prices, folder, ["ticker"], ["date", *ARRIVAL_ORDER], every
    )


def start_revision_alerts(
    quotes: DataFrame,
    folder: str,
    *,
    ratio: float = ALERT_RATIO,
    every: str | None = None,
) -> StreamJob:
    """Maintain one alert per bar whose maximum close across all revisions exceeds ``ratio`` times its minimum."""
    alerts = (
        quotes.filter(col("stockid").isNotNull() & is_positive("close"))
        .groupBy("stockid")
        .agg(
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("records_seen"),
        )
        .filter(col("max_close") > ratio * col("min_close"))
    )
    return start_keyed_upserts(
        alerts, folder, ["stockid"], ["records_seen"], every, aggregated=True
    )


def start_daily_totals(
    quotes: DataFrame, folder: str, *, every: str | None = None
) -> StreamJob:
    """Maintain market totals per trading day, counting only the latest revision of each bar.

    Totals are updated incrementally: each batch adds its newer revisions and retracts the superseded ones, reading
    only the buckets containing its ids. Totals are published before the bars are upserted, so a retried batch
    finds either its totals already committed or the bars still unchanged.
    """
    spark = quotes.sparkSession
    contributions = quotes.filter(col("stockid").isNotNull()).select(
        "stockid", *POSITION, "date", *_bar_contributions()
    )
    bars = KeyedTable(
        spark, f"{folder}/bars", contributions.schema, ["stockid"], bucket_by="stockid"
    )
    totals = VersionStore(spark, f"{folder}/output", keep=3)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(latest_per_key(batch_df, ["stockid"])) as incoming_df:
            updated_totals = (
                totals.read_latest(_TOTALS_SCHEMA)
                .unionByName(
                    _compute_deltas(
                        incoming_df, bars.read(buckets=bars.buckets_of(incoming_df))
                    )
                )
                .groupBy("date")
                .agg(*[F.sum(measure).alias(measure) for measure in _MEASURES])
            )
            totals.write_once(
                batch_id,
                updated_totals.filter(col("date").isNotNull() & (col("bars") > 0)),
            )
            bars.upsert(incoming_df, one_per_key=True)

    return StreamJob(
        start_batches(contributions, process_batch, folder, every),
        lambda: totals.read_latest(_TOTALS_SCHEMA),
    )


def _bar_contributions() -> list[Column]:
    has_finite_prices = is_finite("open", "close")
    change = col("close") - col("open")
    contributions = (
        lit(1),
        has_finite_prices & (change > 0),
        has_finite_prices & (change < 0),
        greatest("volume", lit(0)),
    )
    return [
        expr.cast("long").alias(name)
        for expr, name in zip(contributions, _MEASURES, strict=True)
    ]


def _compute_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return deltas that add each newer revision's contribution and retract that of the revision it supersedes."""
    # Semi-join first to avoid shuffling the stored bars when the batch is small.
    old_df = existing_df.join(
        incoming_df.select("stockid"), "stockid", "left_semi"
    ).alias("old")

    def position(side: str) -> Column:
        return struct(*[f"{side}.{name}" for name in ARRIVAL_ORDER])

    def build_delta(side: str, sign: int) -> Column:
        return struct(
            f"{side}.date",
            *[(sign * col(f"{side}.{name}")).alias(name) for name in _MEASURES],
        )

    newer_df = (
        incoming_df.alias("new")
        .join(old_df, "stockid", "left")
        .filter(position("new") > position("old"))
    )
    return newer_df.select(inline(array(build_delta("new", 1), build_delta("old", -1))))
