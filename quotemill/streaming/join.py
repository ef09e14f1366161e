"""Stream-stream join of one trading day's quotes with company records."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, lit, xxhash64

from quotemill import defaults
from quotemill.operators.frequent import find_frequent_values
from quotemill.operators.joins import SaltGrid, grid_join, max_cells_per_key
from quotemill.schemas import COMPANY_DETAILS, POSITION, QUOTE, QUOTE_WITH_COMPANY
from quotemill.sources.logs import EARLIEST, StartPosition
from quotemill.sources.topics import LandedTopic, Topic
from quotemill.storage import SharedPath
from quotemill.streaming.landing import Feed, start_on_decoded
from quotemill.streaming.monitor import start_appending
from quotemill.streaming.runtime import LiteralColumns, StreamJob, with_literal_columns
from quotemill.workspace import small_table, get_parallelism


def start_quote_company_join(
    quotes: Topic,
    companies: Topic,
    folder: str,
    *,
    day: str = defaults.JOIN_DAY,
    start: StartPosition = EARLIEST,
    group: str = "join",
    min_lanes: int | None = None,
    hot_tickers: Sequence[str] = (),
    stamp: LiteralColumns | None = None,
    every: str | None = None,
) -> StreamJob:
    """Join the quotes for ``day`` with company records on ticker, emitting each pair once both sides have arrived.

    Either side can be arbitrarily late, so there is no watermark: the state holds every company record and that
    day's quotes. Raw topics are decoded once, and their undecodable records are quarantined.

    Spark keeps all state for a join key in one task, so tickers are salted (see ``grid_join``). A hot key in either
    backlog gets salt buckets on that side in proportion to its frequency, and quotes for ``hot_tickers`` are spread
    across all tasks. Any other ticker may become hot later, so its quotes get ``min_lanes`` buckets. Each bucket
    replicates the company records, so the default count grows with the square root of the parallelism. Checkpointed
    state depends on this salting plan, so it is computed on the first start and saved in ``folder``.
    """
    if start.next_offsets is not None:
        raise ValueError(
            "Offsets belong to one topic, so the join takes only earliest or latest"
        )
    spark = quotes.log.spark
    day_filter = col("date") == day
    min_salt_count = min_lanes or math.ceil(math.sqrt(2 * get_parallelism(spark)))

    def read_stream(topic: Topic, name: str) -> DataFrame:
        # For a landed topic, the start position was already applied during decoding.
        records = topic.log.stream(
            EARLIEST if isinstance(topic, LandedTopic) else start, f"{folder}/{name}"
        )
        return _filter_non_null_tickers(topic.typed(records))

    def start_join(quotes: Topic, companies: Topic) -> StreamJob:
        salt_plan = (SharedPath(spark, folder) / "lanes.json").remembered(
            lambda: {
                "least": min_salt_count,
                "busy": _plan_hot_ticker_grids(
                    quotes.read().filter(day_filter), companies.read(), hot_tickers
                ),
            }
        )
        joined_df = grid_join(
            read_stream(quotes, "quotes").filter(day_filter).select(*QUOTE, *POSITION),
            read_stream(companies, "companies").select(*COMPANY_DETAILS, "event_time"),
            ["ticker"],
            [SaltGrid(*grid) for grid in salt_plan["busy"]],
            min_left_lanes=salt_plan["least"],
        )
        return start_appending(
            with_literal_columns(joined_df.select(*QUOTE_WITH_COMPANY), stamp),
            folder,
            every=every,
        )

    feeds = {"quotes": Feed(quotes, wanted=day_filter), "companies": Feed(companies)}
    return start_on_decoded(
        feeds, start_join, folder, start=start, group=group, every=every
    )


def _filter_non_null_tickers(df: DataFrame) -> DataFrame:
    """Drop rows with a null ticker and mark the column as non-nullable.

    Otherwise Spark infers non-nullability only in batches where one side is empty, and then rejects its own
    checkpointed state.
    """
    return df.filter(col("ticker").isNotNull()).withColumn(
        "ticker", coalesce("ticker", lit(""))
    )


def _plan_hot_ticker_grids(
    quotes: DataFrame, companies: DataFrame, hot_tickers: Sequence[str]
) -> list[SaltGrid]:
    spark, left_counts, right_counts = (
        quotes.sparkSession,
        _salt_counts_by_hash(quotes),
        _salt_counts_by_hash(companies),
    )
    if hot_tickers:
        hot_tickers_df = small_table(
            spark, [(ticker,) for ticker in hot_tickers], "ticker STRING"
        )
        left_counts |= dict(
            hot_tickers_df.select(
                xxhash64("ticker"), lit(max_cells_per_key(spark))
            ).collect()
        )
    return [
        SaltGrid(key, left_counts.get(key, 1), right_counts.get(key, 1))
        for key in sorted(left_counts | right_counts)
    ]


def _salt_counts_by_hash(df: DataFrame) -> dict[int, int]:
    max_cells = max_cells_per_key(df.sparkSession)
    hashes = _filter_non_null_tickers(df).select(xxhash64("ticker").alias("key_hash"))
    hot_keys = find_frequent_values(hashes, "key_hash", share=1 / max_cells)
    return dict(
        hot_keys.select("key_hash", ceil(max_cells * col("approx_share"))).collect()
    )
