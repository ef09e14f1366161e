"""Hourly OHLC candles of each ticker's close price, by event time.

Candles are built as mergeable *partial* aggregates: each quote is a partial candle, and merging them yields another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quotemill.functions.dates import hour_start
from quotemill.functions.prices import is_positive
from quotemill.schemas import POSITION, TIME_ORDER
from quotemill.streaming.runtime import StreamJob, start_keyed_upserts

_KEY = ("ticker", "hour_start")


def start_hourly_candles(
    quotes: DataFrame, folder: str, *, every: str | None = None
) -> StreamJob:
    """Upsert one candle per ticker and hour. Late records update their window no matter how old it is."""
    candles = finalize_candles(merge_candles(as_partial_candles(timed_closes(quotes))))
    return start_keyed_upserts(
        candles, folder, _KEY, ["updates"], every, aggregated=True
    )


def timed_closes(quotes: DataFrame) -> DataFrame:
    """Select the candle input columns from quotes with a non-null ticker and a positive close."""
    valid_quotes = quotes.filter(col("ticker").isNotNull() & is_positive("close"))
    return valid_quotes.select(*POSITION, "event_time", "ticker", "close")


def as_partial_candles(closes: DataFrame, count_col: str | None = None) -> DataFrame:
    """Convert each row to a partial candle. ``count_col`` holds the number of identical records a row represents."""
    sortable_close = struct(*TIME_ORDER, "close")
    return closes.select(
        "ticker",
        hour_start(col("event_time")).alias("hour_start"),
        (col(count_col) if count_col else lit(1)).cast("long").alias("updates"),
        sortable_close.alias("first"),
        col("close").alias("min_close"),
        col("close").alias("max_close"),
        sortable_close.alias("last"),
    )


def merge_candles(partial_candles: DataFrame) -> DataFrame:
    return partial_candles.groupBy(*_KEY).agg(
        F.sum("updates").alias("updates"),
        F.min("first").alias("first"),
        F.min("min_close").alias("min_close"),
        F.max("max_close").alias("max_close"),
        F.max("last").alias("last"),
    )


def finalize_candles(partial_candles: DataFrame) -> DataFrame:
    return partial_candles.select(
        *_KEY,
        "updates",
        col("first.close").alias("first_close"),
        "min_close",
        "max_close",
        col("last.close").alias("last_close"),
    )
