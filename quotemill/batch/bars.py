"""Daily bars from the keyed collection, and the per-ticker time series metrics derived from them.

``get_daily_bars`` deduplicates the collection to at most one row per ticker and calendar day, which keeps
the window partitions in this module small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    substring,
    when,
)

from quotemill.batch.companies import get_latest_by_ticker
from quotemill.functions.dates import is_valid_date
from quotemill.functions.prices import is_positive
from quotemill.operators.joins import balanced_join
from quotemill.operators.latest import last_row
from quotemill.operators.numbering import number_distinct_values
from quotemill.workspace import materialize


def is_valid_bar() -> Column:
    """Check that a quote has a non-null ticker, a valid date and a positive close."""
    return col("ticker").isNotNull() & is_valid_date() & is_positive("close")


def get_daily_bars(collection: DataFrame, *columns: str) -> DataFrame:
    """Return the close and extra ``columns`` per ticker and date, keeping the valid bar with the highest id."""
    latest_bar = last_row(["close", *columns], order=["_id"]).alias("bar")
    return (
        collection.filter(is_valid_bar())
        .groupBy("ticker", "date")
        .agg(latest_bar)
        .select("ticker", "date", "bar.*")
    )


def ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def aggregate_monthly_bars(collection: DataFrame) -> DataFrame:
    """Aggregate to one OHLCV bar per ticker and month, ignoring non-finite and non-positive prices."""

    def when_positive(price_col: str, value_col: str | None = None) -> Column:
        return when(is_positive(price_col), col(value_col or price_col))

    return (
        get_daily_bars(collection, "open", "high", "low", "volume")
        .withColumn("day", col("date").try_cast("date"))
        .groupBy("ticker", substring("date", 1, 7).alias("year_month"))
        .agg(
            count("*").alias("trading_days"),
            min_by("open", when_positive("open", "day")).alias("open"),
            F.max(when_positive("high")).alias("high"),
            F.min(when_positive("low")).alias("low"),
            max_by("close", "day").alias("close"),
            F.sum(greatest("volume", lit(0))).alias("volume"),
        )
    )


def compute_returns_and_rolling_stats(
    collection: DataFrame, window_size: int = 20
) -> DataFrame:
    """Compute daily returns, plus the rolling average close and volatility over ``window_size`` bars."""
    rolling_window = ticker_date_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    bar_number = row_number().over(ticker_date_window())
    return (
        get_daily_bars(collection)
        .withColumn("previous_close", lag("close").over(ticker_date_window()))
        .withColumn("daily_return", col("close") / col("previous_close") - 1)
        .withColumns(
            {
                f"average_{window_size}": when(
                    bar_number >= window_size, avg("close").over(rolling_window)
                ),
                f"volatility_{window_size}": when(
                    bar_number > window_size,
                    stddev_samp("daily_return").over(rolling_window),
                ),
            }
        )
    )


def find_top_movers(
    collection: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's top gainers and losers relative to their previous close, with company names.

    Spark also applies the ``place`` limit before the shuffle, so no task has to process a full day of bars.
    """
    ratio = col("ratio")
    rank_window = Window.partitionBy("date", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "ticker"
    )
    return (
        get_daily_bars(collection)
        .withColumn("ratio", col("close") / lag("close").over(ticker_date_window()))
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gain").otherwise("loss"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(get_latest_by_ticker(companies, "name"), "ticker", "left")
        .select("date", "side", "place", "ticker", "name", "close", "ratio")
    )


def find_trading_day_gaps(collection: DataFrame) -> DataFrame:
    """Find gaps in trading days between a ticker's consecutive bars. A trading day is any date with a valid bar."""
    ticker_dates = collection.filter(is_valid_bar()).select("ticker", "date")
    calendar = materialize(number_distinct_values(ticker_dates, "date"))
    return (
        balanced_join(ticker_dates.distinct(), calendar, "date")
        .select(
            "ticker",
            lag("after").over(ticker_date_window()).alias("first_missing"),
            col("before").alias("last_missing"),
            (col("number") - lag("number").over(ticker_date_window()) - 1).alias(
                "missing_days"
            ),
        )
        .filter(col("missing_days") > 0)
    )
