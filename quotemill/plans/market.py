"""Market queries: streaming aggregations of quotes and historical analysis of daily bars.

A valid bar has a non-null ticker, a valid calendar date and a finite, positive close.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.batch import bars
from quotemill.plans import sql_parts as sql
from quotemill.schemas import POSITION
from quotemill.sources.tables import Tables
from quotemill.streaming.candles import start_hourly_candles
from quotemill.streaming.final_candles import start_final_candles
from quotemill.streaming.summaries import (
    start_daily_totals,
    start_price_board,
    start_revision_alerts,
)
from quotemill.workspace import new_folder

_CANDLE = """
    ticker, date_trunc('hour', event_time) AS hour_start, count(*) AS updates,
    first(close ORDER BY event_time, msg_offset, msg_partition) AS first_close, min(close) AS min_close,
    max(close) AS max_close, last(close ORDER BY event_time, msg_offset, msg_partition) AS last_close
"""
_HISTORY = "history AS (PARTITION BY ticker ORDER BY date)"


def stream_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each ticker's display price: the latest valid close on its most recent trading day."""
    job = start_price_board(
        Tables(spark, data_dir).quote_feed.stream(), new_folder(spark, "board")
    )
    return job.wait().result().drop(*POSITION)


STREAM_PRICE_BOARD_SQL = f"""
    SELECT ticker, date, close, volume, event_time FROM quote_feed WHERE {sql.IS_BAR}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, {sql.NEWEST_FIRST}) = 1
"""


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the first, minimum, maximum and last close per ticker and hourly event-time window.

    Windows never close, so late records can always update a candle.
    """
    job = start_hourly_candles(
        Tables(spark, data_dir).quote_feed.stream(), new_folder(spark, "candles")
    )
    return job.wait().result()


STREAM_HOURLY_CANDLES_SQL = f"""
    SELECT {_CANDLE} FROM quote_feed WHERE ticker IS NOT NULL AND {sql.HAS_CLOSE} GROUP BY ALL
"""


def stream_candles_with_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit final hourly candles, each one hour after its window ends.

    Records arriving after the cutoff are excluded. The most recent windows are still open and are not yet emitted.
    """
    job = start_final_candles(
        Tables(spark, data_dir).quote_feed, new_folder(spark, "candles")
    )
    return job.wait().result()


STREAM_CANDLES_WITH_LATE_CUTOFF_SQL = f"""
    WITH priced AS (
        SELECT *, date_trunc('hour', event_time) + INTERVAL 2 HOURS AS closes_at
        FROM quote_feed WHERE ticker IS NOT NULL AND {sql.HAS_CLOSE}
    ), steps AS (
        SELECT *, nullif(lag(event_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset), event_time) AS before
        FROM (SELECT DISTINCT msg_partition, msg_offset, event_time FROM priced)
    ), clocks AS (
        SELECT *, max(event_time) FILTER (event_time <= before + INTERVAL 30 DAYS)
                  OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS clock
        FROM steps
    ), ends AS (
        SELECT max(clock) AS final, arg_max(event_time, msg_offset) AS last FROM clocks GROUP BY msg_partition
    )
    SELECT {_CANDLE} FROM priced JOIN clocks USING (msg_partition, msg_offset, event_time)
    WHERE (clock >= closes_at OR event_time > greatest(clock, before) + INTERVAL 30 DAYS) IS NOT TRUE
      AND closes_at <= (SELECT min(coalesce(final, last)) FROM ends HAVING count(final) > 0)
    GROUP BY ALL
"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily market breadth and volume, using only the latest revision of each bar."""
    job = start_daily_totals(
        Tables(spark, data_dir).quote_feed.stream(), new_folder(spark, "totals")
    )
    return job.wait().result()


STREAM_DAILY_TOTALS_SQL = f"""
    SELECT date, count(*) AS bars,
           count(*) FILTER (isfinite(open) AND isfinite(close) AND close > open) AS advancing,
           count(*) FILTER (isfinite(open) AND isfinite(close) AND close < open) AS declining,
           coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume
    FROM ({sql.latest_per_key_sql("quote_feed", "stockid")}) WHERE date IS NOT NULL GROUP BY date
"""


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: bars whose maximum close across revisions exceeds 1.25 times the minimum.

    A later correction does not clear the alert.
    """
    job = start_revision_alerts(
        Tables(spark, data_dir).quote_feed.stream(), new_folder(spark, "alerts")
    )
    return job.wait().result().drop("records_seen")


STREAM_REVISION_ALERTS_SQL = f"""
    SELECT stockid, min(close) AS min_close, max(close) AS max_close, min(event_time) AS first_time,
           max(event_time) AS last_time
    FROM quote_feed WHERE stockid IS NOT NULL AND {sql.HAS_CLOSE}
    GROUP BY stockid HAVING max_close > 1.25 * min_close
"""


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly OHLCV bars per ticker: first open, highest high, lowest low, last close and total volume."""
    return bars.aggregate_monthly_bars(Tables(spark, data_dir).quote_store)


MONTHLY_BARS_SQL = f"""
    SELECT ticker, date[:7] AS year_month, count(*) AS trading_days,
           first(open ORDER BY date) FILTER (isfinite(open) AND open > 0) AS open,
           max(high) FILTER (isfinite(high) AND high > 0) AS high,
           min(low) FILTER (isfinite(low) AND low > 0) AS low, last(close ORDER BY date) AS close,
           coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume
    FROM ({sql.DAILY_BARS}) GROUP BY ALL
"""


def daily_returns_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's daily return and its trailing 20-bar moving average and volatility.

    Each metric is null until the ticker has enough history. Days without a bar are skipped.
    """
    return bars.compute_returns_and_rolling_stats(Tables(spark, data_dir).quote_store)


DAILY_RETURNS_AND_TREND_SQL = f"""
    WITH steps AS (
        SELECT ticker, date, close, lag(close) OVER history AS previous_close,
               close / previous_close - 1 AS daily_return
        FROM ({sql.DAILY_BARS}) WINDOW {_HISTORY}
    )
    SELECT *, CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS average_20,
           CASE WHEN count(daily_return) OVER recent = 20
                THEN stddev_samp(daily_return) OVER recent END AS volatility_20
    FROM steps WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
"""


def top_movers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers and top ten losers by return since the previous bar, with company names."""
    tables = Tables(spark, data_dir)
    return bars.find_top_movers(tables.quote_store, tables.company_feed.read())


TOP_MOVERS_PER_DAY_SQL = f"""
    WITH moves AS (
        SELECT ticker, date, close, close / lag(close) OVER history AS ratio
        FROM ({sql.DAILY_BARS}) WINDOW {_HISTORY}
    ), ranked AS (
        SELECT *, 'gain' AS side, row_number() OVER (PARTITION BY date ORDER BY ratio DESC, ticker) AS place
        FROM moves WHERE ratio > 1
        UNION ALL
        SELECT *, 'loss', row_number() OVER (PARTITION BY date ORDER BY ratio, ticker) FROM moves WHERE ratio < 1
    )
    SELECT date, side, place::INT AS place, ticker, name, close, ratio
    FROM ranked LEFT JOIN ({sql.latest_per_key_sql("company_feed", "ticker")}) USING (ticker) WHERE place <= 10
"""


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that need a backfill: consecutive trading days on which a ticker has no valid bar."""
    return bars.find_trading_day_gaps(Tables(spark, data_dir).quote_store)


TRADING_GAPS_SQL = f"""
    WITH steps AS (
        SELECT ticker, date, lag(date) OVER history AS previous_date FROM ({sql.DAILY_BARS}) WINDOW {_HISTORY}
    )
    SELECT ticker, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
    FROM steps JOIN (SELECT DISTINCT date AS day FROM steps) ON day > previous_date AND day < date
    GROUP BY ticker, date
"""
