"""Low-cost queries for profiling the data before a run. Results are estimates with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.batch import profiles
from quotemill.operators.frequent import find_frequent_values
from quotemill.sources.tables import Tables


def approx_distinct_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IDs, tickers and dates in each month of quotes, to help size a run."""
    return profiles.distinct_counts_by_month(Tables(spark, data_dir).quote_feed.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles per price column and month to monitor feature drift."""
    return profiles.price_quantiles_by_month(Tables(spark, data_dir).quote_store)


def approx_heavy_tickers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find tickers accounting for at least ``share`` of the quotes, with approximate counts, to detect data skew."""
    return find_frequent_values(
        Tables(spark, data_dir).quote_feed.read(), "ticker", share
    ).drop("approx_share")
