"""Single-pass monthly data profiling. Only bounded-size sketches are shuffled, never raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from quotemill.functions.dates import year_month_or_unknown
from quotemill.functions.prices import is_finite
from quotemill.schemas import PRICES

PERCENTILES = (1, 25, 50, 75, 99)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%. The relative quantile rank error is at most 1 / 2,000.
_HLL_PRECISION_BITS = 14
_PERCENTILE_ACCURACY = 2_000


def distinct_counts_by_month(quotes: DataFrame) -> DataFrame:
    """Compute each month's exact row count and approximate distinct counts of ids, tickers and dates."""

    def approx_distinct(col_name: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _HLL_PRECISION_BITS))

    return quotes.groupBy(year_month_or_unknown().alias("year_month")).agg(
        count("*").alias("row_count"),
        approx_distinct("stockid").alias("approx_ids"),
        approx_distinct("ticker").alias("approx_tickers"),
        approx_distinct("date").alias("approx_dates"),
    )


def price_quantiles_by_month(
    quotes: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate monthly percentiles for each price column, ignoring non-finite values."""
    quantiles = percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        quotes.withColumn("year_month", year_month_or_unknown())
        .unpivot("year_month", list(PRICES), "price_column", "price")
        .filter(is_finite("price"))
        .groupBy("year_month", "price_column")
        .agg(count("*").alias("value_count"), quantiles.alias("approx_value"))
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "year_month",
            "price_column",
            "value_count",
            inline(arrays_zip("percent", "approx_value")),
        )
        .select("year_month", "price_column", "percent", "value_count", "approx_value")
    )
