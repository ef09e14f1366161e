"""Forecast each ticker's next close from its current close."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lead, lit

from quotemill.batch.bars import ticker_date_window
from quotemill.ml.elastic_net import DEFAULT_NET, ElasticNet
from quotemill.ml.relations import numeric_feature_stats
from quotemill.workspace import materialize


def forecast_next_close(
    bars: DataFrame, start_date: str, net: ElasticNet = DEFAULT_NET
) -> DataFrame:
    """Return bars dated on or after ``start_date``, with their ``next_close`` and its ``forecast``.

    Training uses only bars whose next bar is dated before ``start_date``. If there are none, forecasts are null.
    """
    lead_columns = {
        f"next_{name}": lead(name).over(ticker_date_window())
        for name in ("date", "close")
    }
    pairs = materialize(
        bars.select("ticker", "date", "close").withColumns(lead_columns)
    )
    stats = col("relation")
    slope, intercept = (
        pairs.filter(col("next_date") < start_date)
        .agg(numeric_feature_stats("close", label="next_close").alias("relation"))
        .select(net.slope(stats), net.intercept(stats))
        .first()
    )
    forecast = lit(intercept).cast("double") + slope * col("close")
    return (
        pairs.filter(col("date") >= start_date)
        .drop("next_date")
        .withColumn("forecast", forecast)
    )
