"""Input validation for model training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from quotemill import defaults
from quotemill.functions.dates import date_matches
from quotemill.functions.prices import is_finite

# Input columns in feature-vector order, followed by the label column.
CATEGORY_FEATURES = ("ticker", "date")
PRICE_FEATURES = ("open", "high", "low")
LABEL = "close"


def training_rows(
    quotes: DataFrame, date_pattern: str | None = defaults.TRAINING_DATES
) -> DataFrame:
    """Return quotes that match ``date_pattern`` and have a ticker, a date and four finite prices."""
    has_categories = col("ticker").isNotNull() & col("date").isNotNull()
    return quotes.filter(
        date_matches(date_pattern) & has_categories & is_finite(*PRICE_FEATURES, LABEL)
    )


def missing_input_reason() -> Column:
    """Return a reason code for a quote with missing model inputs, or null if all are present."""
    return (
        when(col("ticker").isNull(), "no_ticker")
        .when(col("date").isNull(), "no_date")
        .when(~is_finite(*PRICE_FEATURES), "missing_price")
    )


def training_exclusion_reason() -> Column:
    """Return the reason ``training_rows`` excludes a quote with a matching date, or null if it is included."""
    return missing_input_reason().when(~is_finite(LABEL), "missing_close")
