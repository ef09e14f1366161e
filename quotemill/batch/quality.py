"""Data quality checks on quotes, raw records and legacy documents before they reach the collection or the model."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, inline, least, when

from quotemill.functions.dates import is_valid_date
from quotemill.functions.documents import field_types
from quotemill.functions.prices import is_finite, is_positive
from quotemill.schemas import LEGACY_FIELDS, PRICES
from quotemill.sinks.files import write_table
from quotemill.sinks.screened import ValidatedOutput
from quotemill.sources.collections import parse_legacy
from quotemill.sources.topics import AvroTopic


def quote_rejection_reason() -> Column:
    """Return the reason code for a quote's first failed validation rule, or null if the quote is valid."""

    def is_null_or_empty(col_name: str) -> Column:
        return col(col_name).isNull() | (col(col_name) == "")

    outside_range = (least("open", "close") < col("low")) | (
        greatest("open", "close") > col("high")
    )
    return (
        when(is_null_or_empty("stockid"), "no_id")
        .when(is_null_or_empty("ticker"), "no_ticker")
        .when(~is_valid_date(), "bad_date")
        .when(~is_finite(*PRICES), "missing_price")
        .when(~is_positive(*PRICES), "price_not_positive")
        .when(outside_range, "outside_range")
        .when(col("volume") < 0, "bad_volume")
    )


def validate_and_write_quotes(quotes: DataFrame, path: str) -> ValidatedOutput:
    """Write every quote, unchanged, to either the accepted or the quarantined table under a new ``path``."""
    output = ValidatedOutput(
        quotes.withColumn("reason", quote_rejection_reason()),
        path,
        quotes.columns,
        quotes.columns,
    )
    output.write()
    return output


def quarantine_undecodable(topics: Mapping[str, AvroTopic], path: str) -> DataFrame:
    """Write the topics' distinct undecodable records to a dead-letter table, keeping the raw bytes for replay."""
    undecodable_dfs = [
        topic.undecodable(topic.log.read(), source) for source, topic in topics.items()
    ]
    return write_table(reduce(DataFrame.unionByName, undecodable_dfs).distinct(), path)


def profile_legacy_fields(documents: DataFrame) -> DataFrame:
    """Count occurrences of each field and JSON type in valid legacy documents, flagging those lost in parsing."""
    field = col("field")
    json_type = col("json_type")
    is_unparseable = ~field.isin(*LEGACY_FIELDS.names) | (
        field.isin(*PRICES) & (json_type != "number")
    )
    return (
        parse_legacy(documents)
        .filter("valid")
        .select(inline(field_types(col("body"))))
        .groupBy("field", "json_type")
        .agg(count("*").alias("occurrences"))
        .withColumn("is_lost", is_unparseable & (json_type != "null"))
    )
