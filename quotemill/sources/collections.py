"""Readers for live MongoDB collections and for exports with one JSON string per document."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType

from quotemill import defaults
from quotemill.functions.documents import parse_document
from quotemill.schemas import LEGACY_FIELDS


@dataclass(frozen=True)
class MongoCollection:
    """A collection read through MongoDB's Spark connector. ``options`` are passed to the connector."""

    spark: SparkSession
    uri: str = field(repr=False)
    database: str
    collection: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict)

    def connection(self) -> dict[str, str]:
        base_options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }
        return {**base_options, **self.options}

    def read(self) -> DataFrame:
        """Read the documents with the declared schema. Undeclared fields are dropped, and missing ones are null."""
        return (
            self.spark.read.format("mongodb")
            .options(**self.connection())
            .schema(self.schema)
            .load()
        )


def parse_legacy(documents_df: DataFrame) -> DataFrame:
    """Add the legacy fields parsed from ``body``, and a ``valid`` flag that is true if it is a JSON object."""
    parsed = explode(array(parse_document(col("body"), LEGACY_FIELDS)))
    # The generator blocks predicate pushdown, so the body is not parsed again to evaluate a filter.
    return documents_df.select("*", parsed.alias("_document")).select(
        *documents_df.columns,
        "_document.*",
        col("_document").isNotNull().alias("valid")
    )


def preview(legacy_df: DataFrame, limit: int = defaults.PREVIEW_ROWS) -> DataFrame:
    """Return up to ``limit`` arbitrary legacy documents. The scan stops once the limit is reached."""
    return legacy_df.select(*LEGACY_FIELDS.names).limit(limit)
