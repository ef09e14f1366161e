"""Indexing, one-hot encoding and assembly of quotes into sparse feature vectors.

A vector is stored as an array of its non-zero (``dimension``, ``value``) entries. It has at most five entries,
regardless of its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    greatest,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from quotemill.ml.inputs import CATEGORY_FEATURES, PRICE_FEATURES
from quotemill.ml.relations import unpivot_categories
from quotemill.operators.joins import balanced_join
from quotemill.operators.numbering import number_rows
from quotemill.schemas import build_schema
from quotemill.workspace import materialize

INPUT_COLUMNS = (*CATEGORY_FEATURES, *PRICE_FEATURES)


@dataclass(frozen=True)
class Vocabulary:
    """The ``distinct`` (``input_column``, ``category``) pairs, with per-column ``counts`` and ``last`` category.

    Categories are sorted by code point, and each column's last category is dropped from the one-hot encoding.
    """

    distinct: DataFrame
    counts: Mapping[str, int]
    last: Mapping[str, str | None]

    @classmethod
    def fit(cls, df: DataFrame) -> Vocabulary:
        return cls.of(unpivot_categories(df).distinct())

    @classmethod
    def of(cls, categories: DataFrame) -> Vocabulary:
        """Build a vocabulary from distinct categories, preserving any additional columns."""
        return cls.of_stored(materialize(categories))

    @classmethod
    def of_stored(cls, categories: DataFrame) -> Vocabulary:
        counts = dict.fromkeys(CATEGORY_FEATURES, 0)
        last = dict.fromkeys(CATEGORY_FEATURES)
        for column, *summary in (
            categories.groupBy("input_column")
            .agg(count("*"), F.max("category"))
            .collect()
        ):
            counts[column], last[column] = summary
        return cls(categories, counts, last)

    @cached_property
    def categories(self) -> DataFrame:
        """The categories with a zero-based ``category_index`` per column. Sorting is deferred until first access."""
        if "category_index" in self.distinct.columns:
            return self.distinct
        offset = sum(
            when(col("input_column") > column, n).otherwise(0)
            for column, n in self.counts.items()
        )
        numbered = number_rows(
            self.distinct, ["input_column", "category"], "category_index"
        )
        return numbered.withColumn("category_index", col("category_index") - offset)

    def with_indicator(self) -> DataFrame:
        """Return the categories that have a one-hot dimension, without sorting them."""
        last = coalesce(
            *[
                when(col("input_column") == column, name)
                for column, name in self.last.items()
            ]
        )
        return self.distinct.filter(col("category") != last)

    def dimension_of(self, column: str, category: str | None) -> int:
        """Return the vector index of a category, or of a price column if ``category`` is None."""
        preceding = self.distinct.filter(
            (col("input_column") == column) & (col("category") < category)
        )
        return self.offset(column) + (0 if category is None else preceding.count())

    def width(self, column: str) -> int:
        return max(self.counts[column] - 1, 0) if column in self.counts else 1

    def offset(self, column: str) -> int:
        """Return the first dimension of an input column in the assembled vector."""
        return sum(map(self.width, INPUT_COLUMNS[: INPUT_COLUMNS.index(column)]))

    @property
    def vector_size(self) -> int:
        return sum(map(self.width, INPUT_COLUMNS))

    def dimensions(self) -> DataFrame:
        """Return the categories that have a one-hot indicator, with its ``dimension``."""
        index = col("category_index")
        dimension_exprs = [
            when(
                (col("input_column") == column) & (index < self.width(column)),
                index + self.offset(column),
            )
            for column in CATEGORY_FEATURES
        ]
        return self.categories.withColumn(
            "dimension", coalesce(*dimension_exprs)
        ).filter(col("dimension").isNotNull())

    def indexes(self, column: str, also: Sequence[str] = ()) -> DataFrame:
        """Return a lookup table of ``<column>``, ``<column>_index`` and ``<column>_<name>`` per name in ``also``."""
        return self.categories.filter(col("input_column") == column).select(
            col("category").alias(column),
            col("category_index").alias(f"{column}_index"),
            *[col(name).alias(f"{column}_{name}") for name in also],
        )

    def index(self, df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Join the ticker and date ``indexes`` onto each row. Unseen categories get nulls."""
        # A salted join reads its input twice, so the join most likely to be salted runs last.
        for column in sorted(CATEGORY_FEATURES, key=self.counts.get):
            df = balanced_join(df, self.indexes(column, also), column, how="left")
        return df

    def hot_index(self, column: str) -> Column:
        """Return the position of the 1 in an indexed row's one-hot vector, or null if the vector is all zeros."""
        index = col(f"{column}_index")
        return when(index < self.width(column), index)

    def assemble(self, divisors: Mapping[str, Column] | None = None) -> Column:
        """Assemble an indexed row's feature vector, dividing each input column by its divisor if given."""
        entries = []
        for column in INPUT_COLUMNS:
            is_categorical = column in self.counts
            index, value = (
                (self.hot_index(column), lit(1.0))
                if is_categorical
                else (lit(0), col(column))
            )
            if divisors:
                value = try_divide(value, divisors[column])
            dimension = index.cast("long") + self.offset(column)
            entries.append(struct(dimension.alias("dimension"), value.alias("value")))
        return F.filter(
            array(*entries),
            lambda entry: entry["dimension"].isNotNull() & (entry["value"] != 0),
        )


def compute_vector_stats(df: DataFrame) -> DataFrame:
    """Return one row with the category counts and vector widths for ``df``, without fitting a vocabulary."""
    counts = [
        count_distinct(column).cast("int").alias(f"{column}_count")
        for column in CATEGORY_FEATURES
    ]
    widths = {
        f"{column}_width": greatest(col(f"{column}_count") - 1, lit(0))
        for column in CATEGORY_FEATURES
    }
    stats = df.agg(count("*").alias("training_rows"), *counts)
    return stats.withColumns(
        widths | {"feature_width": sum(widths.values()) + len(PRICE_FEATURES)}
    )


def as_ml_vector(entries: Column, size: int) -> Column:
    """Convert an array of entries to an MLlib sparse vector, for use with any MLlib estimator."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": entries["dimension"],
        "values": entries["value"],
    }
    sparse = struct(*[field.alias(name) for name, field in fields.items()])
    # Spark has no cast to the vector type, but its JSON reader can build one without leaving the JVM.
    return from_json(
        to_json(struct(sparse.alias("vector"))), build_schema(vector=VectorUDT())
    )["vector"]
