"""Fitted feature stages: the vocabulary, plus the scale and F-score of each dimension."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    lit,
    struct,
    when,
)

from quotemill.ml.encoding import INPUT_COLUMNS, Vocabulary
from quotemill.ml.inputs import CATEGORY_FEATURES, PRICE_FEATURES
from quotemill.ml.relations import (
    FEATURE_STATS_SCHEMA,
    FeatureStats,
    aggregate_categories,
    indicator_feature_stats,
    compute_price_stats,
    selection_score,
)
from quotemill.workspace import small_table

_PERFECT_FIT_TOLERANCE = 1e-12
_SELECTED_FEATURE_TYPE = "struct<dimension: long, feature: string, value: double>"


class Feature(NamedTuple):
    """A selected dimension of the feature vector."""

    dimension: int
    relation: FeatureStats
    std_dev: float

    def scaled_value(self) -> Column:
        return self.relation.value() / self.std_dev if self.std_dev else lit(0.0)


def compute_feature_stats(
    df: DataFrame,
) -> tuple[int, tuple[FeatureStats, ...], DataFrame]:
    """Return the row count, price statistics (empty for empty input) and a DataFrame of category statistics."""
    summary = compute_price_stats(df).first()
    row_count = summary.training_rows
    price_stats = [FeatureStats(*summary[name]) for name in PRICE_FEATURES]
    label_stats = [
        lit(value).cast("double")
        for value in (price_stats[0].label_mean, price_stats[0].label_spread)
    ]
    category_stats = aggregate_categories(df).select(
        indicator_feature_stats(lit(row_count), *label_stats).alias("relation")
    )
    return (
        row_count,
        tuple(price_stats if row_count else ()),
        category_stats.select("relation.*"),
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted state of the indexer, encoder, scaler and selector, all computed from two aggregations."""

    vocabulary: Vocabulary
    prices: tuple[FeatureStats, ...]
    training_rows: int

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureSpace:
        row_count, price_stats, category_stats = compute_feature_stats(df)
        return cls(Vocabulary.of(category_stats), price_stats, row_count)

    @property
    def label_mean(self) -> float | None:
        return self.prices[0].label_mean if self.prices else None

    @property
    def label_spread(self) -> float | None:
        return self.prices[0].label_spread if self.prices else None

    @property
    def to_sample(self) -> float:
        """The factor that converts a population standard deviation to the sample one used by the scaler."""
        return (
            math.sqrt(self.training_rows / (self.training_rows - 1))
            if self.training_rows > 1
            else 0.0
        )

    def dimensions(self) -> DataFrame:
        """Return one row per ``dimension`` with its ``feature`` name, statistics, ``std_dev`` and ``f_score``."""
        indicators = self.vocabulary.dimensions().select(
            "dimension", *FeatureStats._fields
        )
        price_rows = [
            (self.vocabulary.offset(stats.input_column), *stats)
            for stats in self.prices
        ]
        price_df = small_table(
            indicators.sparkSession,
            price_rows,
            f"dimension BIGINT, {FEATURE_STATS_SCHEMA}",
        )
        unexplained_ratio = 1 - col("correlation") ** 2
        f_score = when(unexplained_ratio <= _PERFECT_FIT_TOLERANCE, math.inf).otherwise(
            col("correlation") ** 2 / unexplained_ratio * (self.training_rows - 2)
        )
        return indicators.unionByName(price_df).withColumns(
            {
                "feature": concat_ws("=", "input_column", "category"),
                "std_dev": col("spread") * self.to_sample,
                "f_score": when(lit(self.training_rows > 2), f_score),
            }
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` vector scaled to unit standard deviation. It is not centred, so it stays sparse."""
        std_devs = {column: col(f"{column}_spread") for column in CATEGORY_FEATURES}
        std_devs |= dict.fromkeys(PRICE_FEATURES, lit(0.0))
        std_devs |= {stats.input_column: lit(stats.spread) for stats in self.prices}
        vector = self.vocabulary.assemble(
            {name: std_dev * self.to_sample for name, std_dev in std_devs.items()}
        )
        return self.vocabulary.index(df, also=["spread"]).select(
            *df.columns, vector.alias("features")
        )

    def top(self, feature_count: int) -> list[Feature]:
        """Return the top ``feature_count`` features by descending F statistic, breaking ties by lowest dimension."""
        if feature_count < 1:
            raise ValueError("At least one feature must be kept")
        indicators = self.vocabulary.with_indicator().select(*FeatureStats._fields)
        candidates = indicators.union(
            small_table(indicators.sparkSession, self.prices, FEATURE_STATS_SCHEMA)
        )
        column_order = array_position(lit(list(INPUT_COLUMNS)), col("input_column"))
        top_rows = candidates.orderBy(
            selection_score(col("correlation")).desc(), column_order, "category"
        ).take(feature_count)
        return [
            Feature(
                self.vocabulary.dimension_of(*row[:2]),
                FeatureStats(*row),
                row.spread * self.to_sample,
            )
            for row in top_rows
        ]

    def select(self, df: DataFrame, feature_count: int) -> DataFrame:
        """Add a ``selected`` column with the scaled value of each ``top`` feature, including zeros."""
        entries = [
            struct(
                lit(feature.dimension),
                lit(feature.relation.name),
                feature.scaled_value(),
            ).cast(_SELECTED_FEATURE_TYPE)
            for feature in self.top(feature_count)
        ]
        return df.withColumn(
            "selected", array(*entries).cast(f"array<{_SELECTED_FEATURE_TYPE}>")
        )
