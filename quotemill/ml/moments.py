"""Sufficient statistics for the feature stages, stored per bucket to support incremental updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quotemill.ml.encoding import Vocabulary
from quotemill.ml.features import FeatureSpace
from quotemill.ml.inputs import PRICE_FEATURES
from quotemill.ml.relations import (
    FeatureStats,
    aggregate_categories,
    indicator_feature_stats,
    compute_price_stats,
)
from quotemill.sinks.files import write_table
from quotemill.workspace import collect_at_most

MAX_BUCKETS = 1_000_000


@dataclass(frozen=True)
class Moments:
    """Price feature statistics (``prices``) and ticker and date aggregates (``tallies``) per ``bucket``."""

    prices: DataFrame
    tallies: DataFrame

    @classmethod
    def of(cls, df: DataFrame, bucket: Column) -> Moments:
        bucketed_df = df.withColumn("bucket", bucket)
        return cls(
            compute_price_stats(bucketed_df, ["bucket"]),
            aggregate_categories(bucketed_df, ["bucket"]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Moments:
        return cls(
            spark.read.parquet(f"{path}/prices"), spark.read.parquet(f"{path}/tallies")
        )

    def save(self, path: str) -> Moments:
        return Moments(
            write_table(self.prices, f"{path}/prices"),
            write_table(self.tallies, f"{path}/tallies"),
        )

    def replacing(self, buckets: Collection[int], updates: Moments) -> Moments:
        is_unchanged = ~col("bucket").isin(list(buckets))
        return Moments(
            self.prices.filter(is_unchanged).union(updates.prices),
            self.tallies.filter(is_unchanged).union(updates.tallies),
        )

    def feature_space(self) -> FeatureSpace:
        """Merge the per-bucket statistics into a feature space equivalent to one fitted on all rows."""
        buckets = collect_at_most(self.prices, MAX_BUCKETS, "buckets")
        row_counts = [bucket.training_rows for bucket in buckets]
        price_stats = tuple(
            _pool_stats([FeatureStats(*b[name]) for b in buckets], row_counts)
            for name in PRICE_FEATURES
            if buckets
        )
        label_stats = (
            (price_stats[0].label_mean, price_stats[0].label_spread)
            if price_stats
            else (0.0, 0.0)
        )

        count = col("category_rows")
        mean = col("category_label")
        category_aggregates = self.tallies.groupBy("input_column", "category").agg(
            F.sum(count).alias("category_rows"),
            (F.sum(count * mean) / F.sum(count)).alias("category_label"),
        )
        category_stats = category_aggregates.select(
            indicator_feature_stats(*map(lit, (sum(row_counts), *label_stats))).alias(
                "relation"
            )
        )
        return FeatureSpace(
            Vocabulary.of(category_stats.select("relation.*")),
            price_stats,
            sum(row_counts),
        )


def _pool_stats(
    bucket_stats: Sequence[FeatureStats], row_counts: Sequence[int]
) -> FeatureStats:
    """Pool statistics by summing the within-bucket and between-bucket components of variance and covariance."""
    means = np.array([(stats.mean, stats.label_mean) for stats in bucket_stats])
    std_devs = np.array([(stats.spread, stats.label_spread) for stats in bucket_stats])
    # Shift by the first bucket's mean so a constant column's standard deviation stays exactly zero.
    mean = means[0] + np.average(means - means[0], axis=0, weights=row_counts)
    std_dev = np.sqrt(
        np.average(std_devs**2 + (means - mean) ** 2, axis=0, weights=row_counts)
    )
    within_covariances = np.array(
        [stats.correlation or 0.0 for stats in bucket_stats]
    ) * std_devs.prod(axis=1)
    covariance = np.average(
        within_covariances + (means - mean).prod(axis=1), weights=row_counts
    )
    correlation = (
        float(np.clip(covariance / std_dev.prod(), -1, 1)) if std_dev.all() else None
    )
    (feature_mean, label_mean), (feature_std_dev, label_std_dev) = (
        mean.tolist(),
        std_dev.tolist(),
    )
    return FeatureStats(
        bucket_stats[0].input_column,
        None,
        feature_mean,
        feature_std_dev,
        correlation,
        label_mean,
        label_std_dev,
    )
