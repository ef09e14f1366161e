"""Feature and label statistics sufficient for scaling, ranking and single-feature regression.

Statistics are stored in structs with the fields of ``FeatureStats``. ``spread`` and ``label_spread`` are
population standard deviations, and ``correlation`` is null if the feature or the label is constant.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    nanvl,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quotemill.ml.inputs import CATEGORY_FEATURES, LABEL, PRICE_FEATURES

# Correlations equal to this many decimal places differ only by floating-point error and are treated as tied.
TIE_DECIMAL_PLACES = 12

FEATURE_STATS_SCHEMA = (
    "input_column STRING, category STRING, mean DOUBLE, spread DOUBLE, "
    "correlation DOUBLE, label_mean DOUBLE, label_spread DOUBLE"
)


class FeatureStats(NamedTuple):
    """Statistics for a price feature if ``category`` is None, otherwise for that category's one-hot indicator."""

    input_column: str
    category: str | None
    mean: float
    spread: float
    correlation: float | None
    label_mean: float
    label_spread: float

    @property
    def name(self) -> str:
        return (
            self.input_column
            if self.category is None
            else f"{self.input_column}={self.category}"
        )

    def value(self) -> Column:
        """Return the feature's unscaled value for a quote."""
        column = col(self.input_column)
        return (
            column
            if self.category is None
            else column.eqNullSafe(self.category).cast("double")
        )

    def standardized(self) -> Column:
        """Return the value standardized to zero mean and unit variance, or zero for a constant feature."""
        return (self.value() - self.mean) / self.spread if self.spread else lit(0.0)


def build_stats_struct(**fields: Column) -> Column:
    """Build a ``FeatureStats`` struct, clamping the correlation to [-1, 1] to guard against floating-point error."""
    correlation = nanvl(fields["correlation"], lit(None))
    fields["correlation"] = when(F.abs(correlation) > 1, signum(correlation)).otherwise(
        correlation
    )
    fields.setdefault("category", lit(None).cast("string"))
    return struct(*[fields[name].alias(name) for name in FeatureStats._fields])


def spread(column: str) -> Column:
    """Return an aggregate expression for the population standard deviation.

    The result is exactly zero for a constant column, which merging partial variances does not guarantee.
    """
    return when(F.min(column) == F.max(column), 0.0).otherwise(stddev_pop(column))


def numeric_feature_stats(column: str, label: str = LABEL) -> Column:
    """Return an aggregate expression for a numeric column's feature statistics."""
    return build_stats_struct(
        input_column=lit(column),
        mean=_mean(column),
        spread=spread(column),
        correlation=try_divide(
            covar_pop(column, label), spread(column) * spread(label)
        ),
        label_mean=_mean(label),
        label_spread=spread(label),
    )


def compute_price_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ``training_rows`` count and a statistics column named after each price feature."""
    stats_columns = [numeric_feature_stats(name).alias(name) for name in PRICE_FEATURES]
    return df.groupBy(*by).agg(count("*").alias("training_rows"), *stats_columns)


def unpivot_categories(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot the categorical features into ``input_column`` and ``category``, retaining ``id_columns``."""
    return df.unpivot(
        list(id_columns), list(CATEGORY_FEATURES), "input_column", "category"
    )


def aggregate_categories(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and mean label per group and category, without materializing one-hot columns."""
    return (
        unpivot_categories(df, [*by, LABEL])
        .groupBy(*by, "input_column", "category")
        .agg(count("*").alias("category_rows"), avg(LABEL).alias("category_label"))
    )


def indicator_feature_stats(
    total_rows: Column, label_mean: Column, label_std_dev: Column
) -> Column:
    """Compute a one-hot indicator's statistics from its row in the ``aggregate_categories`` output."""
    frequency = col("category_rows") / total_rows
    indicator_std_dev = sqrt(
        frequency * ((total_rows - col("category_rows")) / total_rows)
    )
    covariance = frequency * (col("category_label") - label_mean)
    return build_stats_struct(
        input_column=col("input_column"),
        category=col("category"),
        mean=frequency,
        spread=indicator_std_dev,
        correlation=try_divide(covariance, indicator_std_dev * label_std_dev),
        label_mean=label_mean,
        label_spread=label_std_dev,
    )


def selection_score(correlation: Column) -> Column:
    """Return a score that ranks features in F statistic order. P-values would underflow to zero for strong features."""
    return F.round(F.abs(zeroifnull(correlation)), TIE_DECIMAL_PLACES)


def select_most_correlated(
    candidates: Sequence[Column], tolerance: float = 10.0**-TIE_DECIMAL_PLACES
) -> Column:
    """Return the first non-null candidate whose absolute correlation is within ``tolerance`` of the maximum."""
    scores = [F.abs(zeroifnull(stats["correlation"])) for stats in candidates]
    threshold = greatest(*scores) - tolerance
    return coalesce(
        *[
            when(score >= threshold, stats)
            for score, stats in zip(scores, candidates, strict=True)
        ]
    )


def feature_value(stats: Column) -> Column:
    """Return a quote's unscaled value for the feature identified by the ``stats`` struct."""
    indicators = {
        name: (col(name) == stats["category"]).cast("double")
        for name in CATEGORY_FEATURES
    }
    values = indicators | {name: col(name) for name in PRICE_FEATURES}
    return coalesce(
        *[when(stats["input_column"] == name, value) for name, value in values.items()]
    )


def _mean(column: str) -> Column:
    return when(F.min(column) == F.max(column), F.min(column)).otherwise(avg(column))
