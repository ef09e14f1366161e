"""Fit a single-feature model per group, using a few aggregations shared by all groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, min_by, struct, when

from quotemill.functions.prices import is_finite
from quotemill.ml.elastic_net import DEFAULT_NET, ElasticNet
from quotemill.ml.inputs import CATEGORY_FEATURES, LABEL, PRICE_FEATURES
from quotemill.ml.relations import (
    aggregate_categories,
    indicator_feature_stats,
    compute_price_stats,
    selection_score,
    select_most_correlated,
)
from quotemill.operators.joins import balanced_join
from quotemill.workspace import materialize

# A ticker's prices are often perfectly collinear, so their correlations differ only by floating-point error.
PRICE_TIE_TOLERANCE = 1e-9


def fit_per_ticker(quotes: DataFrame, net: ElasticNet = DEFAULT_NET) -> DataFrame:
    """Regress each ticker's close on its most correlated price feature, using only quotes with finite prices."""
    valid_df = quotes.filter(
        col("ticker").isNotNull() & is_finite(*PRICE_FEATURES, LABEL)
    )
    best_feature = select_most_correlated(
        [col(name) for name in PRICE_FEATURES], PRICE_TIE_TOLERANCE
    )
    stats = col("relation")
    return (
        compute_price_stats(valid_df, by=["ticker"])
        .withColumn("relation", best_feature)
        .select(
            "ticker",
            "training_rows",
            stats["input_column"].alias("feature"),
            net.slope(stats).alias("slope"),
            net.intercept(stats).alias("intercept"),
        )
    )


def best_feature_per_group(df: DataFrame, group_column: str) -> DataFrame:
    """Return each group's ``training_rows`` count and the statistics of its best feature, as ``relation``.

    Each group has its own vocabulary, so the result matches running ``ClosePriceModel.fit`` on that group alone.
    """
    input_column = col("input_column")
    category = col("category")
    category_aggregates = materialize(aggregate_categories(df, by=[group_column]))
    last_categories = category_aggregates.groupBy(group_column, input_column).agg(
        F.max(category).alias("last_category")
    )
    summaries = materialize(
        compute_price_stats(df, by=[group_column]).join(last_categories, group_column)
    )

    price_stats = col(PRICE_FEATURES[0])
    indicator_stats = indicator_feature_stats(
        col("training_rows"), price_stats["label_mean"], price_stats["label_spread"]
    )
    indicator = col("indicator")
    sort_key = struct(
        indicator.isNull(),
        -selection_score(indicator["correlation"]),
        array_position(lit(list(CATEGORY_FEATURES)), input_column),
        category,
    )
    candidates = ("indicator", *PRICE_FEATURES)
    return (
        balanced_join(category_aggregates, summaries, group_column, "input_column")
        .withColumn(
            "indicator", when(category != col("last_category"), indicator_stats)
        )
        .groupBy(group_column)
        .agg(min_by(struct("training_rows", *candidates), sort_key).alias("best"))
        .select(group_column, "best.*")
        .select(
            group_column,
            "training_rows",
            select_most_correlated([col(name) for name in candidates]).alias(
                "relation"
            ),
        )
    )
