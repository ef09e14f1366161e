"""Evaluation of the closing-price model: monthly metrics, outliers, backtesting and cross-validation.

All functions expect valid training rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from quotemill.functions.dates import year_month
from quotemill.ml.elastic_net import DEFAULT_NET, ElasticNet
from quotemill.ml.grouped import best_feature_per_group
from quotemill.ml.inputs import CATEGORY_FEATURES, LABEL, PRICE_FEATURES
from quotemill.ml.model import ClosePriceModel
from quotemill.ml.relations import feature_value, spread
from quotemill.operators.joins import balanced_join
from quotemill.operators.numbering import number_rows, number_distinct_values
from quotemill.workspace import materialize

PENALTIES = (0.03, 0.3, 3.0, 30.0)
L1_RATIOS = (0.2, 0.8, 1.0)

# Minimum outlier threshold, so floating-point error is not flagged when the RMSE is near zero.
_EPSILON = 1e-6
_MODEL_COLUMNS = (*CATEGORY_FEATURES, *PRICE_FEATURES, LABEL)


def error_by_month(model: ClosePriceModel, df: DataFrame) -> DataFrame:
    """Compute error metrics per month. ``r2`` uses that month's mean close as the baseline."""
    residual = col(LABEL) - model.prediction()
    return (
        _with_month(df.filter(model.unscorable().isNull()), "year_month")
        .groupBy("year_month")
        .agg(
            count("*").alias("row_count"),
            _rmse(residual).alias("rmse"),
            avg(F.abs(residual)).alias("mae"),
            (1 - try_divide(_rmse(residual), spread(LABEL)) ** 2).alias("r2"),
        )
    )


def find_outliers(
    model: ClosePriceModel, df: DataFrame, rmse_multiplier: float = 3.0
) -> DataFrame:
    """Return rows whose absolute ``residual`` exceeds ``rmse_multiplier`` times the overall RMSE."""
    residual = col("residual")
    scored_df = df.withColumn("prediction", model.prediction())
    scored_df = scored_df.withColumn("residual", col(LABEL) - col("prediction"))
    rmse = scored_df.agg(_rmse(residual)).first()[0] or 0.0
    return scored_df.filter(F.abs(residual) > max(_EPSILON, rmse_multiplier * rmse))


def walk_forward(df: DataFrame, net: ElasticNet = DEFAULT_NET) -> DataFrame:
    """Fit the single-feature model on each month and test it on the next month that has rows."""
    models = materialize(
        best_feature_per_group(_with_month(df, "train_month"), "train_month")
    )
    month_pairs = number_distinct_values(models, "train_month").select(
        "train_month", col("after").alias("test_month")
    )
    test_df = balanced_join(
        _with_month(df, "test_month"),
        materialize(models.join(month_pairs, "train_month")),
        "test_month",
    )
    return test_df.groupBy("train_month", "test_month").agg(
        F.max("training_rows").alias("train_rows"),
        count("*").alias("test_rows"),
        F.max(net.slope(col("relation"))).alias("slope"),
        _held_out_rmse(net).alias("rmse"),
    )


def cross_validate(
    df: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    l1_ratios: Sequence[float] = L1_RATIOS,
    num_folds: int = 3,
) -> DataFrame:
    """Compute the single-feature model's cross-validated RMSE for each penalty and L1 ratio.

    Dates are assigned to folds round-robin. The held-out fold is excluded from the vocabulary, feature
    selection and fitting. Only the last step depends on the penalty, so evaluating the full grid takes
    no more passes than evaluating one parameter combination.
    """
    dates = number_rows(df.select("date").distinct(), ["date"], "number")
    date_folds = dates.select("date", (col("number") % num_folds).alias("fold"))
    held_out_df = balanced_join(df.select(*_MODEL_COLUMNS), date_folds, "date")
    other_folds = array(
        *[(col("fold") + offset) % num_folds for offset in range(1, num_folds)]
    )
    models = best_feature_per_group(
        held_out_df.select(*_MODEL_COLUMNS, explode(other_folds).alias("fold")), "fold"
    )
    scores = [
        struct(
            lit(float(penalty)).alias("penalty"),
            lit(float(l1_ratio)).alias("mix"),
            _held_out_rmse(ElasticNet(penalty, l1_ratio)).alias("rmse"),
        )
        for penalty in penalties
        for l1_ratio in l1_ratios
    ]
    test_df = balanced_join(held_out_df, materialize(models), "fold")
    return test_df.agg(array(*scores).alias("scores")).select(inline("scores"))


def _with_month(df: DataFrame, month_column: str) -> DataFrame:
    return df.select(*_MODEL_COLUMNS, year_month().alias(month_column)).filter(
        col(month_column).isNotNull()
    )


def _held_out_rmse(net: ElasticNet) -> Column:
    stats = col("relation")
    return _rmse(col(LABEL) - net.predict(stats, feature_value(stats)))


def _rmse(residual: Column) -> Column:
    return sqrt(avg(residual * residual))
