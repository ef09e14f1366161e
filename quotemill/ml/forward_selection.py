"""Forward feature selection: greedily add the feature that explains the most remaining variance.

No per-candidate regression is needed. Each candidate tracks its residual variance and the part of its
correlation with the close that the selected features do not explain. Selecting a feature updates both with
one step of a pivoted Cholesky factorization, which needs only its correlation with the other candidates.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    struct,
    when,
    zeroifnull,
)

from quotemill.ml.features import FeatureSpace, compute_feature_stats
from quotemill.ml.inputs import LABEL
from quotemill.ml.relations import (
    FEATURE_STATS_SCHEMA,
    TIE_DECIMAL_PLACES,
    FeatureStats,
)
from quotemill.workspace import materialize, small_table

# A residual variance ratio below this is floating-point error and is treated as fully explained.
_RESIDUAL_TOLERANCE = 1e-13


def select_forward(rows: DataFrame, count: int = 3) -> DataFrame:
    """Return one row per ``step`` with the added ``dimension`` and ``feature`` and the least-squares ``rmse`` so far."""
    space = FeatureSpace.fit(rows)
    candidates = space.dimensions().select(
        "dimension",
        "feature",
        struct(*FeatureStats._fields).alias("relation"),
        (col("spread") > 0).cast("double").alias("own_variance"),
        zeroifnull("correlation").alias("own_correlation"),
        array().cast("array<double>").alias("loadings"),
    )
    has_residual_variance = col("own_variance") > _RESIDUAL_TOLERANCE
    gain = when(
        has_residual_variance, col("own_correlation") ** 2 / col("own_variance")
    ).otherwise(0.0)

    num_steps = min(count, space.vocabulary.vector_size) if space.training_rows else 0
    selected, unexplained_ratio = [], 1.0
    for step in range(1, num_steps + 1):
        best = (
            candidates.withColumn("gain", gain)
            .orderBy(F.round("gain", TIE_DECIMAL_PLACES).desc(), "dimension")
            .first()
        )
        unexplained_ratio = (
            unexplained_ratio - best.gain
            if unexplained_ratio - best.gain > _RESIDUAL_TOLERANCE
            else 0.0
        )
        selected.append(
            (
                step,
                best.dimension,
                best.feature,
                space.label_spread * math.sqrt(unexplained_ratio),
            )
        )
        candidates = candidates.filter(col("dimension") != best.dimension)
        if step < num_steps and best.own_variance > _RESIDUAL_TOLERANCE:
            candidates = materialize(_orthogonalize_candidates(best, candidates, rows))
    return small_table(
        rows.sparkSession,
        selected,
        "step INT, dimension BIGINT, feature STRING, rmse DOUBLE",
    )


def _orthogonalize_candidates(
    pivot: Row, candidates: DataFrame, rows: DataFrame
) -> DataFrame:
    _, price_stats, category_stats = compute_feature_stats(
        rows.withColumn(LABEL, FeatureStats(*pivot.relation).value())
    )
    pivot_correlations = category_stats.unionByName(
        small_table(rows.sparkSession, price_stats, FEATURE_STATS_SCHEMA)
    ).select(
        concat_ws("=", "input_column", "category").alias("feature"),
        zeroifnull("correlation").alias("with_best"),
    )
    explained_correlation = sum(
        col("loadings")[i] * value for i, value in enumerate(pivot.loadings)
    )
    pivot_norm = math.sqrt(pivot.own_variance)
    loading = (col("with_best") - explained_correlation) / pivot_norm
    return candidates.join(pivot_correlations, "feature").select(
        "dimension",
        "feature",
        "relation",
        (col("own_variance") - loading * loading).alias("own_variance"),
        (col("own_correlation") - loading * (pivot.own_correlation / pivot_norm)).alias(
            "own_correlation"
        ),
        array_append("loadings", loading).alias("loadings"),
    )
