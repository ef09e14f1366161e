"""The elastic-net penalty (Zou and Hastie, 2005) and its closed-form solution for a single feature."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, signum, when

from quotemill import defaults
from quotemill.ml.inputs import LABEL


@dataclass(frozen=True)
class ElasticNet:
    """Minimizes ``mse / 2 + l1 * sum(|b|) + l2 * sum(b ** 2) / (2 * label stddev)``, as MLlib does.

    Each ``b`` is a coefficient times its feature's standard deviation. ``mix`` is the L1 ratio of ``penalty``.
    """

    penalty: float = defaults.PENALTY
    mix: float = defaults.L1_RATIO

    def __post_init__(self) -> None:
        if not (self.penalty >= 0 and 0 <= self.mix <= 1):
            raise ValueError(
                "The penalty must not be negative, and the mix must lie between 0 and 1"
            )

    @property
    def l1(self) -> float:
        return self.penalty * self.mix

    @property
    def l2(self) -> float:
        return self.penalty * (1 - self.mix)

    def slope(self, stats: Column) -> Column:
        """Return the univariate coefficient of an unscaled feature, given feature and label summary statistics."""
        correlation = stats["correlation"]
        label_stddev = stats["label_spread"]
        soft_thresholded = greatest(
            F.abs(correlation) * label_stddev - self.l1, lit(0.0)
        )
        slope = (
            signum(correlation)
            * soft_thresholded
            / (stats["spread"] * (1 + self.l2 / label_stddev))
        )
        return when(soft_thresholded > 0, slope).otherwise(0.0)

    def intercept(self, stats: Column) -> Column:
        return self.predict(stats, lit(0.0))

    def predict(self, stats: Column, value: Column) -> Column:
        return stats["label_mean"] + self.slope(stats) * (value - stats["mean"])

    def estimator(self) -> LinearRegression:
        """Build an MLlib estimator for multiple features.

        Prices are nearly collinear, so MLlib's default ``maxIter`` and ``tol`` are not enough to converge.
        """
        return LinearRegression(
            labelCol=LABEL,
            regParam=self.penalty,
            elasticNetParam=self.mix,
            maxIter=2_000,
            tol=1e-12,
        )


DEFAULT_NET = ElasticNet()
