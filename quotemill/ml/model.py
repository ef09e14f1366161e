"""The closing-price model: elastic net regression on the features that best explain the close.

Its inputs include the same day's high and low, so it fits completed trading days and is not a forecast.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from quotemill import defaults
from quotemill.ml.elastic_net import DEFAULT_NET, ElasticNet
from quotemill.ml.encoding import Vocabulary
from quotemill.ml.features import Feature, FeatureSpace
from quotemill.ml.inputs import LABEL, missing_input_reason
from quotemill.ml.relations import FEATURE_STATS_SCHEMA, FeatureStats
from quotemill.storage import SharedPath
from quotemill.workspace import small_table

TERMS_SCHEMA = (
    "dimension BIGINT, feature STRING, slope DOUBLE, coefficient DOUBLE, "
    "intercept DOUBLE, training_rows BIGINT"
)


class Term(NamedTuple):
    """A selected feature and its weight: ``slope`` for the unscaled value, ``coefficient`` for the scaled value."""

    feature: Feature
    slope: float

    @property
    def coefficient(self) -> float:
        return self.slope * self.feature.std_dev


@dataclass(frozen=True)
class ClosePriceModel:
    """A fitted linear model of the closing price.

    Scoring is a column expression over the selected terms, so it also works on streaming DataFrames.
    A model fitted on empty input has no terms and cannot score any rows.
    """

    space: FeatureSpace
    terms: tuple[Term, ...]
    net: ElasticNet

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_count: int = defaults.FEATURE_COUNT,
        net: ElasticNet = DEFAULT_NET,
    ) -> ClosePriceModel:
        """Fit every stage on ``df``, which must contain only valid training rows."""
        return cls.in_space(FeatureSpace.fit(df), df, feature_count, net)

    @classmethod
    def in_space(
        cls, space: FeatureSpace, df: DataFrame, feature_count: int, net: ElasticNet
    ) -> ClosePriceModel:
        """Fit the model using a ``space`` already fitted on ``df``. A single-feature fit does not scan ``df``."""
        features = space.top(feature_count)
        return cls(
            space, tuple(map(Term, features, _fit_slopes(features, df, net))), net
        )

    @property
    def intercept(self) -> float | None:
        if not self.terms:
            return None
        return self.space.label_mean - sum(
            slope * feature.relation.mean for feature, slope in self.terms
        )

    def unscorable(self) -> Column:
        """Return the reason a quote cannot be scored, or null if it can. Unseen tickers and dates are allowed."""
        return missing_input_reason() if self.terms else lit("no_model")

    def prediction(self) -> Column:
        weighted_values = [
            slope * feature.relation.value() for feature, slope in self.terms
        ]
        return sum(weighted_values, lit(self.intercept).cast("double"))

    def transform(self, quotes: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``features``, the scaled values of the selected features in rank order."""
        features = array(*[term.feature.scaled_value() for term in self.terms]).cast(
            "array<double>"
        )
        return quotes.withColumns(
            {"features": features, "prediction": self.prediction()}
        )

    def describe(self) -> DataFrame:
        """Return a model summary with one row per term."""
        model_values = (self.intercept, self.space.training_rows)
        rows = [
            (
                term.feature.dimension,
                term.feature.relation.name,
                term.slope,
                term.coefficient,
                *model_values,
            )
            for term in self.terms
        ]
        return small_table(
            self.space.vocabulary.distinct.sparkSession, rows, TERMS_SCHEMA
        )

    def save(self, path: str) -> None:
        """Write every fitted stage to a new folder: the categories as Parquet and the rest as JSON."""
        categories = self.space.vocabulary.categories
        categories.write.parquet(f"{path}/categories")
        terms = [
            feature._asdict() | {"relation": feature.relation._asdict(), "slope": slope}
            for feature, slope in self.terms
        ]
        SharedPath(categories.sparkSession, f"{path}/model.json").write_json(
            {
                "net": asdict(self.net),
                "training_rows": self.space.training_rows,
                "category_counts": dict(self.space.vocabulary.counts),
                "prices": [stats._asdict() for stats in self.space.prices],
                "terms": terms,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClosePriceModel:
        metadata = SharedPath(spark, f"{path}/model.json").read_json()
        reader = spark.read.schema(f"{FEATURE_STATS_SCHEMA}, category_index BIGINT")
        vocabulary = Vocabulary.of_stored(reader.parquet(f"{path}/categories"))
        price_stats = tuple(FeatureStats(**stats) for stats in metadata["prices"])
        terms = tuple(
            Term(
                Feature(
                    term["dimension"], FeatureStats(**term["relation"]), term["std_dev"]
                ),
                term["slope"],
            )
            for term in metadata["terms"]
        )
        return cls(
            FeatureSpace(vocabulary, price_stats, metadata["training_rows"]),
            terms,
            ElasticNet(**metadata["net"]),
        )


def _fit_slopes(features: list[Feature], df: DataFrame, net: ElasticNet) -> list[float]:
    """Solve a single slope in closed form without scanning ``df``, or fit multiple slopes jointly with MLlib."""
    if not features or not features[0].relation.correlation:
        return [0.0] * len(features)
    if len(features) == 1:
        stats_df = small_table(
            df.sparkSession, [features[0].relation], FEATURE_STATS_SCHEMA
        )
        return list(stats_df.select(net.slope(struct(*FeatureStats._fields))).first())
    vector = array_to_vector(array(*[feature.scaled_value() for feature in features]))
    coefficients = (
        net.estimator().fit(df.select(vector.alias("features"), LABEL)).coefficients
    )
    return [
        float(coefficient) / feature.std_dev if feature.std_dev else 0.0
        for feature, coefficient in zip(features, coefficients.toArray(), strict=True)
    ]
