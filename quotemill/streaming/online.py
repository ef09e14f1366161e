"""Online closing-price regression: predict each quote first, then train on it.

The model is a single-feature elastic net on whichever of open, high and low is most correlated with close. Twelve
running sums are its sufficient statistics and the job's only state. Cumulative sums in arrival order give each quote
the exact model fitted on all preceding quotes, so scoring runs in parallel. A record is buffered until no unread
backlog record can precede it, so predictions do not depend on micro-batch boundaries within the backlog.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, sqrt, try_divide, when
from pyspark.sql.types import StringType, StructType

from quotemill.functions.prices import is_finite
from quotemill.ml.elastic_net import DEFAULT_NET, ElasticNet
from quotemill.ml.grouped import PRICE_TIE_TOLERANCE
from quotemill.ml.inputs import LABEL, PRICE_FEATURES
from quotemill.ml.relations import build_stats_struct, select_most_correlated
from quotemill.operators.ordered import ordered_scan, sum_before
from quotemill.schemas import ARRIVAL_ORDER, POSITION, PRICES, build_schema
from quotemill.sinks.versions import VersionStore
from quotemill.sources.topics import Topic
from quotemill.streaming.backlog import OrderedBatch, start_in_order
from quotemill.streaming.landing import Feed, start_on_decoded
from quotemill.streaming.runtime import StreamJob
from quotemill.workspace import cached

_PREDICTIONS_SCHEMA = (
    "msg_partition BIGINT, msg_offset BIGINT, stockid STRING, close DOUBLE, "
    "prediction DOUBLE, feature STRING, learned_rows BIGINT"
)
ALREADY_PASSED = "already_passed"


def start_online_regression(
    quotes: Topic,
    folder: str,
    *,
    net: ElasticNet = DEFAULT_NET,
    every: str | None = None,
) -> StreamJob:
    """Append a prediction for each distinct record with a finite open, high and low.

    A record is used for training if its close is also finite. ``learned_rows`` is the number of training records
    behind the prediction, which is null if there are none. A record whose partition has already advanced past its
    offset, such as a redelivery, is rejected because the model may already have been trained on its close.
    """
    output = VersionStore(quotes.log.spark, f"{folder}/output")

    def select_scorable(df: DataFrame) -> DataFrame:
        return df.filter(is_finite(*PRICE_FEATURES)).select(
            *POSITION, "stockid", *PRICES
        )

    def process_batch(batch: OrderedBatch) -> None:
        if output.has(batch.number):
            return
        latest_version = output.latest()
        stats = (
            _RunningStats(**(latest_version.path / "sums.json").read_json())
            if latest_version
            else _RunningStats()
        )
        late_df = (
            batch.records.filter("is_behind")
            .drop("is_behind")
            .withColumn("reason", lit(ALREADY_PASSED))
        )
        with cached(
            batch.records.filter("NOT is_behind").distinct()
        ) as incoming_df, output.publishing(batch.number) as path:
            stats = stats.anchored_in(incoming_df)
            stats.predict_in_turn(incoming_df, net).write.parquet(f"{path}/rows")
            late_df.write.parquet(f"{path}/passed")
            (path / "sums.json").write_json(asdict(stats.including(incoming_df)))

    def start_job(quotes: Topic) -> StreamJob:
        return StreamJob(
            start_in_order(
                quotes,
                select_scorable,
                process_batch,
                folder,
                every,
                across_partitions=True,
            ),
            result=lambda: output.read_all(StructType.fromDDL(_PREDICTIONS_SCHEMA)),
            set_aside=lambda: output.read_all(
                build_schema(
                    select_scorable(quotes.read()).schema, reason=StringType()
                ),
                "passed",
            ),
        )

    return start_on_decoded(
        {"quotes": Feed(quotes)},
        start_job,
        folder,
        group="online-regression",
        every=every,
    )


@dataclass(frozen=True)
class _RunningStats:
    """Running sums over all training quotes. Prices are shifted by the first quote's for numerical stability."""

    origin: dict[str, float] = field(default_factory=dict)
    sums: dict[str, float] = field(default_factory=dict)

    def anchored_in(self, quotes: DataFrame) -> _RunningStats:
        if self.origin:
            return self
        first_row = (
            quotes.filter(is_finite(LABEL))
            .orderBy(*ARRIVAL_ORDER)
            .select(*PRICES)
            .first()
        )
        return _RunningStats(first_row.asDict()) if first_row else self

    def including(self, quotes: DataFrame) -> _RunningStats:
        batch_sums = (
            quotes.agg(
                *[F.sum(term).alias(name) for name, term in self._terms().items()]
            )
            .first()
            .asDict()
        )
        return _RunningStats(
            self.origin,
            {
                name: self.sums.get(name, 0.0) + (batch_sums[name] or 0.0)
                for name in batch_sums
            },
        )

    def predict_in_turn(self, quotes: DataFrame, net: ElasticNet) -> DataFrame:
        terms = self._terms()
        feature_stats = col("relation")
        feature_value = coalesce(
            *[
                when(feature_stats["input_column"] == name, col(name))
                for name in PRICE_FEATURES
            ]
        )
        return (
            ordered_scan(
                quotes,
                [],
                ARRIVAL_ORDER,
                {name: sum_before(term) for name, term in terms.items()},
            )
            .withColumns({name: col(name) + self.sums.get(name, 0.0) for name in terms})
            .withColumns(
                {f"{name}_relation": self._relation(name) for name in PRICE_FEATURES}
            )
            .withColumn(
                "relation",
                select_most_correlated(
                    [col(f"{name}_relation") for name in PRICE_FEATURES],
                    PRICE_TIE_TOLERANCE,
                ),
            )
            .select(
                *POSITION,
                "stockid",
                LABEL,
                net.predict(feature_stats, feature_value).alias("prediction"),
                feature_stats["input_column"].alias("feature"),
                col("count").cast("long").alias("learned_rows"),
            )
        )

    def _terms(self) -> dict[str, Column]:
        """Return expressions for a quote's contribution to each running sum."""
        shifted_prices = {
            name: col(name) - self.origin.get(name, 0.0) for name in PRICES
        }
        terms = {"count": lit(1.0)}
        terms |= {f"{name}_sum": price for name, price in shifted_prices.items()}
        terms |= {
            f"{name}_by_{name}": price * price for name, price in shifted_prices.items()
        }
        terms |= {
            f"{name}_by_{LABEL}": shifted_prices[name] * shifted_prices[LABEL]
            for name in PRICE_FEATURES
        }
        return {name: when(is_finite(LABEL), term) for name, term in terms.items()}

    def _relation(self, feature: str) -> Column:
        def mean(sum_name: str) -> Column:
            return try_divide(sum_name, "count")

        def covariance(a: str, b: str) -> Column:
            return mean(f"{a}_by_{b}") - mean(f"{a}_sum") * mean(f"{b}_sum")

        stddev, label_stddev = (
            sqrt(greatest(covariance(x, x), lit(0.0))) for x in (feature, LABEL)
        )
        return build_stats_struct(
            input_column=lit(feature),
            mean=mean(f"{feature}_sum") + self.origin.get(feature, 0.0),
            spread=stddev,
            correlation=try_divide(covariance(feature, LABEL), stddev * label_stddev),
            label_mean=mean(f"{LABEL}_sum") + self.origin.get(LABEL, 0.0),
            label_spread=label_stddev,
        )
