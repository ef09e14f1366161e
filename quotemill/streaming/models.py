"""Streaming jobs that score quotes with a saved closing-price model or retrain it as quotes change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from quotemill import defaults
from quotemill.functions.dates import date_matches
from quotemill.ml.elastic_net import DEFAULT_NET, ElasticNet
from quotemill.ml.inputs import training_exclusion_reason
from quotemill.ml.model import TERMS_SCHEMA, ClosePriceModel
from quotemill.ml.moments import Moments
from quotemill.operators.latest import latest_per_key
from quotemill.schemas import ARRIVAL_ORDER, POSITION, PRICES
from quotemill.sinks.keyed import DELETED, KeyedTable
from quotemill.sinks.versions import VersionStore
from quotemill.streaming.runtime import (
    StreamJob,
    start_batches,
    start_validated_appends,
)
from quotemill.workspace import cached, small_table

_MODEL_INPUT = ("stockid", "ticker", "date", *PRICES)


def start_scoring(
    quotes: DataFrame,
    model_path: str,
    folder: str,
    *,
    date_pattern: str | None = defaults.MONITOR_DATES,
    every: str | None = None,
) -> StreamJob:
    """Append a saved model's prediction for each matching quote, and quarantine quotes that cannot be scored."""
    model = ClosePriceModel.load(quotes.sparkSession, model_path)
    scored_df = model.transform(quotes.filter(date_matches(date_pattern))).withColumn(
        "reason", model.unscorable()
    )
    return start_validated_appends(
        scored_df,
        folder,
        [*POSITION, "stockid", "close", "prediction"],
        quotes.columns,
        every,
    )


def start_model_refresh(
    quotes: DataFrame,
    folder: str,
    *,
    date_pattern: str | None = defaults.TRAINING_DATES,
    feature_count: int = defaults.FEATURE_COUNT,
    net: ElasticNet = DEFAULT_NET,
    keep: int | None = 10,
    every: str | None = None,
) -> StreamJob:
    """Publish a new model whenever a batch changes the training data. The job's result describes the latest model.

    Change detection reads only the buckets containing the batch's ids. Training rows are bucketed by ticker, with
    moments stored per bucket, and only the affected buckets are re-aggregated. Subtracting superseded revisions from
    running sums would be cheaper, but an extreme outlier would leave floating-point error even after its correction.
    The last ``keep`` models are retained.
    """
    spark = quotes.sparkSession
    revisions = quotes.filter(
        date_matches(date_pattern) & col("stockid").isNotNull()
    ).select(*_MODEL_INPUT, *POSITION)
    quotes_table = KeyedTable(
        spark, f"{folder}/quotes", revisions.schema, ["stockid"], bucket_by="stockid"
    )
    training_table = KeyedTable(
        spark,
        f"{folder}/training",
        revisions.schema,
        ["ticker", "stockid"],
        bucket_by="ticker",
    )
    model_store = VersionStore(spark, f"{folder}/models", keep)

    def retrain_and_publish(changes: DataFrame, batch_id: int) -> None:
        if not (affected_buckets := training_table.buckets_of(changes)):
            return
        training_table.upsert(changes, one_per_key=True)
        moments = Moments.of(
            training_table.read(buckets=affected_buckets), training_table.bucket()
        )
        if latest_version := model_store.latest():
            moments = Moments.load(spark, str(latest_version.path)).replacing(
                affected_buckets, moments
            )
        with model_store.publishing(batch_id) as path:
            feature_space = moments.save(str(path)).feature_space()
            ClosePriceModel.in_space(
                feature_space, training_table.read(), feature_count, net
            ).save(str(path))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(latest_per_key(batch_df, ["stockid"])) as incoming_df:
            if not (buckets := quotes_table.buckets_of(incoming_df)):
                return
            if not model_store.has(batch_id):
                with cached(
                    _training_changes(incoming_df, quotes_table.read(buckets=buckets))
                ) as changes:
                    retrain_and_publish(changes, batch_id)
            # Upsert the revisions last so that a retried batch still detects its changes.
            quotes_table.upsert(incoming_df, one_per_key=True)

    def describe_latest() -> DataFrame:
        model = load_latest_model(spark, folder)
        return model.describe() if model else small_table(spark, [], TERMS_SCHEMA)

    return StreamJob(
        start_batches(revisions, process_batch, folder, every), describe_latest
    )


def load_latest_model(spark: SparkSession, folder: str) -> ClosePriceModel | None:
    """Load the latest model published by the refresh job in ``folder``, if any."""
    latest_version = VersionStore(spark, f"{folder}/models").latest()
    return (
        ClosePriceModel.load(spark, str(latest_version.path))
        if latest_version
        else None
    )


def _training_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return upserts for new or changed training rows, and deletes for rows that change ticker or become ineligible."""

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        training_row = when(
            training_exclusion_reason().isNull(), struct("ticker", "date", *PRICES)
        )
        return df.select(
            "stockid",
            training_row.alias(side),
            struct(*ARRIVAL_ORDER).alias(f"{side}_position"),
        )

    new, old = col("new"), col("old")
    is_newer = coalesce(col("new_position") > col("old_position"), lit(True))
    joined_df = prepare_join_side(incoming_df, "new").join(
        prepare_join_side(existing_df, "old"), "stockid", "left"
    )
    changed_df = joined_df.filter(is_newer & ~new.eqNullSafe(old))
    deleted_row = when(~old["ticker"].eqNullSafe(new["ticker"]), old)
    change_rows = array(
        new.withField(DELETED, lit(False)), deleted_row.withField(DELETED, lit(True))
    )
    return changed_df.select(
        "stockid", "new_position.*", inline(array_compact(change_rows))
    )
