"""Batch jobs that train and apply the closing-price model and write their results to a new folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill import defaults
from quotemill.functions.dates import date_matches
from quotemill.ml.elastic_net import ElasticNet
from quotemill.ml.inputs import LABEL, training_exclusion_reason
from quotemill.ml.model import ClosePriceModel
from quotemill.sinks.files import write_table
from quotemill.sinks.keyed import KeyedSink
from quotemill.sinks.screened import ACCEPTED, QUARANTINED, ValidatedOutput
from quotemill.sinks.versions import VersionStore
from quotemill.sources.topics import Topic
from quotemill.streaming.ingest import start_ingest

logger = logging.getLogger(__name__)

REPORT_COLUMNS = ("_id", "features", "expected", "prediction")


@dataclass(frozen=True)
class ModelRun:
    """A job's result. ``report`` has the ``REPORT_COLUMNS``; ``set_aside`` has quarantined rows with reasons."""

    folder: str
    model: ClosePriceModel
    report: DataFrame
    set_aside: DataFrame
    set_aside_rows: int


def train_and_report(
    collection: DataFrame,
    output_dir: str,
    *,
    date_pattern: str | None = defaults.TRAINING_DATES,
    feature_count: int = defaults.FEATURE_COUNT,
    penalty: float = defaults.PENALTY,
    mix: float = defaults.L1_RATIO,
) -> ModelRun:
    """Fit the model on the keyed collection's matching quotes and report a prediction for each.

    The collection is read once and snapshotted to ``output_dir/input``, so every stage sees the same rows
    despite concurrent writes.
    """
    net = ElasticNet(penalty, mix)
    matching_df = collection.filter(date_matches(date_pattern)).withColumn(
        "reason", training_exclusion_reason()
    )
    validated = ValidatedOutput(
        matching_df, f"{output_dir}/input", collection.columns, collection.columns
    )
    counts = validated.write()
    logger.info(
        "Training on %d rows; %d set aside", counts[ACCEPTED], counts[QUARANTINED]
    )

    training_df = validated.accepted()
    model = ClosePriceModel.fit(training_df, feature_count, net)
    report = write_table(
        _add_predictions(model, training_df).select(*REPORT_COLUMNS),
        f"{output_dir}/report",
    )
    return ModelRun(
        str(output_dir), model, report, validated.quarantined(), counts[QUARANTINED]
    )


def score_with_saved_model(
    collection: DataFrame,
    model_path: str,
    output_dir: str,
    *,
    date_pattern: str | None = defaults.MONITOR_DATES,
) -> ModelRun:
    """Report a saved model's prediction for each matching quote, without retraining."""
    model = ClosePriceModel.load(collection.sparkSession, model_path)
    scored_df = _add_predictions(
        model, collection.filter(date_matches(date_pattern))
    ).withColumn("reason", model.unscorable())
    validated = ValidatedOutput(
        scored_df, f"{output_dir}/report", REPORT_COLUMNS, collection.columns
    )
    counts = validated.write()
    logger.info("Scored %d rows; %d set aside", counts[ACCEPTED], counts[QUARANTINED])
    return ModelRun(
        str(output_dir),
        model,
        validated.accepted(),
        validated.quarantined(),
        counts[QUARANTINED],
    )


def ingest_and_train(
    quotes: Topic,
    target: KeyedSink,
    output_dir: str,
    *,
    ingest_pattern: str | None = defaults.INGEST_DATES,
    training_pattern: str | None = defaults.TRAINING_DATES,
    **model_params: float,
) -> ModelRun:
    """Drain the topic into the keyed collection, then train on the collection once ingestion finishes.

    Rerunning with the same ``output_dir`` resumes ingestion and publishes a new report version under
    ``output_dir/training``. ``model_params`` accepts ``feature_count``, ``penalty`` and ``mix``.
    """
    collection = (
        start_ingest(
            quotes, target, f"{output_dir}/ingest", date_pattern=ingest_pattern
        )
        .wait()
        .result()
    )
    version_store = VersionStore(collection.sparkSession, f"{output_dir}/training")
    with version_store.publishing(version_store.next_number()) as path:
        return train_and_report(
            collection, str(path), date_pattern=training_pattern, **model_params
        )


def _add_predictions(model: ClosePriceModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("expected", col(LABEL))
