"""Queries that fit, apply and evaluate closing-price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from quotemill import defaults
from quotemill.batch.bars import get_daily_bars
from quotemill.ml import evaluation, jobs
from quotemill.ml.elastic_net import ElasticNet
from quotemill.ml.forecast import forecast_next_close
from quotemill.ml.forward_selection import select_forward
from quotemill.ml.grouped import fit_per_ticker
from quotemill.ml.inputs import training_rows
from quotemill.ml.model import ClosePriceModel
from quotemill.ml.robust import fit_least_absolute
from quotemill.ml.wide import fit_all_features
from quotemill.plans import sql_parts as sql
from quotemill.sinks.keyed import quote_table
from quotemill.sources.tables import Tables
from quotemill.streaming.models import start_model_refresh, start_scoring
from quotemill.streaming.online import start_online_regression
from quotemill.workspace import new_folder

_MONTHLY_ROWS = f"SELECT *, {sql.YEAR_MONTH} AS month FROM quote_store WHERE {sql.IS_TRAINABLE} AND month IS NOT NULL"


def close_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the closing-price model on the quote store's June 2023 rows and return predicted and actual closes.

    ``feature_value`` is the row's scaled value of the single selected feature.
    """
    report_df = jobs.train_and_report(
        Tables(spark, data_dir).quote_store, new_folder(spark, "model")
    ).report
    return report_df.select(
        "_id", get("features", 0).alias("feature_value"), "expected", "prediction"
    )


CLOSE_PRICE_MODEL_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT _id, coalesce({sql.SELECTED_VALUE} / nullif(std_dev, 0), 0) AS feature_value, close AS expected,
           {sql.PREDICTION} AS prediction
    FROM training JOIN model USING (fit)
"""


def ingest_then_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw quote topic to completion, then train on the resulting table and return the predictions."""
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "ingest-and-model")
    target_table = quote_table(spark, f"{output_dir}/table").start_from(
        tables.quote_store
    )
    return jobs.ingest_and_train(
        tables.quote_topic, target_table, output_dir
    ).report.drop("features")


INGEST_THEN_MODEL_SQL = f"""
    WITH {sql.model_ctes_sql(sql.training_month_sql(f"({sql.INGESTED_STORE})"))}
    SELECT _id, close AS expected, {sql.PREDICTION} AS prediction FROM training JOIN model USING (fit)
"""


def elastic_net_coefficients(
    spark: SparkSession,
    data_dir: str,
    penalty: float = defaults.PENALTY,
    mix: float = defaults.L1_RATIO,
) -> DataFrame:
    """Return the fitted model's selected feature, the coefficient on its scaled value, and the intercept."""
    model = ClosePriceModel.fit(
        _load_training_rows(spark, data_dir), net=ElasticNet(penalty, mix)
    )
    return model.describe().select(
        "feature", "coefficient", "intercept", "training_rows"
    )


ELASTIC_NET_COEFFICIENTS_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT feature, slope * std_dev AS coefficient, my - slope * mx AS intercept, n AS training_rows FROM model
"""


def score_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the June 2023 model and reload it to score January 2024, as a separate scoring job would.

    Unseen tickers and dates are encoded as all-zero vectors.
    """
    output_dir = new_folder(spark, "scores")
    ClosePriceModel.fit(_load_training_rows(spark, data_dir)).save(
        f"{output_dir}/model"
    )
    run = jobs.score_with_saved_model(
        Tables(spark, data_dir).quote_store, f"{output_dir}/model", output_dir
    )
    return run.report.drop("features")


SCORE_NEW_MONTH_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT _id, close AS expected, {sql.PREDICTION} AS prediction
    FROM (SELECT 0 AS fit, * FROM quote_store) JOIN model USING (fit)
    WHERE date LIKE '%2024-01%' AND {sql.HAS_INPUTS}
"""


def stream_score_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each January 2024 quote on arrival using the saved June 2023 model."""
    output_dir = new_folder(spark, "scores")
    ClosePriceModel.fit(_load_training_rows(spark, data_dir)).save(
        f"{output_dir}/model"
    )
    return (
        start_scoring(
            Tables(spark, data_dir).quote_feed.stream(),
            f"{output_dir}/model",
            output_dir,
        )
        .wait()
        .result()
    )


STREAM_SCORE_QUOTES_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT msg_partition, msg_offset, stockid, close, {sql.PREDICTION} AS prediction
    FROM (SELECT 0 AS fit, * FROM quote_feed) JOIN model USING (fit)
    WHERE date LIKE '%2024-01%' AND {sql.HAS_INPUTS}
"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain whenever streamed revisions change the June 2023 bars, and return a summary of the final model."""
    job = start_model_refresh(
        Tables(spark, data_dir).quote_feed.stream(), new_folder(spark, "refresh")
    )
    return job.wait().result().select("feature", "slope", "intercept", "training_rows")


_CURRENT_TRAINING_MONTH = sql.latest_per_key_sql(
    "quote_feed", "stockid", "date LIKE '%2023-06%'"
)
STREAM_MODEL_REFRESH_SQL = f"""
    WITH {sql.model_ctes_sql(sql.training_month_sql(f"({_CURRENT_TRAINING_MONTH})"))}
    SELECT feature, slope, my - slope * mx AS intercept, n AS training_rows FROM model
"""


def stream_online_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed quote with a model trained on all earlier quotes, then update the model with it.

    Scoring precedes training, so the errors are out-of-sample. Past quotes are not stored.
    """
    job = start_online_regression(
        Tables(spark, data_dir).quote_feed, new_folder(spark, "online")
    )
    return job.wait().result()


STREAM_ONLINE_REGRESSION_SQL = f"""
    WITH candidates AS (
        SELECT DISTINCT msg_partition, msg_offset, stockid, close, unnest([1, 2, 3]) AS turn,
               unnest(['open', 'high', 'low']) AS feature, unnest([open, high, low]) AS price
        FROM quote_feed WHERE isfinite(open) AND isfinite(high) AND isfinite(low)
    ), learned AS (
        SELECT *, count(y) OVER earlier AS learned_rows, avg(x) OVER earlier AS mx, avg(y) OVER earlier AS my,
               stddev_pop(x) OVER earlier AS sx, stddev_pop(y) OVER earlier AS sy,
               coalesce(covar_pop(x, y) OVER earlier / nullif(sx * sy, 0), 0) AS r
        FROM (SELECT *, if(isfinite(close), price, NULL) AS x, if(isfinite(close), close, NULL) AS y
              FROM candidates)
        WINDOW earlier AS (PARTITION BY turn ORDER BY msg_offset, msg_partition
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT msg_partition, msg_offset, stockid, close, my + {sql.slope()} * (price - mx) AS prediction,
           feature, learned_rows
    FROM (FROM learned QUALIFY abs(r) >= max(abs(r)) OVER (PARTITION BY msg_partition, msg_offset) - 1e-9)
    QUALIFY turn = min(turn) OVER (PARTITION BY msg_partition, msg_offset)
"""


def model_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the June 2023 model's RMSE, MAE and R-squared for each month in the quote store to detect drift."""
    model = ClosePriceModel.fit(_load_training_rows(spark, data_dir))
    return evaluation.error_by_month(
        model, _load_training_rows(spark, data_dir, date_pattern=None)
    )


MODEL_ERROR_BY_MONTH_SQL = f"""
    WITH {sql.model_ctes_sql()}, errors AS (
        SELECT month, close, close - ({sql.PREDICTION}) AS error
        FROM (SELECT 0 AS fit, * FROM ({_MONTHLY_ROWS})) JOIN model USING (fit)
    )
    SELECT month AS year_month, count(*) AS row_count, sqrt(avg(error * error)) AS rmse,
           avg(abs(error)) AS mae, 1 - avg(error * error) / nullif(var_pop(close), 0) AS r2
    FROM errors GROUP BY month
"""


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: June 2023 closes whose absolute residual exceeds three times the RMSE."""
    training_df = _load_training_rows(spark, data_dir)
    outliers_df = evaluation.find_outliers(
        ClosePriceModel.fit(training_df), training_df
    )
    return outliers_df.select(
        "_id", "ticker", "date", "close", "prediction", "residual"
    )


RESIDUAL_OUTLIERS_SQL = f"""
    WITH {sql.model_ctes_sql()}
    SELECT _id, ticker, date, close, {sql.PREDICTION} AS prediction, close - prediction AS residual
    FROM training JOIN model USING (fit)
    QUALIFY abs(residual) > greatest(1e-6, 3 * sqrt(avg(residual * residual) OVER ()))
"""


def per_ticker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per ticker, using whichever of open, high and low is most correlated with its close."""
    return fit_per_ticker(Tables(spark, data_dir).quote_store)


PER_TICKER_MODELS_SQL = f"""
    WITH candidates AS (
        SELECT ticker, turn, feature, count(*) AS training_rows, avg(x) AS mx, avg(close) AS my,
               stddev_pop(x) AS sx, stddev_pop(close) AS sy,
               coalesce(covar_pop(x, close) / nullif(sx * sy, 0), 0) AS r
        FROM (SELECT ticker, close, unnest([1, 2, 3]) AS turn, unnest(['open', 'high', 'low']) AS feature,
                     unnest([open, high, low]) AS x
              FROM quote_store WHERE {sql.IS_TRAINABLE})
        GROUP BY ticker, turn, feature
    )
    SELECT ticker, training_rows, feature, {sql.slope()} AS slope, my - slope * mx AS intercept
    FROM (FROM candidates QUALIFY abs(r) >= max(abs(r)) OVER (PARTITION BY ticker) - 1e-9)
    QUALIFY turn = min(turn) OVER (PARTITION BY ticker)
"""


def monthly_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining with walk-forward validation: train on each month and evaluate on the next."""
    return evaluation.walk_forward(
        _load_training_rows(spark, data_dir, date_pattern=None)
    )


MONTHLY_WALK_FORWARD_SQL = f"""
    WITH {sql.model_ctes_sql(f"SELECT month AS fit, * FROM ({_MONTHLY_ROWS})")}
    SELECT tested.fit AS train_month, month AS test_month, n AS train_rows, count(*) AS test_rows, slope,
           sqrt(avg((close - ({sql.PREDICTION})) ** 2)) AS rmse
    FROM (SELECT *, lead(fit) OVER (ORDER BY fit) AS month FROM model) tested JOIN training USING (month)
    GROUP BY ALL
"""


def elastic_net_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-fold cross-validated RMSE for twelve regularization settings, splitting June 2023 by date."""
    return evaluation.cross_validate(_load_training_rows(spark, data_dir))


ELASTIC_NET_CROSS_VALIDATION_SQL = f"""
    WITH held_out AS (
        SELECT * REPLACE ((dense_rank() OVER (ORDER BY date) - 1) % 3 AS fit) FROM ({sql.training_month_sql()})
    ), {sql.model_ctes_sql("SELECT * REPLACE (unnest([(fit + 1) % 3, (fit + 2) % 3]) AS fit) FROM held_out")},
    grid AS (
        SELECT *, unnest([0, 1, 2]) AS fit
        FROM (SELECT *, unnest([0.2, 0.8, 1])::DOUBLE AS mix
              FROM (SELECT unnest([0.03, 0.3, 3, 30])::DOUBLE AS penalty))
    ), lines AS (
        SELECT * REPLACE ({sql.slope("penalty * mix", "penalty * (1 - mix)")} AS slope)
        FROM grid LEFT JOIN model USING (fit)
    )
    SELECT penalty, mix, sqrt(avg((close - ({sql.PREDICTION})) ** 2)) AS rmse
    FROM lines LEFT JOIN held_out USING (fit) GROUP BY ALL
"""


def next_close_forecast(
    spark: SparkSession, data_dir: str, from_day: str = "2024-01-01"
) -> DataFrame:
    """Forecast each ticker's next close for bars on or after ``from_day``, training only on earlier bars."""
    return forecast_next_close(
        get_daily_bars(Tables(spark, data_dir).quote_store), from_day
    )


NEXT_CLOSE_FORECAST_SQL = f"""
    WITH pairs AS (
        SELECT ticker, date, close, lead(close) OVER history AS next_close, lead(date) OVER history AS next_date
        FROM ({sql.DAILY_BARS}) WINDOW history AS (PARTITION BY ticker ORDER BY date)
    ), line AS (
        SELECT stddev_pop(close) AS sx, stddev_pop(next_close) AS sy,
               covar_pop(close, next_close) / nullif(sx * sy, 0) AS r, {sql.slope()} AS slope,
               avg(next_close) - slope * avg(close) AS intercept
        FROM pairs WHERE next_date < '2024-01-01'
    )
    SELECT ticker, date, close, next_close,
           (SELECT intercept FROM line) + (SELECT slope FROM line) * close AS forecast
    FROM pairs WHERE date >= '2024-01-01'
"""


def elastic_net_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a coefficient for every feature, relying on regularization for selection. The intercept is dimension -1."""
    coefficients_df = fit_all_features(_load_training_rows(spark, data_dir))
    return coefficients_df.withColumn("dimension", col("dimension").cast("int"))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three complementary features by forward selection; univariate ranking would pick the three prices."""
    selected_df = select_forward(_load_training_rows(spark, data_dir))
    return selected_df.select(
        col("step").alias("round_no"), col("dimension").cast("int"), "feature", "rmse"
    )


def robust_close_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress close on open, high and low using least absolute deviations, which is robust to outliers."""
    return fit_least_absolute(_load_training_rows(spark, data_dir))


def _load_training_rows(
    spark: SparkSession,
    data_dir: str,
    date_pattern: str | None = defaults.TRAINING_DATES,
) -> DataFrame:
    return training_rows(Tables(spark, data_dir).quote_store, date_pattern)
