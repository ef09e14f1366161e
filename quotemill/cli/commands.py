"""CLI command handlers. Each returns the DataFrame to display, and its docstring is the command's help text."""

import logging
from argparse import Namespace
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotemill import plans
from quotemill.batch import loading
from quotemill.batch.quality import quarantine_undecodable
from quotemill.batch.topic_health import compute_consumer_lag
from quotemill.cli import addresses
from quotemill.ml import jobs
from quotemill.schemas import COMPANY_FIELDS, LEGACY_DOCS, QUOTE_FIELDS
from quotemill.sinks.files import write_table
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.versions import VersionStore
from quotemill.sources import collections
from quotemill.sources.logs import (
    StartPosition,
    get_committed_offsets,
    get_saved_offsets,
)
from quotemill.sources.topics import AvroTopic, Topic
from quotemill.sources.views import register_views
from quotemill.streaming import (
    candles,
    enrichment,
    final_candles,
    models,
    online,
    repeats,
    summaries,
)
from quotemill.streaming.ingest import (
    ingest_quarantine,
    recover_quarantined,
    start_company_directory,
    start_ingest,
)
from quotemill.streaming.join import start_quote_company_join
from quotemill.streaming.landing import Feed, start_on_decoded
from quotemill.streaming.monitor import start_appending, start_archive, start_monitor
from quotemill.streaming.runtime import StreamJob, start_query
from quotemill.workspace import new_folder

logger = logging.getLogger(__name__)

# Maps each ``stream`` job to its start function and the inputs passed before the output directory.
STREAM_JOBS = {
    "archive": (start_archive, "quotes"),
    "drop-repeats": (repeats.start_dropping_repeats, "quotes"),
    "price-board": (summaries.start_price_board, "quotes"),
    "daily-totals": (summaries.start_daily_totals, "quotes"),
    "revision-alerts": (summaries.start_revision_alerts, "quotes"),
    "hourly-candles": (candles.start_hourly_candles, "quotes"),
    "final-candles": (final_candles.start_final_candles, "quote topic"),
    "company-directory": (start_company_directory, "companies"),
    "enriched-table": (enrichment.start_enriched_table, "quotes", "companies"),
    "static-enrichment": (
        enrichment.start_static_enrichment,
        "quotes",
        "company table",
    ),
    "scoring": (models.start_scoring, "quotes", "model"),
    "model-refresh": (models.start_model_refresh, "quotes"),
    "online-regression": (online.start_online_regression, "quote topic"),
}


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Emit one month's closing prices from the quote topic."""
    job = start_monitor(
        _open_quotes_topic(spark, args),
        args.output,
        date_pattern=args.dates,
        **_run_options(args),
    )
    return _await_result(job)


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert records from the quote topic into the keyed collection."""
    target = addresses.open_quote_sink(spark, args.target, args.initial)
    options = {
        "date_pattern": args.dates,
        "deletes": args.deletes,
        **_run_options(args),
    }
    job = start_ingest(_open_quotes_topic(spark, args), target, args.output, **options)
    return _await_result(job).select("_id", "ticker", "date", "close")


def recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay a stopped ingest job's quarantined records into its keyed table once their schema is registered."""
    quotes = _open_quotes_topic(spark, args)
    target = KeyedTable.open(spark, args.target)
    return recover_quarantined(
        ingest_quarantine(quotes, args.output), quotes, target, date_pattern=args.dates
    )


def lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show per-partition consumer lag for monitor and ingest jobs, using the offsets saved in their directories."""
    quotes = _open_quotes_topic(spark, args)
    offsets_df = reduce(
        DataFrame.union,
        [get_committed_offsets(quotes.log, job_dir) for job_dir in args.jobs],
    )
    return compute_consumer_lag(
        quotes.decode(quotes.log.read(), columns=()), get_saved_offsets(offsets_df)
    )


def join(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a stream-stream join of one day's quotes with company records."""
    topics = _open_quotes_topic(spark, args), _open_companies_topic(spark, args)
    options = {
        "day": args.day,
        "min_lanes": args.min_lanes,
        "hot_tickers": args.hot_tickers,
        **_run_options(args),
    }
    return _await_result(start_quote_company_join(*topics, args.output, **options))


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the other streaming jobs. Undecodable input records are quarantined."""
    start_fn, *required_inputs = STREAM_JOBS[args.job]
    feeds = {}
    if {"quotes", "quote topic"} & set(required_inputs):
        feeds["quotes"] = Feed(_open_quotes_topic(spark, args))
    if {"companies", "company table"} & set(required_inputs):
        feeds["companies"] = Feed(_open_companies_topic(spark, args))

    def start_job(
        quotes: Topic | None = None, companies: Topic | None = None
    ) -> StreamJob:
        loaders = {
            "quotes": lambda: quotes.stream(),
            "quote topic": lambda: quotes,
            "companies": lambda: companies.stream(),
            "company table": lambda: companies.read(),
            "model": lambda: _require_option(args, "model"),
        }
        return start_fn(
            *[loaders[name]() for name in required_inputs],
            args.output,
            every=args.every,
        )

    return _await_result(
        start_on_decoded(
            feeds, start_job, args.output, group=args.job, every=args.every
        )
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the closing-price model on the keyed collection, save it and report its predictions."""
    quotes_df = addresses.read_keyed_collection(spark, args.source)
    return _report_saved_run(
        jobs.train_and_report(
            quotes_df, args.output, date_pattern=args.dates, **_model_options(args)
        )
    )


def ingest_and_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest all available quotes into the keyed collection, then fit the model on it."""
    target = addresses.open_quote_sink(spark, args.target, args.initial)
    options = {
        "ingest_pattern": args.ingest_dates,
        "training_pattern": args.training_dates,
        **_model_options(args),
    }
    return _report_saved_run(
        jobs.ingest_and_train(
            _open_quotes_topic(spark, args), target, args.output, **options
        )
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a saved model to the keyed collection."""
    quotes_df = addresses.read_keyed_collection(spark, args.source)
    return jobs.score_with_saved_model(
        quotes_df, args.model, args.output, date_pattern=args.dates
    ).report


def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a few documents from the legacy unkeyed collection."""
    return collections.preview(
        addresses.read_legacy_collection(spark, args.source), args.show
    )


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the quote topic's full history into a keyed table in one batch."""
    target = addresses.open_quote_table(spark, args.target, args.initial)
    quotes = _open_quotes_topic(spark, args)
    _quarantine_undecodable_records(
        {"quotes": quotes}, VersionStore(spark, f"{args.output}/undecodable")
    )
    return _report_load(loading.backfill(quotes.read(), target, args.output))


def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert records from a legacy collection export whose IDs are missing from the keyed table."""
    target = addresses.open_quote_table(spark, args.target, args.initial)
    return _report_load(
        loading.migrate_legacy(
            spark.read.schema(LEGACY_DOCS).parquet(args.documents), target, args.output
        )
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a keyed table's changes into a new snapshot. Its writer must be stopped."""
    table = KeyedTable.open(spark, args.table)
    table.compact()
    return table.read()


def sql(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run SQL over views of the given sources: quotes, companies, stored_quotes and legacy_quotes."""
    loaders = {
        "quotes": lambda: _open_quotes_topic(spark, args),
        "companies": lambda: _open_companies_topic(spark, args),
        "stored_quotes": lambda: addresses.read_keyed_collection(
            spark, args.stored_quotes
        ),
        "legacy_quotes": lambda: addresses.read_legacy_collection(
            spark, args.legacy_quotes
        ),
    }
    sources = {
        name: loader() for name, loader in loaders.items() if getattr(args, name)
    }
    topics = {
        name: source for name, source in sources.items() if isinstance(source, Topic)
    }
    output_dir = args.output or new_folder(spark, "statement")
    if not (args.stream and topics):
        register_views(sources)
        result_df = (
            write_table(spark.sql(args.statement), output_dir)
            if args.output
            else spark.sql(args.statement)
        )
        _quarantine_undecodable_records(
            topics, VersionStore(spark, f"{output_dir}/_undecodable")
        )
        return result_df

    def start_statement(**decoded_topics: Topic) -> StreamJob:
        register_views(sources | decoded_topics, streaming=True)
        result_df = spark.sql(args.statement)
        if args.output:
            return start_appending(result_df, output_dir, every=args.every)
        console_writer = result_df.writeStream.format("console").options(
            numRows=args.show, truncate=False
        )
        return StreamJob(
            start_query(spark, console_writer, output_dir, args.every), lambda: None
        )

    feeds = {name: Feed(topic) for name, topic in topics.items()}
    return _await_result(
        start_on_decoded(
            feeds, start_statement, output_dir, group="statement", every=args.every
        )
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of exported tables."""
    result_df = plans.catalog()[args.name](spark, args.data)
    return write_table(result_df, args.output) if args.output else result_df


def _require_option(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"This job needs --{option}")
    return getattr(args, option)


def _open_quotes_topic(spark: SparkSession, args: Namespace) -> Topic:
    return addresses.open_topic(
        spark, _require_option(args, "quotes"), QUOTE_FIELDS, args.registry
    )


def _open_companies_topic(spark: SparkSession, args: Namespace) -> Topic:
    return addresses.open_topic(
        spark, _require_option(args, "companies"), COMPANY_FIELDS, args.registry
    )


def _run_options(args: Namespace) -> dict:
    return {
        "start": StartPosition(args.start),
        "group": args.group,
        "every": args.every,
    }


def _model_options(args: Namespace) -> dict:
    return {"feature_count": args.features, "penalty": args.penalty, "mix": args.mix}


def _await_result(job: StreamJob) -> DataFrame:
    job.wait()
    if job.set_aside is not None:
        logger.info("%d records are set aside", job.set_aside().count())
    return job.result()


def _quarantine_undecodable_records(
    topics: Mapping[str, Topic], store: VersionStore
) -> None:
    if avro_topics := {
        name: topic for name, topic in topics.items() if isinstance(topic, AvroTopic)
    }:
        with store.publishing(store.next_number()) as path:
            logger.info(
                "%d undecodable records are in %s",
                quarantine_undecodable(avro_topics, f"{path}/rows").count(),
                path,
            )


def _report_load(result: loading.LoadResult) -> DataFrame:
    logger.info("%d records are set aside", result.quarantined.count())
    return result.table


def _report_saved_run(run: jobs.ModelRun) -> DataFrame:
    run.model.save(f"{run.folder}/model")
    logger.info("The model is saved in %s/model", run.folder)
    return run.report
