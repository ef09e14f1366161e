"""Command-line interface. Configure the cluster through ``spark-submit`` and ``spark-defaults.conf``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from quotemill import defaults, plans
from quotemill.cli import commands
from quotemill.session import session_builder


def _required_arg(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _optional_arg(default: str | float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: %(default)s)",
    }


def _date_pattern_arg(default: str, description: str = "quotes") -> dict:
    option = _optional_arg(
        default, f"LIKE pattern for the dates of the {description}, or 'all'"
    )
    return option | {"type": lambda pattern: None if pattern == "all" else pattern}


def _consumer_args(group: str) -> dict:
    start_arg = {"choices": ["earliest", "latest"], "default": "earliest"}
    return {
        "--start": start_arg,
        "--group": _optional_arg(group, "the job's consumer group"),
        **_TRIGGER_ARGS,
    }


_TOPIC_HELP = "kafka://BROKERS/TOPIC or a Parquet path"
_COLLECTION_HELP = "mongodb://HOST/DATABASE.COLLECTION or a path"
_TABLE_HELP = "a keyed table's folder"

_REGISTRY_ARGS = {
    "--registry": {
        "help": "registry URL or Parquet path; leave out if the topic files hold typed rows"
    }
}
_QUOTES_ARGS = {"--quotes": _required_arg(_TOPIC_HELP), **_REGISTRY_ARGS}
_OPTIONAL_TOPIC_ARGS = {
    "--quotes": {"help": _TOPIC_HELP},
    "--companies": {"help": _TOPIC_HELP},
    **_REGISTRY_ARGS,
}
_SOURCE_ARGS = {"--source": _required_arg(_COLLECTION_HELP)}
_INITIAL_ARGS = {
    "--initial": {"help": "a collection that a new keyed table starts as a copy of"}
}
_SINK_ARGS = {"--target": _required_arg(_COLLECTION_HELP), **_INITIAL_ARGS}
_TABLE_ARGS = {"--target": _required_arg(_TABLE_HELP), **_INITIAL_ARGS}
_JOB_DIR_ARGS = {
    "--output": _required_arg("the job's folder; a streaming job resumes from it")
}
_TRIGGER_ARGS = {
    "--every": {"help": "keep running with this trigger interval, such as '10 seconds'"}
}
_RESULT_ARGS = {"--output": {"help": "folder to store the result in"}}
_MODEL_ARGS = {
    "--features": _optional_arg(defaults.FEATURE_COUNT, "number of features to keep"),
    "--penalty": _optional_arg(defaults.PENALTY, "elastic-net penalty"),
    "--mix": _optional_arg(defaults.L1_RATIO, "L1 share of the penalty"),
}

_COMMAND_ARGS = {
    commands.monitor: {
        **_QUOTES_ARGS,
        **_JOB_DIR_ARGS,
        "--dates": _date_pattern_arg(defaults.MONITOR_DATES),
        **_consumer_args(defaults.MONITOR_GROUP),
    },
    commands.ingest: {
        **_QUOTES_ARGS,
        **_SINK_ARGS,
        **_JOB_DIR_ARGS,
        "--dates": _date_pattern_arg(defaults.INGEST_DATES),
        "--deletes": {
            "action": "store_true",
            "help": "let tombstones delete their key",
        },
        **_consumer_args(defaults.INGEST_GROUP),
    },
    commands.recover: {
        **_QUOTES_ARGS,
        "--target": _required_arg(_TABLE_HELP),
        "--output": _required_arg("the ingest's folder"),
        "--dates": _date_pattern_arg(defaults.INGEST_DATES),
    },
    commands.lag: {
        **_QUOTES_ARGS,
        "--jobs": {"nargs": "+", **_required_arg("the jobs' folders")},
    },
    commands.join: {
        **_QUOTES_ARGS,
        "--companies": _required_arg(_TOPIC_HELP),
        **_JOB_DIR_ARGS,
        "--day": _optional_arg(defaults.JOIN_DAY, "the trading day to join"),
        "--min-lanes": {
            "type": int,
            "help": "ways to split every ticker (default: by the number of tasks)",
        },
        "--hot-tickers": {
            "nargs": "+",
            "default": (),
            "help": "tickers to split among all tasks",
        },
        **_consumer_args("join"),
    },
    commands.stream: {
        "job": {
            "choices": list(commands.STREAM_JOBS),
            "metavar": "JOB",
            "help": "%(choices)s",
        },
        **_OPTIONAL_TOPIC_ARGS,
        "--model": {"help": "folder of a saved model"},
        **_JOB_DIR_ARGS,
        **_TRIGGER_ARGS,
    },
    commands.train: {
        **_SOURCE_ARGS,
        **_JOB_DIR_ARGS,
        "--dates": _date_pattern_arg(defaults.TRAINING_DATES),
        **_MODEL_ARGS,
    },
    commands.ingest_and_train: {
        **_QUOTES_ARGS,
        **_SINK_ARGS,
        **_JOB_DIR_ARGS,
        "--ingest-dates": _date_pattern_arg(defaults.INGEST_DATES, "quotes to store"),
        "--training-dates": _date_pattern_arg(
            defaults.TRAINING_DATES, "quotes to train on"
        ),
        **_MODEL_ARGS,
    },
    commands.score: {
        **_SOURCE_ARGS,
        "--model": _required_arg("folder of a saved model"),
        **_JOB_DIR_ARGS,
        "--dates": _date_pattern_arg(defaults.MONITOR_DATES),
    },
    commands.preview: _SOURCE_ARGS,
    commands.backfill: {**_QUOTES_ARGS, **_TABLE_ARGS, **_JOB_DIR_ARGS},
    commands.migrate: {
        "--documents": _required_arg("Parquet export of the unkeyed collection"),
        **_TABLE_ARGS,
        **_JOB_DIR_ARGS,
    },
    commands.compact: {"--table": _required_arg(_TABLE_HELP)},
    commands.sql: {
        "statement": {},
        **_OPTIONAL_TOPIC_ARGS,
        "--stored-quotes": {"help": _COLLECTION_HELP},
        "--legacy-quotes": {"help": _COLLECTION_HELP},
        **_RESULT_ARGS,
        "--stream": {"action": "store_true", "help": "read the topics as streams"},
        **_TRIGGER_ARGS,
    },
    commands.query: {
        "name": {
            "choices": list(plans.catalog()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--data": _required_arg("folder of exported tables"),
        **_RESULT_ARGS,
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Stock-quote jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMAND_ARGS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--show", **_optional_arg(defaults.PREVIEW_ROWS, "result rows to print")
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    result = args.run(session_builder().getOrCreate(), args)
    if result is not None:
        result.show(args.show, truncate=60)
