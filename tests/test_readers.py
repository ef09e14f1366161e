"""Tests for consumer groups, schema registration while a job is running, and recovery of quarantined records."""

import json
from dataclasses import replace

import pytest

from quotemill import schemas
from quotemill.sinks.keyed import quote_table
from quotemill.sources.logs import get_committed_offsets
from quotemill.sources.tables import Tables
from quotemill.streaming.ingest import start_ingest
from quotemill.streaming.monitor import start_monitor
from tests import markets
from tests.comparison import assert_same_rows
from tests.markets import make_quote
from tests.streams import send_records, make_typed_topic

JUNE = {"date": "2023-06-20"}


def register_writer_schemas(data_dir, *writer_schemas):
    rows = [
        vars(schema) | {"schema_id": str(schema.schema_id)} for schema in writer_schemas
    ]
    markets.write_file_atomically(
        data_dir / "writer_schemas.parquet", rows, schemas.WRITER_SCHEMAS
    )


def test_consumer_groups_commit_offsets_independently(spark, tmp_path):
    quotes = make_typed_topic(spark, tmp_path / "quotes")
    target = quote_table(spark, str(tmp_path / "table"))
    send_records(quotes, make_quote(4), make_quote(9, msg_partition=1))
    start_monitor(quotes, tmp_path / "monitor").wait()
    start_ingest(quotes, target, tmp_path / "ingest").wait()
    send_records(quotes, make_quote(20, **JUNE))
    start_monitor(quotes, tmp_path / "monitor").wait()

    assert_same_rows(
        get_committed_offsets(quotes.log, tmp_path / "monitor"),
        [("monitor", 0, 21), ("monitor", 1, 10)],
    )
    assert_same_rows(
        get_committed_offsets(quotes.log, tmp_path / "ingest"),
        [("ingest", 0, 5), ("ingest", 1, 10)],
    )
    with pytest.raises(ValueError, match="consumer group 'monitor'"):
        start_ingest(quotes, target, tmp_path / "monitor")


def test_measured_log_returns_current_offsets_without_rescanning(spark, tmp_path):
    quotes = make_typed_topic(spark, tmp_path / "quotes")
    send_records(
        quotes,
        make_quote(4),
        make_quote(4),
        make_quote(9, None, msg_partition=1, date=None),
    )
    start_monitor(quotes, tmp_path / "monitor").wait()
    send_records(quotes, make_quote(20), make_quote(2, msg_partition=2))
    send_records(quotes)
    log = replace(quotes.log.measured(), path="never read")

    assert_same_rows(
        get_committed_offsets(log, tmp_path / "monitor").drop("consumer_group"),
        [(0, 5), (1, 10)],
    )
    start_monitor(quotes, tmp_path / "monitor").wait()
    assert_same_rows(
        get_committed_offsets(log, tmp_path / "monitor").drop("consumer_group"),
        [(0, 21), (1, 10), (2, 3)],
    )
