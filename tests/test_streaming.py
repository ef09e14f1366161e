"""Test each streaming job step by step using a few handcrafted records."""

import math
import struct
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StringType

from quotemill import schemas
from quotemill.sinks.keyed import KeyedTable, quote_table
from quotemill.sinks.versions import VersionStore
from quotemill.sources.logs import LATEST, StartPosition
from quotemill.storage import SharedPath
from quotemill.streaming.enrichment import start_enriched_table
from quotemill.streaming.final_candles import start_final_candles
from quotemill.streaming.ingest import start_company_directory, start_ingest
from quotemill.streaming.join import start_quote_company_join
from quotemill.streaming.models import start_model_refresh
from quotemill.streaming.monitor import start_monitor
from quotemill.streaming.online import start_online_regression
from quotemill.streaming.repeats import start_dropping_repeats
from quotemill.streaming.runtime import STATE_SETTINGS
from quotemill.streaming.summaries import start_daily_totals
from tests.comparison import assert_same_rows
from tests.markets import NOON, make_company, make_quote
from tests.streams import (
    wait_until_processed,
    delete_last_commit,
    send_records,
    make_typed_topic,
)

# Synthetic payload that is not a valid framed record.
MALFORMED_PAYLOAD = b"\x07garbage"


@pytest.fixture
def quotes(spark, tmp_path):
    return make_typed_topic(spark, tmp_path / "quotes")


@pytest.fixture
def companies(spark, tmp_path):
    return make_typed_topic(spark, tmp_path / "companies", schemas.COMPANY_FEED)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


def test_starting_at_latest_skips_backlog_only_on_first_run(quotes, folder):
    send_records(quotes, make_quote(5), make_quote(9))
    assert start_monitor(quotes, folder, start=LATEST).wait().result().isEmpty()
    send_records(quotes, make_quote(10), make_quote(0, msg_partition=1))
    resumed_job = start_monitor(
        quotes, folder, start=LATEST, stamp={"run": "second"}
    ).wait()
    assert_same_rows(
        resumed_job.result().select(*schemas.POSITION, "run"),
        [(0, 10, "second"), (1, 0, "second")],
    )


@pytest.mark.parametrize("arguments", [("newest",), ("earliest", {0: 1})])
def test_invalid_start_position_is_rejected(arguments):
    with pytest.raises(ValueError):
        StartPosition(*arguments)


def test_job_with_trigger_interval_keeps_running_and_preserves_session_config(
    spark, quotes, folder
):
    job = start_monitor(quotes, folder, every="100 milliseconds")
    try:
        for count in (1, 2):
            send_records(quotes, make_quote(count))
            wait_until_processed(job.query)
            assert job.result().count() == count
    finally:
        job.query.stop()
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_company_records_without_an_id_are_quarantined(companies, folder):
    send_records(companies, make_company(1), make_company(2, companyid=None))
    job = start_company_directory(companies.stream(), folder).wait()
    assert_same_rows(job.set_aside().select("msg_offset", "reason"), [(2, "no_id")])


def test_join_distributes_hot_ticker_and_preserves_salt_buckets_on_restart(
    spark, quotes, companies, folder
):
    send_records(
        quotes,
        *[make_quote(offset) for offset in range(600)],
        make_quote(600, ticker="BBBB"),
    )
    start_quote_company_join(quotes, companies, folder, min_lanes=3).wait()
    send_records(companies, make_company(0), make_company(1, "BBBB"))
    joined_df = (
        start_quote_company_join(quotes, companies, folder, min_lanes=1).wait().result()
    )

    rows_per_file = [
        spark.read.parquet(path).count() for path in joined_df.inputFiles()
    ]
    assert sum(rows_per_file) == 601 and max(rows_per_file) < 200
    assert SharedPath(spark, f"{folder}/lanes.json").read_json()["least"] == 3


@pytest.mark.parametrize(
    ("tasks", "hot_tickers", "least_spread"),
    [(8, (), 3), (40, (), 7), (8, ("AAAA",), 7)],
)
def test_salting_of_newly_hot_ticker_scales_with_shuffle_partitions(
    quotes, companies, folder, setting, tasks, hot_tickers, least_spread
):
    setting("spark.sql.shuffle.partitions", str(tasks))
    send_records(companies, make_company(0))
    start_quote_company_join(quotes, companies, folder, hot_tickers=hot_tickers).wait()
    send_records(quotes, *[make_quote(offset) for offset in range(600)])
    joined_df = start_quote_company_join(quotes, companies, folder).wait().result()
    rows_per_file = [
        row["count"]
        for row in joined_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 600 and len(rows_per_file) >= least_spread


def test_audit_column_identifies_run_that_wrote_each_row(
    spark, quotes, companies, tmp_path
):
    target = quote_table(
        spark, str(tmp_path / "table"), schemas.build_schema(run=StringType())
    )
    send_records(companies, make_company(0))
    for run, records in {
        "first": [make_quote(1, "a"), make_quote(2, "b")],
        "second": [make_quote(3, "b")],
    }.items():
        send_records(quotes, *records)
        ingest_job = start_ingest(
            quotes, target, tmp_path / "ingest", date_pattern=None, stamp={"run": run}
        ).wait()
        join_job = start_quote_company_join(
            quotes, companies, tmp_path / "join", stamp={"run": run}
        ).wait()
    assert_same_rows(
        ingest_job.result().select("_id", "run"), [("a", "first"), ("b", "second")]
    )
    assert_same_rows(
        join_job.result().select("stockid", "run"),
        [("a", "first"), ("b", "first"), ("b", "second")],
    )


def test_enriched_table_reflects_company_renames_and_quote_updates(
    quotes, companies, folder
):
    def process_and_get_names(topic, *records):
        send_records(topic, *records)
        job = start_enriched_table(quotes.stream(), companies.stream(), folder).wait()
        return {row.stockid: row.name for row in job.result().collect()}

    assert process_and_get_names(quotes, make_quote(1, "a"), make_quote(2, "b")) == {}
    assert process_and_get_names(companies, make_company(5)) == {
        "a": "Alpha",
        "b": "Alpha",
    }
    assert process_and_get_names(quotes, make_quote(3, "b", ticker=None)) == {
        "a": "Alpha"
    }
    assert process_and_get_names(
        companies, make_company(6, name=None), make_company(4, name="Stale")
    ) == {"a": None}


def test_daily_totals_recover_from_crash_between_writes(quotes, folder, monkeypatch):
    send_records(
        quotes, make_quote(1, "a", 11.0), make_quote(2, "b", 9.0, date="2024-01-10")
    )
    start_daily_totals(quotes.stream(), folder).wait()
    send_records(quotes, make_quote(3, "b", 12.0, volume=-5))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", lambda *_, **__: 1 / 0)
        start_daily_totals(quotes.stream(), folder).wait()
    send_records(quotes, make_quote(4, "b", 9.0, volume=7))
    assert_same_rows(
        start_daily_totals(quotes.stream(), folder).wait().result(),
        [("2024-01-11", 2, 1, 1, 107)],
    )


def test_deduplicates_equal_prices_with_different_bit_patterns(quotes, folder):
    [noncanonical_nan] = struct.unpack(">d", bytes.fromhex("fff8000000000001"))
    for offset, (low, close) in enumerate([(0.0, math.nan), (-0.0, noncanonical_nan)]):
        send_records(quotes, make_quote(offset, low=low, close=close, event_time=NOON))
        assert (
            start_dropping_repeats(quotes.stream(), folder).wait().result().count() == 1
        )


def test_model_is_published_only_when_training_rows_change(spark, quotes, folder):
    june = {"date": "2023-06-20"}
    first_batch = [make_quote(1, "a", **june), make_quote(2, "b", 11.0, **june)]
    for records in (
        first_batch,
        [make_quote(3, "a", **june)],
        [make_quote(4, "b", None, **june)],
    ):
        send_records(quotes, *records)
        job = start_model_refresh(quotes.stream(), folder).wait()
    assert [
        version.number for version in VersionStore(spark, f"{folder}/models").all()
    ] == [0, 2]
    assert_same_rows(
        job.result().select("slope", "intercept", "training_rows"), [(0.0, 10.0, 1)]
    )


def test_final_candles_are_emitted_once_and_late_records_are_quarantined(
    spark, quotes, folder
):
    def quote_at(offset, minutes, close, partition=0):
        return make_quote(
            offset,
            close=close,
            event_time=NOON + timedelta(minutes=minutes),
            msg_partition=partition,
        )

    def run_batch(*records, clock_hour=0):
        send_records(quotes, *records)
        job = start_final_candles(
            quotes, folder, idle_after=timedelta(hours=5), now=lambda: 3600 * clock_hour
        ).wait()
        emitted = job.result().collect()
        candles = {
            row.hour_start.hour: (row.updates, row.first_close, row.last_close)
            for row in emitted
        }
        assert len(candles) == len(emitted)
        return candles, sorted(row.msg_offset for row in job.set_aside().collect())

    # The lagging partition keeps the 12:00 window open, but a record behind its own partition's watermark is late.
    assert run_batch(
        quote_at(1, 10, 1.0),
        quote_at(2, 130, 2.0),
        quote_at(3, 20, 3.0),
        quote_at(1, 30, 4.0, partition=1),
    ) == ({}, [3])
    assert run_batch(
        quote_at(4, 5, 5.0, partition=1), quote_at(5, 120, 6.0, partition=1)
    ) == ({12: (3, 5.0, 4.0)}, [3])
    delete_last_commit(folder)
    # A new partition cannot reopen the 12:00 window, and idle partitions stop holding back the watermark.
    assert run_batch(quote_at(6, 15, 7.0, partition=2), quote_at(7, 600, 8.0)) == (
        {12: (3, 5.0, 4.0)},
        [3, 6],
    )
    assert run_batch(quote_at(8, 610, 9.0), clock_hour=6) == (
        {12: (3, 5.0, 4.0), 14: (2, 6.0, 2.0)},
        [3, 6],
    )
    open_candles_df = spark.read.parquet(
        f"{VersionStore(spark, f'{folder}/state').latest().path}/rows"
    )
    assert [row.hour_start.hour for row in open_candles_df.collect()] == [22]


def test_longer_watermark_delay_after_restart_does_not_reopen_window(quotes, folder):
    send_records(
        quotes, make_quote(1), make_quote(2, event_time=NOON + timedelta(hours=3))
    )
    start_final_candles(quotes, folder).wait()
    send_records(quotes, make_quote(3))
    job = start_final_candles(quotes, folder, wait=timedelta(days=1)).wait()
    assert_same_rows(job.result().select("hour_start", "updates"), [(NOON, 1)])
    assert_same_rows(job.set_aside().select("msg_offset"), [(3,)])


def test_online_predictions_improve_without_target_leakage(quotes, folder):
    rising_quotes = [
        make_quote(offset, close=2.0 * offset + 1, high=float(offset))
        for offset in range(1, 200)
    ]
    send_records(quotes, *rising_quotes, make_quote(200, close=1e6, high=200.0))
    predictions = (
        start_online_regression(quotes, folder)
        .wait()
        .result()
        .orderBy("msg_offset")
        .collect()
    )
    assert [(row.learned_rows, row.prediction) for row in predictions[:2]] == [
        (0, None),
        (1, 3.0),
    ]
    assert predictions[-1].feature == "high"
    assert predictions[-1].prediction == pytest.approx(401, rel=0.01)
