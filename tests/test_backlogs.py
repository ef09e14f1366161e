"""Order-sensitive jobs must produce the same results however a backlog is split into micro-batches."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from quotemill.plans.market import STREAM_CANDLES_WITH_LATE_CUTOFF_SQL
from quotemill.plans.models import STREAM_ONLINE_REGRESSION_SQL
from quotemill.sources.topics import TypedTopic
from quotemill.streaming.final_candles import start_final_candles
from quotemill.streaming.online import start_online_regression
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.markets import NOON, make_quote
from tests.streams import send_records, make_typed_topic

# Each value is (function assigning a record to a file, files per micro-batch).
BATCH_SPLITS = {
    "2 batches of partitions": (lambda index, row: row["msg_partition"], 8),
    "16 batches of a partition": (lambda index, row: row["msg_partition"], 1),
    "3 batches in no order": (lambda index, row: index % 3, 1),
}
JOBS = {
    "candles": (start_final_candles, STREAM_CANDLES_WITH_LATE_CUTOFF_SQL),
    "online": (start_online_regression, STREAM_ONLINE_REGRESSION_SQL),
}


@pytest.mark.parametrize("cut", BATCH_SPLITS)
@pytest.mark.parametrize("name", JOBS)
def test_split_backlog_matches_single_batch_results(
    spark, data_root, tmp_path, each_case, name, cut
):
    def check(name, cut):
        (start_job, sql), (get_file_key, files_per_batch) = (
            JOBS[name],
            BATCH_SPLITS[cut],
        )
        topic_dir = tmp_path / f"{name}-{cut.split()[0]}"
        rows_by_file = {}
        for index, row in enumerate(
            pq.read_table(data_root / "sf0.001/quote_feed.parquet").to_pylist()
        ):
            rows_by_file.setdefault(get_file_key(index, row), []).append(row)
        topic = make_typed_topic(spark, topic_dir)
        for rows in rows_by_file.values():
            send_records(topic, *rows)

        single_batch_job = start_job(topic, f"{topic_dir}-whole").wait()
        split_job = start_job(
            TypedTopic(
                replace(topic.log, options={"maxFilesPerTrigger": files_per_batch})
            ),
            f"{topic_dir}-cut",
        )
        assert (
            len(split_job.wait().query.recentProgress)
            == len(rows_by_file) // files_per_batch
        )
        assert_matches_sql(split_job.result(), sql, data_root / "sf0.001")
        assert_same_rows(split_job.set_aside(), single_batch_job.set_aside())

    each_case(check)


@pytest.mark.parametrize("wrong_offset", [0, 5, 50])
def test_future_dated_record_does_not_make_other_records_late(
    spark, tmp_path, each_case, wrong_offset
):
    def make_hourly_quotes(hours):
        times_by_offset = {
            10 * hour + 1: NOON + timedelta(hours=hour) for hour in hours
        }
        return [
            make_quote(offset, event_time=time, msg_partition=p)
            for offset, time in times_by_offset.items()
            for p in (0, 1)
        ]

    def check(wrong_offset):
        topic = make_typed_topic(spark, tmp_path / f"quotes-{wrong_offset}")
        job_dir = tmp_path / f"job-{wrong_offset}"
        future_quote = make_quote(wrong_offset, event_time=NOON + timedelta(days=365))
        for records in (
            [future_quote, future_quote, *make_hourly_quotes(range(5))],
            make_hourly_quotes(range(5, 10)),
        ):
            send_records(topic, *records)
            job = start_final_candles(topic, job_dir).wait()
        assert_same_rows(
            job.result().select("hour_start", "updates"),
            [(NOON + timedelta(hours=h), 2) for h in range(8)],
        )
        # A partition's first record has no earlier record to be validated against, so it stays in an open hourly window.
        assert_same_rows(
            job.set_aside().select("reason"),
            [("too_far_ahead",)] * (2 if wrong_offset else 0),
        )

    each_case(check)
