"""Tests that a small micro-batch reads and writes only a small part of a job's stored data."""

import pytest
from pyspark.sql.functions import lit

from quotemill import schemas
from quotemill.ml.inputs import training_rows
from quotemill.ml.model import ClosePriceModel
from quotemill.operators.latest import latest_per_key
from quotemill.sinks.keyed import KeyedTable
from quotemill.streaming.enrichment import start_enriched_table
from quotemill.streaming.models import start_model_refresh
from quotemill.streaming.summaries import start_daily_totals
from tests.comparison import assert_same_rows
from tests.markets import make_company, make_quote
from tests.streams import send_records, make_typed_topic

HISTORY = [
    make_quote(
        n,
        f"id-{n}",
        10.0 + n % 7,
        ticker=f"T{n % 200}",
        date=f"2023-06-{10 + n // 200}",
        high=12.0 + n % 7 + n % 3,
    )
    for n in range(2_000)
]
REVISION = HISTORY[7] | {"msg_offset": 5_000, "close": 1.0}


@pytest.fixture
def quotes(spark, tmp_path):
    topic = make_typed_topic(spark, tmp_path / "quotes")
    send_records(topic, *HISTORY)
    return topic


def corrupt_other_buckets(spark, table_dir, column, value):
    """Corrupt every bucket except the one holding ``value``, so a job fails if it reads any other bucket."""
    [target_bucket] = KeyedTable.open(spark, str(table_dir)).buckets_of(
        spark.range(1).select(lit(value).alias(column))
    )
    other_files = [
        path
        for path in table_dir.glob("*/rows/*/*.parquet")
        if path.parent.name != f"_bucket={target_bucket}"
    ]
    assert len(other_files) > 20
    for path in other_files:
        path.write_bytes(b"deliberately corrupted")


def test_daily_totals_read_only_affected_bucket(spark, quotes, tmp_path):
    before = (
        start_daily_totals(quotes.stream(), tmp_path / "job")
        .wait()
        .result()
        .filter("date = '2023-06-10'")
        .first()
    )
    corrupt_other_buckets(spark, tmp_path / "job/bars", "stockid", "id-7")
    send_records(quotes, REVISION)
    after = (
        start_daily_totals(quotes.stream(), tmp_path / "job")
        .wait()
        .result()
        .filter("date = '2023-06-10'")
        .first()
    )
    assert after.asDict() == before.asDict() | {"declining": 1}


def test_model_refresh_aggregates_only_affected_bucket(spark, quotes, tmp_path):
    start_model_refresh(quotes.stream(), tmp_path / "job").wait()
    corrupt_other_buckets(spark, tmp_path / "job/quotes", "stockid", "id-7")
    corrupt_other_buckets(spark, tmp_path / "job/training", "ticker", "T7")
    send_records(quotes, REVISION)
    retrained_model = ClosePriceModel.fit(
        training_rows(latest_per_key(quotes.read(), ["stockid"]))
    )
    assert_same_rows(
        start_model_refresh(quotes.stream(), tmp_path / "job").wait().result(),
        retrained_model.describe(),
    )


def test_enrichment_rewrites_only_changed_company_and_reads_only_its_bucket(
    spark, quotes, tmp_path
):
    companies = make_typed_topic(spark, tmp_path / "companies", schemas.COMPANY_FEED)
    output_dir = tmp_path / "job/output"

    def run_and_collect_changes(*records):
        send_records(companies, *records)
        start_enriched_table(
            quotes.stream(), companies.stream(), tmp_path / "job"
        ).wait()
        change_files = list(map(str, output_dir.glob("*/changes/*/*.parquet")))
        return (
            spark.read.parquet(*change_files).select("ticker", "name").collect()
            if change_files
            else []
        )

    assert (
        run_and_collect_changes(*[make_company(n, f"T{n}") for n in range(200)]) == []
    )
    corrupt_other_buckets(spark, output_dir, "ticker", "T7")
    assert run_and_collect_changes(make_company(300, "T7")) == []
    assert (
        run_and_collect_changes(make_company(301, "T7", "Renamed"))
        == [("T7", "Renamed")] * 10
    )


@pytest.mark.parametrize("join", ["broadcast", "salted"])
def test_enrichment_reads_each_batch_twice(spark, tmp_path, request, join):
    if join == "salted":
        request.getfixturevalue("as_if_large")
    quotes = make_typed_topic(spark, tmp_path / "quotes")
    companies = make_typed_topic(spark, tmp_path / "companies", schemas.COMPANY_FEED)

    def run_enrichment(quote_records, company_records):
        send_records(quotes, *quote_records)
        send_records(companies, *company_records)
        job = start_enriched_table(
            quotes.stream(), companies.stream(), tmp_path / "job"
        ).wait()
        assert sum(
            progress.numInputRows for progress in job.query.recentProgress
        ) == 2 * len(quote_records + company_records)
        return job.result().select("stockid", "name")

    quote_records = [
        make_quote(1, "a"),
        make_quote(2, None),
        make_quote(3, "", ticker=""),
        make_quote(4, "b", ticker="LATE"),
    ]
    quote_records += [make_quote(5, "c"), make_quote(6, "c", ticker=None)]
    company_records = [
        make_company(2),
        make_company(1, name="Stale"),
        make_company(3, None),
        make_company(4, "", None, logo=None),
    ]
    assert_same_rows(
        run_enrichment(2 * quote_records, 2 * company_records),
        [("a", "Alpha"), ("", None)],
    )
    expected = [("a", "Renamed"), ("", None), ("b", "Late"), ("c", "Renamed")]
    assert_same_rows(
        run_enrichment(
            [make_quote(7, "c")],
            [make_company(5, name="Renamed"), make_company(6, "LATE", "Late")],
        ),
        expected,
    )
    assert_same_rows(run_enrichment([], []), expected)
