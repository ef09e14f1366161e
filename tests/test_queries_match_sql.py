"""Compare each built-in query with its equivalent DuckDB SQL."""

import pytest

from quotemill import plans
from tests.comparison import assert_matches_sql

QUERIES = plans.catalog()
WITH_SQL = [name for name, query in QUERIES.items() if plans.equivalent_sql(query)]

# Queries where input size decides between a broadcast and a salted join, or whether groups are split across tasks.
SIZE_DEPENDENT_QUERIES = [
    "company_history",
    "elastic_net_cross_validation",
    "ingest_with_deletes",
    "late_record_report",
    "monthly_walk_forward",
    "quote_company_batch_join",
    "quotes_with_company_as_of",
    "scale_features",
    "stream_candles_with_late_cutoff",
    "stream_enriched_table",
    "stream_online_regression",
    "stream_static_enrichment",
    "ticker_lineage",
    "trading_gaps",
    "upsert_change_log",
]

# Queries that collect a value or read back an output directory, either of which may be missing for empty input.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "archive_quotes_by_month",
    "backfill_upsert",
    "close_price_model",
    "consumer_lag",
    "elastic_net_cross_validation",
    "ingest_replay_from_start",
    "migrate_legacy_quotes",
    "monitor_from_latest",
    "next_close_forecast",
    "quote_company_stream_join",
    "scale_features",
    "select_top_features",
    "stream_candles_with_late_cutoff",
    "stream_model_refresh",
    "stream_online_regression",
    "ticker_lineage",
    "vector_sizes",
]


def assert_query_matches_sql(spark, query_name, data_dir):
    query = QUERIES[query_name]
    assert_matches_sql(
        query(spark, str(data_dir)), plans.equivalent_sql(query), data_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_exported_tables(spark, data_root, each_case, name):
    each_case(lambda name: assert_query_matches_sql(spark, name, data_root / "sf0.001"))
