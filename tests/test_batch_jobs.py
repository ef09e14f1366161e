"""Tests for batch job output and rerun behaviour."""

import json

import pytest

from quotemill import schemas
from quotemill.batch import loading
from quotemill.batch.companies import join_to_companies
from quotemill.sinks.keyed import quote_table
from quotemill.sources.tables import Tables
from quotemill.storage import SharedPath
from quotemill.streaming.ingest import start_ingest
from tests.comparison import assert_same_rows
from tests.markets import make_company, make_quote, make_stored_quote, table


@pytest.fixture
def initial(spark):
    return table(
        spark,
        [make_stored_quote("a", 1.0), make_stored_quote("only-stored", 2.0)],
        schemas.QUOTE_STORE,
    )


def test_failed_backfill_leaves_table_unchanged_and_can_be_rerun(
    spark, initial, tmp_path, monkeypatch
):
    history_df = table(
        spark,
        [
            make_quote(2, "a", None),
            make_quote(1, "a"),
            make_quote(3, "new"),
            make_quote(4, None),
        ],
        schemas.QUOTE_FEED,
    )
    target = quote_table(
        spark, f"{tmp_path}/table", loading.OUTCOME_AUDIT_SCHEMA
    ).start_from(initial)
    original_create = SharedPath.create
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            SharedPath,
            "create",
            lambda path: 1 / 0 if "/table/" in str(path) else original_create(path),
        )
        loading.backfill(history_df, target, f"{tmp_path}/runs")
    assert_same_rows(target.read().select(*initial.columns), initial)

    for expected_outcome in ("inserted", "replaced"):
        result = loading.backfill(history_df, target, f"{tmp_path}/runs")
        expected = [
            ("a", None, "replaced"),
            ("only-stored", 2.0, "kept"),
            ("new", 10.0, expected_outcome),
        ]
        assert_same_rows(result.table.select("_id", "close", "outcome"), expected)
        assert_same_rows(
            result.quarantined.select("msg_offset", "reason"), [(4, "no_id")]
        )


def test_migration_rerun_inserts_no_rows(spark, initial, tmp_path):
    # Synthetic documents; the last is deliberately truncated.
    documents = [
        {"id": "a", "close": 5},
        {"id": "old", "close": 6},
        {"id": "old", "close": 7, "volume": 1},
        {},
    ]
    bodies = [*map(json.dumps, documents), '{"id": "cut"']
    documents_df = table(
        spark,
        [{"doc_key": str(n), "body": body} for n, body in enumerate(bodies)],
        schemas.LEGACY_DOCS,
    )
    target = quote_table(spark, f"{tmp_path}/table", loading.ORIGIN_AUDIT_SCHEMA)

    for expected_origin in ("legacy", "store"):
        result = loading.migrate_legacy(
            documents_df, target, f"{tmp_path}/runs", initial
        )
        expected = [
            ("a", 1.0, 100, "store"),
            ("only-stored", 2.0, 100, "store"),
            ("old", 7.0, None, expected_origin),
        ]
        assert_same_rows(
            result.table.select("_id", "close", "volume", "origin"), expected
        )
        assert_same_rows(
            result.quarantined,
            [("3", "{}", "no_id"), ("4", '{"id": "cut"', "invalid_body")],
        )


def test_company_join_filters_day_by_exact_string_match(spark):
    quote_records = [
        make_quote(1),
        make_quote(2, "b", date="on 2024-01-11"),
        make_quote(3, "c", ticker=None),
        make_quote(4, "d", ticker="aaaa"),
    ]
    company_records = [
        make_company(1),
        make_company(2, name="Alpha Group"),
        make_company(3, None),
    ]
    joined_df = join_to_companies(
        table(spark, quote_records, schemas.QUOTE_FEED),
        table(spark, company_records, schemas.COMPANY_FEED),
        day="2024-01-11",
    )
    assert_same_rows(
        joined_df.select("stockid", "name"), [("a", "Alpha"), ("a", "Alpha Group")]
    )
