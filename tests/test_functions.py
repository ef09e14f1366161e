import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, struct

from quotemill import schemas
from quotemill.batch.quality import profile_legacy_fields
from quotemill.functions import dates, prices
from quotemill.plans.store import legacy_collection_scan, preview_legacy_quotes
from quotemill.sources.collections import parse_legacy
from quotemill.workspace import small_table
from tests.comparison import assert_same_rows


def evaluate_expression(spark, expression, column_ddl, values):
    return [
        row[0]
        for row in small_table(spark, [(value,) for value in values], column_ddl)
        .select(expression)
        .collect()
    ]


def test_is_valid_date_accepts_only_exact_calendar_dates(spark):
    valid_dates = ["2024-02-29", "2023-06-30"]
    invalid_dates = [
        "2023-02-29",
        "2023-06-31",
        "2023-6-1",
        " 2023-06-01",
        "2023-06-01\n",
        "２０２３-06-01",
        "",
        None,
    ]
    assert (
        evaluate_expression(
            spark, dates.is_valid_date(), "date STRING", valid_dates + invalid_dates
        )
        == [True] * 2 + [False] * 8
    )


def test_year_month_extracts_first_match_anywhere_in_string(spark):
    texts = ["as of 2024-01-11", "12345-678", "2023-13 2023-06", "11/01/2024", None]
    assert evaluate_expression(spark, dates.year_month(), "date STRING", texts) == [
        "2024-01",
        "2345-67",
        "2023-13",
        None,
        None,
    ]


def test_timestamp_functions_ignore_session_timezone_dst_gap(spark):
    time_col = col("time")
    expression = struct(dates.hour_start(time_col), dates.epoch_micros(time_col))
    [actual] = evaluate_expression(
        spark, expression, "time TIMESTAMP_NTZ", [datetime(2024, 3, 10, 2, 30, 0, 7)]
    )
    assert tuple(actual) == (datetime(2024, 3, 10, 2), 1_710_037_800_000_007)


def test_price_checks_are_never_null(spark):
    values = [1.0, 0.0, -1.0, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate_expression(spark, prices.is_finite("p"), "p DOUBLE", values)
        == [True] * 3 + [False] * 4
    )
    assert (
        evaluate_expression(spark, prices.is_positive("p"), "p DOUBLE", values)
        == [True] + [False] * 6
    )


def test_legacy_documents_are_parsed_strictly_against_schema(spark):
    # Synthetic JSON bodies, some deliberately malformed, mapped to the expected (id, close, valid).
    cases = {
        '{"close": 3, "id": " a "}': (" a ", 3.0, True),
        '{"id": 12, "open": "n/a", "close": 2.5}': ("12", 2.5, True),
        '{"load": {"id": 2.5}, "id": 12345678.50}': ("12345678.50", None, True),
        '{"id": "a", "close": "12"}': ("a", None, True),
        '{"id": "a", "close": "NaN"}': ("a", None, True),
        '{"open": {"id": "x", "close": 1}, "_id": "y", "CLOSE": 2}': (None, None, True),
        ' {"id": "a"} \n': ("a", None, True),
        '{"id": "a", "close": NaN}': (None, None, False),
        '{"id": "a", "open": "n/a", "close": 1': (None, None, False),
        '{"id": "a"} and more': (None, None, False),
        '{"id": "a"},{"id": "b"}': (None, None, False),
        '{"id": "a"},{"_end_of_document": 0}]': (None, None, False),
        '[{"id": "a"}]': (None, None, False),
        "{'id': 'a'}": (None, None, False),
        "null": (None, None, False),
        "": (None, None, False),
    }
    documents_df = small_table(
        spark, [("key", body) for body in cases], schemas.LEGACY_DOCS
    )
    assert {
        row.body: (row.id, row.close, row.valid)
        for row in parse_legacy(documents_df).collect()
    } == cases


def test_string_field_preserves_raw_json_of_top_level_value(spark):
    # Synthetic JSON bodies with values that a JSON parser would normalise.
    cases = {
        '{"id":"1.5","n":{"id":1.50}}': "1.5",
        '{"n":{"id":1.5},"id":1.50}': "1.50",
        '{"id":1e999}': "1e999",
        '{"id":-0}': "-0",
        '{"id": {"a": 1.50}}': '{"a": 1.50}',
        '{"id":"z","m":{"k":1,"k":2}}': "z",
        '{"note": "\\"id\\": 2, }", "id" :\n[1.0, "],"] }': '[1.0, "],"]',
        '{"\\u0069d": 2.50}': "2.50",
        '{"n": {"id": 1}, "id": null}': None,
        '{"id": true}': "true",
    }
    documents_df = small_table(
        spark, [("key", body) for body in cases], schemas.LEGACY_DOCS
    )
    assert {row.body: row.id for row in parse_legacy(documents_df).collect()} == cases


def test_field_profile_counts_every_valid_document(spark):
    bodies = [
        '{"id":"z","m":{"k":1,"k":2}}',
        '{"id":1e999,"open":"n/a"}',
        "{}",
        '{"id": "cut',
    ]
    profile_df = profile_legacy_fields(
        small_table(spark, [("key", body) for body in bodies], schemas.LEGACY_DOCS)
    )
    dropped_fields = [("m", "object", 1, True), ("open", "string", 1, True)]
    assert_same_rows(
        profile_df,
        [("id", "string", 1, False), ("id", "number", 1, False), *dropped_fields],
    )
