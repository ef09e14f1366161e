"""Helpers for building small market datasets in tests. All records are synthetic, and any corruption is intentional."""

import json
import math
import random
import struct
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas

NOON = datetime(2024, 1, 11, 12)

TABLE_SCHEMAS = {
    "quote_feed": schemas.QUOTE_FEED,
    "company_feed": schemas.COMPANY_FEED,
    "quote_topic": schemas.RAW_TOPIC,
    "company_topic": schemas.RAW_TOPIC,
    "quote_store": schemas.QUOTE_STORE,
    "legacy_docs": schemas.LEGACY_DOCS,
    "writer_schemas": schemas.WRITER_SCHEMAS,
    "group_offsets": schemas.GROUP_OFFSETS,
}


QUOTE_TYPES = {
    field.name.upper(): field.dataType.typeName() for field in schemas.QUOTE_FIELDS
}
COMPANY_TYPES = {name.upper(): "string" for name in schemas.COMPANY_FIELDS.names}


def encode_avro_long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    varint_bytes = []
    while zigzag > 0x7F:
        varint_bytes.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*varint_bytes, zigzag])


def encode_confluent_message(schema_id: int, payload: bytes) -> bytes:
    return struct.pack(">BI", 0, schema_id) + payload


def make_quote(
    offset: int, stockid: str | None = "a", close: float | None = 10.0, **overrides
) -> dict:
    metadata = {
        "msg_partition": 0,
        "msg_offset": offset,
        "event_time": NOON + timedelta(seconds=offset),
    }
    bar = {
        "ticker": "AAAA",
        "date": "2024-01-11",
        "open": 10.0,
        "high": 12.0,
        "low": 9.0,
        "volume": 100,
    }
    return {**metadata, "stockid": stockid, **bar, "close": close, **overrides}


def make_company(
    offset: int, ticker: str | None = "AAAA", name: str | None = "Alpha", **overrides
) -> dict:
    metadata = {
        "msg_partition": 0,
        "msg_offset": offset,
        "event_time": NOON + timedelta(seconds=offset),
    }
    return {
        **metadata,
        "companyid": "c",
        "ticker": ticker,
        "name": name,
        "logo": "a.png",
        **overrides,
    }


def make_stored_quote(key: str, close: float | None = 10.0, **overrides) -> dict:
    return make_quote(0, close=close, _id=key, **overrides)


def table(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_file_atomically(
    output_dir: Path, rows: list[dict], schema: StructType
) -> None:
    """Add a Parquet file to a directory atomically, so a running stream never reads a partial file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), output_dir / f".{name}"
    )
    (output_dir / f".{name}").rename(output_dir / name)


# U+1F4C8 sorts after the full-width letters by code point, but before them in UTF-16.
EDGE_CASE_TICKERS = ["aaaa", "AAAA ", "", "ＡＡＡＡ", "\U0001f4c8", "A" * 500, None]
EDGE_CASE_DATES = [
    "as of 2024-01-11",
    "2023-06-21\n",
    "2023-06-31",
    "11/01/2024",
    "２０２３-06-20",
    "9999-99",
    "",
    None,
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
EDGE_CASE_BODIES = [
    '{"id": 17, "ticker": true, "date": {"y":2023}, "open": "1,250", "high": "NaN", "low": [1], "close": 5}',
    '{"ID": "shouted", "_id": "x", "CLOSE": 1.5}',
    '{"id": "cut", "open": "n/a", "close": 1',
    '{"id": "trailing"} and more',
    '{"load": {"id": "nested", "close": 2}, "id": null}',
    '[{"id": "listed"}]',
    "{'id': 'single'}",
    "null",
    "{}",
    "",
]
