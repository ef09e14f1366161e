"""Declared schemas of the topics and collections, and the column groups that jobs share.

Every reader applies one of these schemas; nothing is inferred from the data.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

POSITION = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_offset", "msg_partition")
TIME_ORDER = ("event_time", *ARRIVAL_ORDER)

PRICES = ("open", "high", "low", "close")
BAR = ("ticker", "date", *PRICES, "volume")
QUOTE = ("stockid", *BAR)
COMPANY_DETAILS = ("ticker", "name", "logo")
QUOTE_WITH_COMPANY = (*QUOTE, "name", "logo")


def build_schema(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named ``fields``, all nullable."""
    base_fields = [field for part in parts for field in part.toNullable()]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT, _LONG = StringType(), LongType()
_DAY_PRICES = build_schema(
    ticker=_TEXT, date=_TEXT, **dict.fromkeys(PRICES, DoubleType())
)

POSITION_FIELDS = build_schema(msg_partition=_LONG, msg_offset=_LONG)
QUOTE_FIELDS = build_schema(build_schema(stockid=_TEXT), _DAY_PRICES, volume=_LONG)
COMPANY_FIELDS = build_schema(companyid=_TEXT, ticker=_TEXT, name=_TEXT, logo=_TEXT)
LEGACY_FIELDS = build_schema(build_schema(id=_TEXT), _DAY_PRICES)

RAW_TOPIC = build_schema(
    POSITION_FIELDS,
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
QUOTE_FEED = build_schema(
    POSITION_FIELDS, build_schema(event_time=TimestampNTZType()), QUOTE_FIELDS
)
COMPANY_FEED = build_schema(
    POSITION_FIELDS, build_schema(event_time=TimestampNTZType()), COMPANY_FIELDS
)
QUOTE_STORE = build_schema(build_schema(_id=_TEXT), _DAY_PRICES, volume=_LONG)
LEGACY_DOCS = build_schema(doc_key=_TEXT, body=_TEXT)
WRITER_SCHEMAS = build_schema(schema_id=_TEXT, subject=_TEXT, definition=_TEXT)
GROUP_OFFSETS = build_schema(
    consumer_group=_TEXT, msg_partition=_LONG, next_offset=_LONG
)
