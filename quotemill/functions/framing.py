"""Confluent wire format header: a zero magic byte followed by the 4-byte big-endian writer schema ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, length, lit, substr, substring, when

_HEADER_BYTES = 5


def schema_id(value: Column) -> Column:
    """Extract the unsigned schema ID from a value, or null if it has no valid header."""
    has_valid_header = (length(value) >= _HEADER_BYTES) & (
        substring(value, 1, 1) == lit(b"\x00")
    )
    return when(
        has_valid_header, conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long")
    )


def body(value: Column) -> Column:
    """Return the payload bytes that follow the header."""
    return substr(value, lit(_HEADER_BYTES + 1))
