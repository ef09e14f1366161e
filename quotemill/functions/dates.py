"""Column expressions for trading dates (free-form strings) and record timestamps (TIMESTAMP_NTZ in UTC).

None of them depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    hour,
    lit,
    regexp_substr,
    timestamp_add,
    unix_millis,
)

UNKNOWN_MONTH = "unknown"

_MONTH_PATTERN = "[0-9]{4}-[0-9]{2}"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def date_matches(pattern: str | None) -> Column:
    """Check whether ``date`` matches a LIKE pattern. ``None`` matches every row, including null dates.

    This is a string match, not a date range filter: ``%2024-01%`` also matches ``as of 2024-01-11``.
    """
    return lit(True) if pattern is None else col("date").like(pattern)


def year_month() -> Column:
    """Extract the first ``dddd-dd`` substring from ``date``, or null if there is none."""
    return regexp_substr("date", lit(_MONTH_PATTERN))


def year_month_or_unknown() -> Column:
    return coalesce(year_month(), lit(UNKNOWN_MONTH))


def is_valid_date() -> Column:
    """Check whether ``date`` is a valid calendar date in strict ``yyyy-MM-dd`` format. Never returns null."""
    date = col("date")
    return date.rlike(_ISO_DATE_PATTERN) & date.try_cast("date").isNotNull()


def utc_millis(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, truncated to milliseconds."""
    return timestamp_add("MILLISECOND", unix_millis(timestamp), _epoch())


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp - _epoch(), expr("INTERVAL '0.000001' SECOND")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def timestamp_ntz_literal(text: str) -> Column:
    """Build a TIMESTAMP_NTZ literal from a ``yyyy-MM-dd HH:mm:ss`` string."""
    return lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_ntz_literal("1970-01-01 00:00:00")
