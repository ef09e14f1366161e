"""Column expressions for text processing. All run in roughly linear time in the text length, or better."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def null_to_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower`` to avoid the per-character map lookup of ``translate``."""
    text = text.cast("string")
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` consecutive items. Shorter inputs give an empty array."""

    def map_windows(array: Column) -> Column:
        first_items = F.slice(array, 1, greatest(size(array) - width + 1, lit(0)))
        return transform(
            first_items,
            lambda first, i: combine(first, *(array[i + j] for j in range(1, width))),
        )

    return let(items, map_windows)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Uses stride doubling, because appending to an array would copy it each time.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, i: when(
                i >= stride, combine(totals[i - stride], total)
            ).otherwise(total),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def covered_length(ranges: Column) -> Column:
    """Return the length of the union of an array of half-open ``(start, end)`` ranges."""

    def make_state(total: Column, end: Column) -> Column:
        return struct(total.cast("long").alias("total"), end.cast("long").alias("end"))

    def merge_range(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return make_state(acc["total"] + end - greatest(acc["end"], span["start"]), end)

    return aggregate(
        sort_array(ranges),
        make_state(lit(0), lit(0)),
        merge_range,
        lambda acc: acc["total"],
    )
