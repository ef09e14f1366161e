"""Consecutive row numbering of a sorted table, without shuffling it into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from quotemill.workspace import materialize

# Number of low bits in which monotonically_increasing_id stores the row's index within its partition.
_ROW_INDEX_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add ``output_col`` with consecutive, zero-based row numbers in ascending ``order``.

    The rows are sorted into range partitions, and only the partition sizes are collected. The sorted rows are
    checkpointed first because recomputing the sort could produce different partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    row_index = col("_place").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return sorted_df.withColumn(
        output_col, get(lit(list(offsets)), partition_id) + row_index
    ).drop("_place")


def number_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of ``column`` with its ``number`` and the adjacent values ``before`` and ``after``."""
    numbered_df = number_rows(df.select(column).distinct(), [column], "number")
    # Replicate each value to its own row number and the two adjacent ones, then pivot on the shift.
    exploded_df = numbered_df.select(
        column, "number", explode(lit([-1, 0, 1])).alias("shift")
    )

    def get_shifted_value(shift: int, name: str):
        return F.max(when(col("shift") == shift, col(column))).alias(name)

    return (
        exploded_df.groupBy((col("number") - col("shift")).alias("number"))
        .agg(
            get_shifted_value(0, column),
            get_shifted_value(-1, "before"),
            get_shifted_value(1, "after"),
        )
        .filter(col(column).isNotNull())
    )
