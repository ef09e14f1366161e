"""Find the most frequent values of a column in one pass, using a fixed-size sketch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# The sketch's count error is under 4 / max_tracked of all rows, so this keeps the error below share / 10.
_TRACKED_PER_CANDIDATE = 40
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the frequent non-null values of ``column`` with their ``approx_rows`` and ``approx_share``.

    The result includes every value with a frequency of at least ``share``, and none below half of that. Partial
    sketches are merged in two stages so that no single task has to read them all.
    """
    top_k = lit(math.ceil(2 / share))
    max_tracked = lit(math.ceil(_TRACKED_PER_CANDIDATE / share))
    sketch = call_function("approx_top_k_accumulate", col(column), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        df.filter(col(column).isNotNull())
        .select(column, (spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        # Group by a constant: on empty input, a global aggregate would merge zero sketches, which Spark cannot do.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total",
        )
        .select(
            col("item").alias(column),
            col("count").alias("approx_rows"),
            (col("count") / col("total")).alias("approx_share"),
        )
        .filter(col("approx_share") >= 0.75 * share)
    )
