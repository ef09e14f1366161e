"""As-of join: match each row to the version of its key that was in effect at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from quotemill.operators.ordered import ordered_scan, running_max


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the key's latest version at or before the row's time, or null if none.

    ``order`` ranks the versions and must start with the time column common to both tables. Null keys never match.
    The tables are unioned into one timeline per key and the latest version is forward-filled. This avoids a pairwise
    join, so the cost is one sort regardless of how many versions a key has.
    """
    time_col = order[0]
    payload_cols = [
        column
        for column in versions_df.columns
        if column != key and column not in order
    ]
    changes_df = versions_df.filter(col(key).isNotNull()).select(
        key,
        time_col,
        struct(*order, *payload_cols).alias("_version"),
        lit(-1).alias("_turn"),
    )
    # On ties, versions sort first. Rows follow by input partition, so even duplicates can be split across slices.
    probe_df = df.withColumn("_turn", spark_partition_id())
    timeline_df = probe_df.unionByName(changes_df, allowMissingColumns=True)
    filled_df = ordered_scan(
        timeline_df,
        [key],
        [time_col, "_turn"],
        {output_col: running_max(col("_version"))},
    )
    return filled_df.filter(col("_turn") >= 0).select(*df.columns, output_col)
