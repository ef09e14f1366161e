"""Last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from quotemill.schemas import ARRIVAL_ORDER


def last_row(columns: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """Aggregate a group to its last row by ``order``. The whole row is kept, so a later null overwrites a value."""
    return max_by(struct(*columns), struct(*order))


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key, plus any ``aggregates`` computed over all of the key's rows.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task. Nulls in
    ``order`` sort first, so they count as oldest.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped_df = df.groupBy(*key_cols).agg(
        last_row(value_cols, order).alias("_last"), *extra_aggs
    )
    return grouped_df.select(*key_cols, "_last.*", *aggregates).select(
        *df.columns, *aggregates
    )
