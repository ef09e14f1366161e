"""Equi-joins that handle skewed join keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from quotemill.workspace import small_table, get_parallelism

ROWS_PER_CELL = 100_000
MAX_HOT_KEYS = 10_000
MAX_CELLS = 16_384

_FIELD_BYTES = 16


class SaltGrid(NamedTuple):
    """The number of salt buckets (lanes) on each side for one join key, identified by its ``xxhash64``."""

    key_hash: int
    left_lanes: int
    right_lanes: int


@dataclass(frozen=True)
class LookupTable:
    """A lookup table whose size is computed once and reused across joins."""

    table: DataFrame
    key: tuple[str, ...]

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table's measured size in bytes is within the session's broadcast threshold."""
        row_bytes = sum(map(_field_bytes, self.table.schema), lit(0).cast("long"))
        return (
            self.table.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= _broadcast_threshold(self.table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        if self.fits_broadcast:
            return df.join(broadcast(self.table), list(self.key), how)
        return salted_join(df, self.table, *self.key, how=how)


def balanced_join(
    left: DataFrame, right: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join, broadcasting ``right`` if it is small enough and salting otherwise."""
    return LookupTable(right, join_keys).join(left, how)


def salted_join(
    left: DataFrame, right: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting keys that produce more than ``ROWS_PER_CELL`` rows to spread them across tasks.

    Skew is measured by output row count, which adaptive query execution cannot see. Falls back to a plain join if
    there are no hot keys.
    """
    grids = _plan_hot_key_grids(left, right, join_keys, how)
    if not grids:
        return left.join(right.hint("merge"), list(join_keys), how)
    return grid_join(left, right, join_keys, grids, how)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    grids: Sequence[SaltGrid],
    how: str = "inner",
    min_left_lanes: int = 1,
) -> DataFrame:
    """Join two tables or two streams, salting the keys listed in ``grids``.

    Each row is assigned one salt bucket on its own side and replicated to every bucket of the other side, so each
    pair matches in exactly one grid cell. Left joins use no right buckets, which would duplicate unmatched rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be split, not {how!r}")
    if any(
        left.schema[name].dataType != right.schema[name].dataType for name in join_keys
    ):
        raise ValueError(
            "The key must have the same types on both sides, or its hashes would differ"
        )
    spark = left.sparkSession
    grid_df = broadcast(
        small_table(spark, grids, "_key_hash BIGINT, _left_lanes INT, _right_lanes INT")
    )
    salt_counts = {"_left_lane": greatest("_left_lanes", lit(max(min_left_lanes, 1)))}
    if how == "inner":
        salt_counts["_right_lane"] = coalesce("_right_lanes", lit(1))
    salted_keys = [*join_keys, *salt_counts]

    def add_salt(df: DataFrame, own_salt_col: str) -> DataFrame:
        # Neither hash input depends on row order, so a retried task assigns the same salts.
        row_hash = xxhash64(*df.columns, spark_partition_id())
        salts = [
            (
                zeroifnull(when(count > 1, pmod(row_hash, count).cast("int"))).alias(
                    salt_col
                )
                if salt_col == own_salt_col
                else explode(sequence(lit(0), count - 1)).alias(salt_col)
            )
            for salt_col, count in salt_counts.items()
        ]
        salted_df = df.join(
            grid_df, xxhash64(*join_keys) == col("_key_hash"), "left"
        ).select(*df.columns, *salts)
        # An explicit partition count stops AQE from coalescing partitions with small input but large join output.
        return (
            salted_df
            if df.isStreaming
            else salted_df.repartition(get_parallelism(spark), *salted_keys).hint(
                "merge"
            )
        )

    return (
        add_salt(left, "_left_lane")
        .join(add_salt(right, "_right_lane"), salted_keys, how)
        .drop(*salt_counts)
    )


def max_cells_per_key(spark: SparkSession) -> int:
    """Return the maximum useful number of salt grid cells for one key."""
    return min(4 * get_parallelism(spark), MAX_CELLS)


def _plan_hot_key_grids(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> list[SaltGrid]:
    """Plan up to ``MAX_HOT_KEYS`` salt grids. Any other key is a tiny share of the work and is joined unsalted."""
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    key_hashes_df = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    counts_df = key_hashes_df.groupBy("_key_hash").agg(
        greatest(count_if("is_left"), lit(1.0)).alias("lefts"),
        greatest(count_if(~col("is_left")), lit(1.0)).alias("rights"),
    )
    output_rows = col("lefts") * col("rights")
    num_cells = ceil(
        least(output_rows / ROWS_PER_CELL, lit(max_cells_per_key(left.sparkSession)))
    )
    optimal_right_buckets = F.round(sqrt(num_cells * col("rights") / col("lefts")))
    right_buckets = (
        least(num_cells, greatest(optimal_right_buckets, lit(1)))
        if how == "inner"
        else lit(1)
    )
    hot_keys_df = (
        counts_df.filter(output_rows > ROWS_PER_CELL)
        .orderBy(output_rows.desc())
        .limit(MAX_HOT_KEYS)
    )
    grid_df = hot_keys_df.select(
        "_key_hash", ceil(num_cells / right_buckets), right_buckets.cast("int")
    )
    return [SaltGrid(*row) for row in grid_df.collect()]


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_FIELD_BYTES)
    else:
        content = col(field.name).cast("string")
    return coalesce(octet_length(content), lit(0)) + _FIELD_BYTES


def _broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
