"""Shared DataFrame utilities: scratch tables, row keys, and joins that avoid shuffling most rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from quotemill.storage import OwnedFolder, SharedPath
from quotemill.workspace import new_folder, shared_folder

BITMAP_FILTER_MAX_ROWS = 1 << 20

Materializer = Callable[[DataFrame], DataFrame]


def named(name: str) -> Column:
    """Return the column with this exact name, which may contain dots."""
    return col(_quote_identifier(name))


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a composite key from the ID and a content hash, to distinguish rows with null or duplicate IDs.

    Rows with the same ID and content share a key.
    """
    return struct(
        named(id_col).alias("id"), xxhash64(*map(named, content_cols)).alias("content")
    )


def write_table(
    df: DataFrame, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    df.write.options(compression="zstd", **(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in the shared folder, so it is computed once, survives executor loss and has a known size."""
    return write_table(df, new_folder(df.sparkSession, purpose))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new temporary folder under the shared folder and remove it on exit."""
    folder = OwnedFolder(SharedPath(spark, shared_folder(spark)), purpose)
    try:
        yield str(folder.path)
    finally:
        folder.remove()


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for temporary tables, which are removed on exit."""
    table_ids = count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: write_table(df, f"{folder}/{next(table_ids)}")


class BitmapFilter:
    """A Bloom-style filter over a single-column table of join keys, which lets most unmatched rows skip the shuffle.

    The bitmap is broadcast and has at most ``BITMAP_FILTER_MAX_ROWS`` rows of 64 bits, regardless of the number of
    keys. More keys only raise the false positive rate, so the filter must be followed by an exact join.
    """

    def __init__(self, keys: DataFrame):
        row_idx, bit_idx = self._place(named(keys.columns[0]))
        mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
        self._bitmap = keys.groupBy(row_idx.alias("sieve_row")).agg(
            bit_or(mask).alias("sieve_bits")
        )

    def possible(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return every row whose key is in the key table, plus any false positives."""
        return self._join(df, key_col, "left_semi")

    def impossible(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows excluded by ``possible``, whose keys are definitely not in the key table."""
        return self._join(df, key_col, "left_anti")

    def _join(self, df: DataFrame, key_col: str, how: str) -> DataFrame:
        row_idx, bit_idx = self._place(col(key_col))
        is_set = (row_idx == col("sieve_row")) & (bit_get("sieve_bits", bit_idx) == 1)
        return df.join(broadcast(self._bitmap), is_set, how)

    @staticmethod
    def _place(key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        return shiftright(key_hash, 6).bitwiseAND(
            BITMAP_FILTER_MAX_ROWS - 1
        ), key_hash.bitwiseAND(63).cast("int")


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``key`` to avoid column name collisions."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def field(name: str) -> Column:
    """Return a field of the packed ``row`` struct."""
    return col("row").getField(name)


def unpack_rows(df: DataFrame, updates: dict[str, Column] | None = None) -> DataFrame:
    """Expand the packed ``row`` struct back into top-level columns, applying any ``updates``."""
    row = col("row")
    for name, value in (updates or {}).items():
        row = row.withField(_quote_identifier(name), value)
    return df.select(row.alias("row")).select("row.*")


def left_join_sparse(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join on ``key`` to a materialized table that matches few rows. Most unmatched rows are not shuffled."""
    key_filter = BitmapFilter(lookup_df.select("key"))
    joined_df = key_filter.possible(df, "key").join(lookup_df, "key", "left")
    return joined_df.unionByName(
        key_filter.impossible(df, "key"), allowMissingColumns=True
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
