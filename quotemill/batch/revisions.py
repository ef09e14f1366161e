"""Bar revision history: latest state, point-in-time snapshots, and reconciliation against the stored collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_distinct, max_by, struct, when

from quotemill.functions.dates import timestamp_ntz_literal
from quotemill.operators.latest import last_row
from quotemill.operators.ordered import ordered_scan, previous
from quotemill.schemas import ARRIVAL_ORDER, BAR, POSITION, QUOTE, TIME_ORDER


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each id's latest revision by arrival order, along with its distinct record count.

    The two aggregations run separately because combining them would shuffle every full bar for the distinct count.
    Both results are already partitioned by id, so they use a sort-merge join instead of a broadcast.
    """
    by_id = _drop_null_ids(quotes).groupBy("stockid")
    counts = by_id.agg(count_distinct(*POSITION).alias("revisions")).hint("merge")
    return (
        by_id.agg(last_row(BAR).alias("bar"))
        .join(counts, "stockid")
        .select("stockid", "bar.*", "revisions")
    )


def get_quotes_as_of(quotes: DataFrame, as_of_time: str) -> DataFrame:
    """Return each bar as of the given event time, flagging whether its close has since been revised."""
    sort_key = struct(*TIME_ORDER)
    as_of_bar = max_by(
        struct("event_time", *BAR),
        when(col("event_time") <= timestamp_ntz_literal(as_of_time), sort_key),
    )
    return (
        _drop_null_ids(quotes)
        .groupBy("stockid")
        .agg(as_of_bar.alias("then"), max_by("close", sort_key).alias("final_close"))
        .filter(col("then").isNotNull())
        .select(
            "stockid",
            "then.*",
            _is_distinct_from("then.close", "final_close").alias("close_revised"),
        )
    )


def find_stale_overwrites(quotes: DataFrame) -> DataFrame:
    """Find ids whose latest bar by arrival order differs from their latest bar by event time.

    The ``cause`` is ``late_record`` if both records are in the same partition. Otherwise it is ``partition_change``,
    since offsets give no ordering guarantee across partitions.
    """
    revision_cols = ["event_time", "msg_partition", "bar"]
    same_partition = col("stored.msg_partition") == col("newest.msg_partition")
    return (
        _drop_null_ids(quotes)
        .withColumn("bar", struct(*BAR))
        .groupBy("stockid")
        .agg(
            last_row(revision_cols).alias("stored"),
            last_row(revision_cols, TIME_ORDER).alias("newest"),
        )
        .filter(_is_distinct_from("stored.bar", "newest.bar"))
        .select(
            "stockid",
            when(same_partition, "late_record")
            .otherwise("partition_change")
            .alias("cause"),
            col("stored.event_time").alias("stored_time"),
            col("stored.bar.close").alias("stored_close"),
            col("newest.event_time").alias("newest_time"),
            col("newest.bar.close").alias("newest_close"),
        )
    )


def build_change_log(quotes: DataFrame, collection: DataFrame) -> DataFrame:
    """Return each record's effect on the collection (``insert``, ``update`` or ``none``), with the old and new close.

    Stored rows are unioned in with a null partition and offset, so they sort before all other records for their id.
    """
    records = _drop_null_ids(quotes).select(*POSITION, *QUOTE)
    stored = collection.select(col("_id").alias("stockid"), *BAR)
    bar = struct(*BAR)
    previous_bar = col("before")
    combined = records.unionByName(stored, allowMissingColumns=True)
    history = ordered_scan(
        combined,
        ["stockid"],
        ARRIVAL_ORDER,
        {"before": previous(bar)},
        drop_copies=True,
    )
    effect = (
        when(previous_bar.isNull(), "insert")
        .when(bar.eqNullSafe(previous_bar), "none")
        .otherwise("update")
    )
    return history.filter(col("msg_offset").isNotNull()).select(
        *POSITION,
        "stockid",
        effect.alias("effect"),
        previous_bar["close"].alias("old_close"),
        col("close").alias("new_close"),
    )


def reconcile(quotes: DataFrame, collection: DataFrame) -> DataFrame:
    """Return ids that are ``missing`` from the collection, ``extra`` in it, or ``different`` from the stream."""
    expected = (
        _drop_null_ids(quotes)
        .groupBy(col("stockid").alias("_id"))
        .agg(last_row(BAR).alias("feed"))
    )
    stored = collection.select("_id", struct(*BAR).alias("store"))
    status = (
        when(col("store").isNull(), "missing")
        .when(col("feed").isNull(), "extra")
        .otherwise("different")
    )
    diff_cols = concat_ws(
        ",",
        *[
            when(_is_distinct_from(f"feed.{name}", f"store.{name}"), name)
            for name in BAR
        ],
    )
    return (
        expected.join(stored, "_id", "full")
        .filter(_is_distinct_from("feed", "store"))
        .select(
            "_id",
            status.alias("status"),
            when(status == "different", diff_cols).alias("differing_columns"),
            col("feed.close").alias("feed_close"),
            col("store.close").alias("store_close"),
        )
    )


def _drop_null_ids(quotes: DataFrame) -> DataFrame:
    return quotes.filter(col("stockid").isNotNull())


def _is_distinct_from(left: str, right: str) -> Column:
    """Test null-safe inequality: null equals null, and NaN equals NaN."""
    return ~col(left).eqNullSafe(col(right))
