"""Idempotency check that replays the quote topic from the beginning and reports the table changes per pass."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, zeroifnull

from quotemill import defaults
from quotemill.functions.dates import date_matches
from quotemill.schemas import BAR
from quotemill.sinks.keyed import quote_table
from quotemill.sources.topics import Topic
from quotemill.streaming.ingest import start_ingest
from quotemill.workspace import materialize, small_table

_REPORT_SCHEMA = "pass_no INT, kept_rows BIGINT, inserted BIGINT, changed BIGINT, unchanged BIGINT, target_rows BIGINT"


def simulate_replay(
    quotes: Topic,
    collection: DataFrame,
    folder: str,
    *,
    date_pattern: str | None = defaults.INGEST_DATES,
    passes: int = 2,
) -> DataFrame:
    """Ingest the whole topic into a copy of ``collection`` several times, each with a fresh checkpoint.

    Return one row per pass with the counts of inserted, changed and unchanged ids. Only the first pass should
    insert or change anything.
    """
    spark = collection.sparkSession
    # Retain all snapshots, because the snapshot from before a pass is read after the pass finishes.
    target = quote_table(spark, f"{folder}/table", keep=None).start_from(collection)
    records = quotes.typed(quotes.log.read(), ["stockid", "date"])
    valid_df = records.filter(date_matches(date_pattern) & col("stockid").isNotNull())
    counts_by_id = materialize(
        valid_df.groupBy(col("stockid").alias("_id")).agg(count("*").alias("kept_rows"))
    )

    report = []
    for pass_no in range(1, passes + 1):
        before_df = target.read()
        job = start_ingest(
            quotes, target, f"{folder}/pass-{pass_no}", date_pattern=date_pattern
        )
        report.append(
            (pass_no, *_count_changes(before_df, job.wait().result(), counts_by_id))
        )
    return small_table(spark, report, _REPORT_SCHEMA)


def _count_changes(
    before_df: DataFrame, after_df: DataFrame, counts_by_id: DataFrame
) -> Row:
    is_ingested = col("kept_rows").isNotNull()
    old = col("old")
    new = struct(*BAR)
    ingested_df = counts_by_id.join(
        before_df.select("_id", struct(*BAR).alias("old")), "_id", "left"
    )
    return (
        after_df.join(ingested_df, "_id", "left")
        .agg(
            zeroifnull(F.sum("kept_rows")),
            count_if(is_ingested & old.isNull()),
            count_if(old.isNotNull() & ~old.eqNullSafe(new)),
            count_if(old.eqNullSafe(new)),
            count("*"),
        )
        .first()
    )
