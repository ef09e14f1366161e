"""Jobs that enrich each quote with the latest company record for its ticker, without join fan-out."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill import defaults
from quotemill.batch.companies import get_latest_by_ticker
from quotemill.functions.dates import date_matches
from quotemill.operators.joins import LookupTable, balanced_join
from quotemill.operators.latest import latest_per_key
from quotemill.schemas import (
    ARRIVAL_ORDER,
    COMPANY_DETAILS,
    POSITION,
    QUOTE,
    QUOTE_WITH_COMPANY,
    build_schema,
)
from quotemill.sinks.keyed import DELETED, KeyedTable
from quotemill.sinks.versions import VersionStore
from quotemill.streaming.runtime import StreamJob, start_batches
from quotemill.workspace import cached, materialize

_COMPANY_ORDER = ("company_offset", "company_partition")


def start_static_enrichment(
    quotes: DataFrame,
    companies: DataFrame,
    folder: str,
    *,
    date_pattern: str | None = defaults.MONITOR_DATES,
    every: str | None = None,
) -> StreamJob:
    """Append each matching quote exactly once, left-joined to the name and logo from the static ``companies``.

    The company lookup is deduplicated by ticker and sized once per run rather than in every batch.
    """
    company_lookup = LookupTable(
        materialize(get_latest_by_ticker(companies, "name", "logo")), ("ticker",)
    )
    filtered_quotes = quotes.filter(date_matches(date_pattern)).select(*QUOTE)
    schema = build_schema(
        filtered_quotes.schema, company_lookup.table.drop("ticker").schema
    )
    output_store = VersionStore(quotes.sparkSession, f"{folder}/output")

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            nullcontext(company_lookup)
            if company_lookup.fits_broadcast
            else _lookup_for_batch(batch, company_lookup.table)
        ) as batch_lookup:
            output_store.write_once(
                batch_id, batch_lookup.join(batch, "left").select(*QUOTE_WITH_COMPANY)
            )

    return StreamJob(
        start_batches(filtered_quotes, enrich_batch, folder, every),
        lambda: output_store.read_all(schema),
    )


def start_enriched_table(
    quotes: DataFrame, companies: DataFrame, folder: str, *, every: str | None = None
) -> StreamJob:
    """Incrementally join the latest quote per id to the latest company per ticker as either stream updates.

    A batch upserts only the affected rows: its own quotes, and the stored quotes for tickers whose name or logo
    changed. Both tables are bucketed by ticker, and only the relevant buckets are read. Joined rows are versioned
    by quote position and then company position, so stale rows never overwrite newer ones and replays are
    idempotent. A quote with no matching company is soft-deleted until its company arrives.
    """
    spark = quotes.sparkSession
    quote_updates = quotes.filter(col("stockid").isNotNull()).select(*QUOTE, *POSITION)
    company_updates = (
        companies.filter(col("ticker").isNotNull())
        .withColumnsRenamed(dict(zip(ARRIVAL_ORDER, _COMPANY_ORDER, strict=True)))
        .select(*COMPANY_DETAILS, *_COMPANY_ORDER)
    )
    all_updates = quote_updates.unionByName(company_updates, allowMissingColumns=True)
    company_table = KeyedTable(
        spark,
        f"{folder}/companies",
        company_updates.schema,
        ["ticker"],
        _COMPANY_ORDER,
        bucket_by="ticker",
    )
    order_cols = ARRIVAL_ORDER + _COMPANY_ORDER
    enriched_table = KeyedTable(
        spark,
        f"{folder}/output",
        all_updates.schema,
        ["stockid"],
        order_cols,
        bucket_by="ticker",
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        affected_quotes = batch.filter(col("stockid").isNotNull()).select(
            *quote_updates.columns
        )
        # Every action on the batch rescans both sources, so extract its tickers and company records in one pass.
        tickers = materialize(
            batch.select(
                *company_updates.columns, col("stockid").isNull().alias("is_record")
            ).distinct()
        )
        batch_companies = tickers.filter("is_record").select(*company_updates.columns)
        stored_companies = company_table.read(buckets=company_table.buckets_of(tickers))
        latest_companies = latest_per_key(
            stored_companies.unionByName(batch_companies), ["ticker"], _COMPANY_ORDER
        )
        has_company_updates = not batch_companies.isEmpty()
        with _lookup_for_batch(tickers, latest_companies) as batch_lookup:
            if has_company_updates and not enriched_table.is_new():
                changed_companies = batch_lookup.table.select(
                    *COMPANY_DETAILS
                ).subtract(stored_companies.select(*COMPANY_DETAILS))
                changed_companies = materialize(changed_companies.select("ticker"))
                stored_quotes = enriched_table.read(
                    with_deleted=True,
                    buckets=enriched_table.buckets_of(changed_companies),
                )
                affected_quotes = affected_quotes.unionByName(
                    balanced_join(
                        stored_quotes.select(*quote_updates.columns),
                        changed_companies,
                        "ticker",
                    )
                )
            latest_quotes = latest_per_key(affected_quotes, ["stockid"])
            # A salted join scans its input twice, first to measure key skew.
            enriched_quotes = batch_lookup.join(
                (
                    latest_quotes
                    if batch_lookup.fits_broadcast
                    else materialize(latest_quotes)
                ),
                "left",
            )
            enriched_table.upsert(
                enriched_quotes.withColumn(DELETED, col("company_offset").isNull()),
                one_per_key=True,
            )
        # Update the company table last so that a retried batch still detects the same changes.
        if has_company_updates:
            company_table.upsert(batch_companies)

    return StreamJob(
        start_batches(all_updates, upsert_batch, folder, every),
        lambda: enriched_table.read().select(*QUOTE_WITH_COMPANY),
    )


@contextmanager
def _lookup_for_batch(batch: DataFrame, directory: DataFrame) -> Iterator[LookupTable]:
    """Yield a lookup filtered to the batch's tickers, to avoid shuffling a large company table for a small batch."""
    with cached(
        directory.join(batch.select("ticker").distinct(), "ticker", "left_semi")
    ) as matched_companies:
        yield LookupTable(matched_companies, ("ticker",))
