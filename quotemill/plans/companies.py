"""Queries on company records and quote-to-company joins."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.batch import companies
from quotemill.plans import sql_parts as sql
from quotemill.schemas import COMPANY_FIELDS, POSITION
from quotemill.sinks.files import write_table
from quotemill.sources.tables import Tables
from quotemill.streaming.enrichment import start_enriched_table, start_static_enrichment
from quotemill.streaming.ingest import start_company_directory
from quotemill.streaming.join import start_quote_company_join
from quotemill.workspace import new_folder

_JOINED = f"stockid, {sql.BAR_COLUMNS}, name, logo"
_CURRENT_COMPANIES = sql.latest_per_key_sql("company_feed", "ticker")


def quote_company_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add company names and logos to the 11 January 2024 quotes with a stream-stream join of the raw topics.

    Each quote matches every company record for its ticker, regardless of arrival time. Unmatched quotes are dropped.
    """
    tables = Tables(spark, data_dir)
    job = start_quote_company_join(
        tables.quote_topic, tables.company_topic, new_folder(spark, "join")
    )
    return job.wait().result()


QUOTE_COMPANY_STREAM_JOIN_SQL = f"""
    SELECT {_JOINED} FROM ({sql.TOPIC_QUOTES}) JOIN ({sql.TOPIC_COMPANIES}) USING (ticker)
    WHERE date = '2024-01-11'
"""


def quote_company_batch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch equivalent of the stream-stream join over all dates and write the result."""
    tables = Tables(spark, data_dir)
    joined_df = companies.join_to_companies(
        tables.quote_feed.read(), tables.company_feed.read()
    )
    return write_table(joined_df, new_folder(spark, "joined"))


QUOTE_COMPANY_BATCH_JOIN_SQL = (
    f"SELECT {_JOINED} FROM quote_feed JOIN company_feed USING (ticker)"
)


def quotes_with_company_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to its company as of the quote's event time, so later renames do not affect history.

    Returns exactly one row per quote, with null company columns if the ticker had no record yet.
    """
    tables = Tables(spark, data_dir)
    quotes_df = tables.quote_feed.read().select(
        *POSITION, "event_time", "stockid", "ticker", "close"
    )
    return companies.with_company_as_of(quotes_df, tables.company_feed.read())


QUOTES_WITH_COMPANY_AS_OF_SQL = f"""
    WITH versions AS (
        SELECT ticker, companyid, name, event_time AS company_time FROM company_feed
        QUALIFY row_number() OVER (PARTITION BY ticker, event_time ORDER BY {sql.NEWEST_FIRST}) = 1
    )
    SELECT msg_partition, msg_offset, event_time, stockid, q.ticker, close, companyid, name, company_time
    FROM quote_feed q ASOF LEFT JOIN versions v ON q.ticker = v.ticker AND event_time >= company_time
"""


def join_coverage_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's row count on both sides of the join and their product, to diagnose fan-out or row loss."""
    tables = Tables(spark, data_dir)
    return companies.compute_join_coverage(
        tables.quote_feed.read(), tables.company_feed.read()
    )


JOIN_COVERAGE_BY_TICKER_SQL = """
    SELECT ticker, coalesce(q.n, 0) AS quote_rows, coalesce(c.n, 0) AS company_rows,
           quote_rows * company_rows AS joined_rows,
           CASE WHEN c.n IS NULL THEN 'no_company' WHEN q.n IS NULL THEN 'no_quotes'
                WHEN c.n > 1 THEN 'multiplied' ELSE 'matched' END AS status
    FROM (SELECT ticker, count(*) AS n FROM quote_feed GROUP BY ALL) q
    FULL JOIN (SELECT ticker, count(*) AS n FROM company_feed GROUP BY ALL) c USING (ticker)
    WHERE ticker IS NOT NULL
"""


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each company, with validity intervals in event time.

    A record only creates a new version if it changes the ticker, name or logo.
    """
    history_df = companies.build_company_history(
        Tables(spark, data_dir).company_feed.read()
    )
    return write_table(history_df, new_folder(spark, "company-history"))


COMPANY_HISTORY_SQL = """
    WITH starts AS (
        SELECT * FROM company_feed WHERE companyid IS NOT NULL
        QUALIFY (ticker, name, logo) IS DISTINCT FROM lag((ticker, name, logo))
            OVER (PARTITION BY companyid ORDER BY event_time, msg_offset, msg_partition)
    )
    SELECT companyid, (row_number() OVER history)::INT AS version_no, ticker, name, logo,
           event_time AS valid_from, lead(event_time) OVER history AS valid_to
    FROM starts WINDOW history AS (PARTITION BY companyid ORDER BY event_time, msg_offset, msg_partition)
"""


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into lineages so a company's prices can be tracked as one series across ticker changes.

    A lineage is a connected component of tickers that ever shared a company ID, labelled with its smallest ticker.
    """
    return companies.compute_ticker_lineages(
        Tables(spark, data_dir).company_feed.read()
    )


TICKER_LINEAGE_SQL = """
    WITH RECURSIVE holdings AS (SELECT DISTINCT ticker, companyid FROM company_feed WHERE ticker IS NOT NULL),
    members(ticker, lineage) USING KEY (ticker) AS (
        SELECT DISTINCT ticker, ticker FROM holdings
        UNION ALL
        SELECT ticker, min(offered)
        FROM (SELECT companyid, min(lineage) AS offered FROM members JOIN holdings USING (ticker) GROUP BY ALL)
        JOIN holdings USING (companyid) JOIN recurring.members USING (ticker)
        WHERE offered < lineage GROUP BY ticker
    )
    SELECT ticker, lineage, ticker_count, company_count
    FROM members JOIN (
        SELECT lineage, count(DISTINCT ticker) AS ticker_count, count(DISTINCT companyid) AS company_count
        FROM members JOIN holdings USING (ticker) GROUP BY ALL
    ) USING (lineage)
"""


def stream_company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the company stream into a directory holding the latest record per company ID."""
    job = start_company_directory(
        Tables(spark, data_dir).company_feed.stream(), new_folder(spark, "directory")
    )
    return job.wait().result().select(*COMPANY_FIELDS.names, "updated_at")


STREAM_COMPANY_DIRECTORY_SQL = f"""
    SELECT companyid, ticker, name, logo, event_time AS updated_at
    FROM ({sql.latest_per_key_sql("company_feed", "companyid")})
"""


def stream_static_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich January 2024 quotes with company data using a stream-static left join, keeping one row per quote.

    Uses the latest company record per ticker by arrival order; name and logo are null for unmatched quotes.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "enriched")
    return (
        start_static_enrichment(
            tables.quote_feed.stream(), tables.company_feed.read(), output_dir
        )
        .wait()
        .result()
    )


STREAM_STATIC_ENRICHMENT_SQL = f"""
    SELECT {_JOINED} FROM quote_feed LEFT JOIN ({_CURRENT_COMPANIES}) USING (ticker)
    WHERE date LIKE '%2024-01%'
"""


def stream_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one enriched row per bar from the quote and company streams.

    A quote revision replaces its bar's row, and a company rename updates all rows for the ticker. Bars without a
    matching company are excluded.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_folder(spark, "enriched")
    return (
        start_enriched_table(
            tables.quote_feed.stream(), tables.company_feed.stream(), output_dir
        )
        .wait()
        .result()
    )


STREAM_ENRICHED_TABLE_SQL = f"""
    SELECT {_JOINED}
    FROM ({sql.latest_per_key_sql("quote_feed", "stockid")}) JOIN ({_CURRENT_COMPANIES}) USING (ticker)
"""
