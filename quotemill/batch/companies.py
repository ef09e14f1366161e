"""Company history, ticker lineage, and joins between quotes and company records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from quotemill.operators.asof import as_of_join
from quotemill.operators.components import connected_components
from quotemill.operators.joins import balanced_join, salted_join
from quotemill.operators.latest import last_row
from quotemill.operators.ordered import lead_scan, ordered_scan, previous, sum_before
from quotemill.schemas import COMPANY_DETAILS, QUOTE, QUOTE_WITH_COMPANY, TIME_ORDER
from quotemill.workspace import materialize


def get_latest_by_ticker(companies: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each ticker's latest record by arrival order, regardless of company id."""
    latest = (
        _drop_null_tickers(companies)
        .groupBy("ticker")
        .agg(last_row(columns).alias("record"))
    )
    return latest.select("ticker", "record.*")


def join_to_companies(
    quotes: DataFrame, companies: DataFrame, day: str | None = None
) -> DataFrame:
    """Join quotes, optionally filtered to ``day``, to the name and logo of every company record with their ticker.

    The join fans out, so even a small company table is not broadcast: work is distributed by output size.
    """
    filtered_quotes = _drop_null_tickers(
        quotes if day is None else quotes.filter(col("date") == day)
    ).select(*QUOTE)
    return salted_join(
        filtered_quotes,
        _drop_null_tickers(companies).select(*COMPANY_DETAILS),
        "ticker",
    ).select(*QUOTE_WITH_COMPANY)


def with_company_as_of(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``companyid``, ``name`` and ``company_time`` from the ticker's record as of each quote's event time."""
    versions = companies.select("ticker", *TIME_ORDER, "companyid", "name")
    return as_of_join(quotes, versions, "ticker", TIME_ORDER, "company").select(
        *quotes.columns,
        "company.companyid",
        "company.name",
        col("company.event_time").alias("company_time"),
    )


def compute_join_coverage(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each ticker's join cardinality and match status from row counts, without running the join."""
    quote_tickers = quotes.select("ticker", lit(True).alias("is_quote"))
    all_tickers = _drop_null_tickers(
        quote_tickers.union(companies.select("ticker", lit(False)))
    )
    quote_rows = col("quote_rows")
    company_rows = col("company_rows")
    status = (
        when(company_rows == 0, "no_company")
        .when(quote_rows == 0, "no_quotes")
        .when(company_rows > 1, "multiplied")
        .otherwise("matched")
    )
    return (
        all_tickers.groupBy("ticker")
        .agg(
            count_if("is_quote").alias("quote_rows"),
            count_if(~col("is_quote")).alias("company_rows"),
        )
        .withColumns({"joined_rows": quote_rows * company_rows, "status": status})
    )


def build_company_history(companies: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per change to a company's ticker, name or logo."""
    records = companies.filter(col("companyid").isNotNull()).select(
        "companyid", *TIME_ORDER, *COMPANY_DETAILS
    )
    details = struct(*COMPANY_DETAILS)
    with_previous = ordered_scan(
        records,
        ["companyid"],
        TIME_ORDER,
        {"before": previous(details)},
        drop_copies=True,
    )
    changes = materialize(
        with_previous.filter(~details.eqNullSafe(col("before"))).drop("before")
    )
    scans = {"earlier": sum_before(lit(1)), "valid_to": lead_scan(col("event_time"))}
    return ordered_scan(changes, ["companyid"], TIME_ORDER, scans).select(
        "companyid",
        (col("earlier") + 1).cast("int").alias("version_no"),
        *COMPANY_DETAILS,
        col("event_time").alias("valid_from"),
        "valid_to",
    )


def compute_ticker_lineages(companies: DataFrame) -> DataFrame:
    """Group tickers into connected components, linked transitively by shared company ids.

    Each ticker gets its component's smallest ticker as ``lineage``, plus the component's ticker and company counts.
    """
    ticker_companies = _drop_null_tickers(companies).select("ticker", "companyid")
    with_company_id = ticker_companies.filter(col("companyid").isNotNull())
    # Link a company's tickers to one anchor ticker rather than pairwise, so there is only one edge per record.
    anchors = materialize(
        with_company_id.groupBy("companyid").agg(F.min("ticker").alias("anchor"))
    )
    edges = (
        balanced_join(with_company_id, anchors, "companyid")
        .select("ticker", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "ticker")

    # A single aggregation assigns each ticker its component and counts each company once, at its anchor ticker.
    combined = (
        ticker_companies.select("ticker")
        .unionByName(components, allowMissingColumns=True)
        .unionByName(
            anchors.withColumnRenamed("anchor", "ticker"), allowMissingColumns=True
        )
    )
    tickers = materialize(
        combined.groupBy("ticker").agg(
            coalesce(F.max("component"), "ticker").alias("component"),
            count("companyid").alias("companies"),
        )
    )
    lineages = tickers.groupBy("component").agg(
        F.min("ticker").alias("lineage"),
        count("*").alias("ticker_count"),
        F.sum("companies").alias("company_count"),
    )
    return balanced_join(tickers.drop("companies"), lineages, "component").drop(
        "component"
    )


def _drop_null_tickers(df: DataFrame) -> DataFrame:
    return df.filter(col("ticker").isNotNull())
