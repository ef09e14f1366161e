"""Reports that apply each operator to a table in a data directory, with one row per document or page.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``), each stored as ``<name>.parquet``. The DuckDB queries reproduce the columns that can
be expressed in SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    length,
    sha2,
    size,
    to_json,
    when,
)

from quotemill.llm import warc
from quotemill.llm.archive import Archive
from quotemill.llm.decontamination import measure_contamination
from quotemill.llm.extraction import extract_main_text
from quotemill.llm.jaccard import SimilarityConfig, group_similar
from quotemill.llm.licences import scan_licences
from quotemill.llm.mixing import assign_round_robin_weights, plan_mix
from quotemill.llm.pii import PII_RULES, find_personal_data
from quotemill.llm.quality import assess_quality
from quotemill.llm.secret_scan import LEARNED_KIND, SECRET_RULES, scan_secrets
from quotemill.llm.spans import Rule, format_spans, filter_spans_by_kind
from quotemill.workspace import new_folder

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, detected by rule or by learned format."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    n_recognised = size(array_compact("formats")).cast("long").alias("n_recognised")
    return scanned.select(
        "doc_id",
        *_span_report_columns(SECRET_RULES),
        _count_spans(LEARNED_KIND),
        n_recognised,
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 85% on four-word shingles) and count each document's links."""
    return group_similar(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(width=4, percent=85),
        count_links=True,
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
), degrees AS (
    SELECT doc_id, count(b) AS n_links FROM documents LEFT JOIN links ON a = doc_id AND a <> b GROUP BY doc_id
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size, n_links
FROM reached JOIN sizes USING (doc_id) JOIN degrees USING (doc_id) GROUP BY ALL
"""


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed licence families and its number of unknown or unconfirmed notices."""
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("families", ",").alias("families"),
        size("findings").cast("long").alias("n_notices"),
        size(F.filter("findings", lambda finding: ~finding["confirmed"]))
        .cast("long")
        .alias("n_unconfirmed"),
        to_json("findings").alias("findings"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with round-robin source weights 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    n_sampled = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled,
        "source",
        "copies",
        "inclusion",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans of PII and of terms that reveal it, with the sanitised text of each affected document."""
    scanned = find_personal_data(read_table(spark, data_dir, "documents"))
    sanitised = when(size("spans") > 0, col("text")).alias("sanitised_text")
    return scanned.select(
        "doc_id",
        *_span_report_columns(PII_RULES),
        *map(_count_spans, ("generalised", "removed")),
        sanitised,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM split JOIN widths ON item_id IS NULL OR width = least(len(words), 13)
), hits AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.first, d.first + d.width)) AS place
    FROM runs d JOIN runs b USING (run) WHERE d.doc_id IS NOT NULL AND b.item_id IS NOT NULL
)
SELECT doc_id, any_value(n) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pages in a content-addressed archive, export it as WARC files and describe the records read back."""
    output_dir = new_folder(spark, "web-archive")
    archive = Archive(spark, f"{output_dir}/store")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive)
    warc.write_warc(archive.records(), f"{output_dir}/warc")
    return warc.describe_pages(warc.read_warc(spark, f"{output_dir}/warc"))


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type
FROM pages
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes after its source's boilerplate is removed."""
    quality = assess_quality(read_table(spark, data_dir, "documents"))
    return quality.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("removed_lines")


DOCUMENT_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM (
        SELECT doc_id, unnest(range(first, first + 3)) AS place
        FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


REPORTS = (
    secret_spans,
    similar_documents,
    document_licences,
    source_mix,
    personal_data_spans,
    benchmark_contamination,
    archived_pages,
    document_quality,
    page_articles,
)


def _count_spans(kind: str) -> Column:
    return (
        size(filter_spans_by_kind(col("spans"), kind)).cast("long").alias(f"n_{kind}")
    )


def _span_report_columns(rules: Sequence[Rule]) -> list[Column]:
    """Return columns for the span count per rule, a digest of the rules' spans and the list of all spans."""
    kinds = [rule.kind for rule in rules]
    digest = sha2(format_spans(filter_spans_by_kind(col("spans"), *kinds)), 256)
    return [
        *map(_count_spans, kinds),
        digest.alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]
