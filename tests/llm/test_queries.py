"""End-to-end tests for the report queries and the corpus pipeline."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotemill.llm import queries
from quotemill.llm.__main__ import main
from quotemill.plans import equivalent_sql
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.llm.corpora import random_text

WITH_SQL = list(filter(equivalent_sql, queries.REPORTS))


def write_tables(output_dir, reference_dir, **tables):
    """Write Parquet tables using the schemas in ``reference_dir``. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in ("documents", "benchmark", "pages"):
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), pq.read_schema(reference_dir / f"{name}.parquet")
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", WITH_SQL, ids=lambda query: query.__name__)
def test_reports_match_equivalent_sql(spark, data_root, each_case, query):
    def check(query):
        data_dir = data_root / "sf0.01"
        sql = equivalent_sql(query)
        with connect_duckdb(data_dir) as connection:
            columns = connection.sql(sql).columns
        assert_matches_sql(query(spark, str(data_dir)).select(*columns), sql, data_dir)

    each_case(check)


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, *queries.REPORTS], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, data_root, tmp_path, each_case, query):
    def check(query):
        assert (
            query(
                spark, write_tables(tmp_path / query.__name__, data_root / "sf0.001")
            ).collect()
            == []
        )

    each_case(check)


def test_similarity_report_counts_links_per_document(spark, data_root, tmp_path):
    # Each of the first three texts is similar only to its neighbours.
    words = random_text("chain", 110).split()
    texts = [
        *(" ".join(words[start : start + 100]) for start in (0, 5, 10)),
        random_text("alone"),
        None,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    report_df = queries.similar_documents(
        spark, write_tables(tmp_path, data_root / "sf0.001", documents=rows)
    )
    expected = [(0, 3, 1), (1, 3, 2), (2, 3, 1), (3, 1, 0), (4, 1, 0)]
    assert_same_rows(report_df.select("doc_id", "component_size", "n_links"), expected)


def test_page_articles_exports_article_element_text(spark, data_root, tmp_path):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in pages
    ]
    main(
        [
            "page_articles",
            "--data",
            str(data_root / "sf0.01"),
            "--output",
            str(tmp_path / "articles"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "articles")), expected)


def test_pipeline_applies_every_stage(spark, data_root, tmp_path):
    # The texts, benchmark question and email address are synthetic.
    question = random_text("question", 20)
    long_text = random_text("long", 30_000)
    texts = [f"{random_text(doc_id)}\nShare this page" for doc_id in range(6)]
    texts += [
        None,
        "too short",
        f"{random_text(0)} again",
        f"{random_text(9)} {question}",
        f"{random_text(10)} a@mail.example",
        long_text,
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "source": None if doc_id < 11 else "books"}
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path,
        data_root / "sf0.001",
        documents=[*rows, rows[1]],
        benchmark=[{"text": question}],
    )

    # The small source is upsampled 3x, and the remaining budget covers most of the long book.
    cleaned_texts = {doc_id: random_text(doc_id) for doc_id in range(6)} | {
        10: f"{random_text(10)} [EMAIL]"
    }
    expected = [
        (doc_id, text, None, None, len(text), copy)
        for doc_id, text in cleaned_texts.items()
        for copy in (1, 2, 3)
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        [*expected, (11, long_text, None, "books", len(long_text), 1)],
    )
