"""Helpers for small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import hashlib
import random
from collections.abc import Callable, Collection, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.workspace import small_table

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Names that the operators use for intermediate columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "size",
    "term",
    "spans",
    "kept",
    "host",
    "count",
    "copies",
    "sieve_row",
    "leads",
    "a.b",
)


def random_text(seed: int | str, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrlu", k=rng.randint(3, 7))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    return table(spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)])


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame of up to three partitions, adding columns that collide with the operators' intermediate ones."""
    return (
        small_table(spark, rows, schema)
        .coalesce(3)
        .select("*", *[lit(name).alias(name) for name in COLLIDING_COLUMNS])
    )


def assert_keeps_other_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes[: len(input_df.columns)] == input_df.dtypes
    assert all(
        row[name] == name for row in result_df.collect() for name in COLLIDING_COLUMNS
    )


def texts_by_id(data_dir: Path) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }


def assert_reports_spans(
    report_df: DataFrame,
    data_dir: Path,
    kinds: Collection[str],
    reference_fn: Callable[[str], str],
) -> None:
    """Assert that each document's counts, digest and spans of ``kinds`` match the output of ``reference_fn``."""
    expected = {
        doc_id: reference_fn(text) for doc_id, text in texts_by_id(data_dir).items()
    }
    rows = report_df.collect()
    assert any(expected.values())
    assert sorted(row.doc_id for row in rows) == sorted(expected)
    for row in rows:
        spans = expected[row.doc_id]
        assert (
            ",".join(
                span for span in row.spans.split(",") if span.split(":")[0] in kinds
            )
            == spans
        )
        assert [row[f"n_{kind}"] for kind in kinds] == [
            spans.count(f"{kind}:") for kind in kinds
        ]
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
