from quotemill.llm.quality import (
    METRIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
    assess_quality,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_keeps_other_columns, documents, random_text, table

FOOTER = "Page {} of the  Example Gazette"


def test_computes_metrics_for_edge_case_texts(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n \n": (0, 0, 0, 0, 0),
        "\U0001f600é a\xa0b\x0b<#>": (3, 8, 3, 0, 0),
        "a b\na b\na b \nA b\na b": (10, 10, 0, 2, 9),
        "a b c x a b c y": (8, 8, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "la\n" * 100_000: (100_000, 200_000, 0, 99_999, 100_000),
    }
    rows = assess_quality(documents(spark, cases)).orderBy("doc_id").collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == list(
        cases.values()
    )
    assert all(row.base_failed and not row.kept for row in rows)


def test_removes_host_boilerplate_and_drops_documents_left_too_short(spark):
    rows = [(n, f"{random_text(n)}\n\n{FOOTER.format(n)}", None) for n in range(5)]
    rows += [
        (5, f"{FOOTER.format(5).upper()}\n{random_text(5, 47)}", None),
        (6, f"{random_text(6)}\n{FOOTER.format(6)}", "elsewhere"),
    ]
    rows += [
        rows[0],
        (None, random_text("no id"), None),
        (0, random_text("same id"), None),
    ]
    docs_df = table(spark, rows)

    quality_df = assess_quality(docs_df).select(
        "doc_id", "base_failed", "kept", "removed_lines", "n_removed_words"
    )
    trimmed_rows = [(n, False, True, [2], 6) for n in (0, 0, 1, 2, 3, 4)]
    unchanged_rows = [(doc_id, False, True, [], 0) for doc_id in (6, None, 0)]
    assert_same_rows(
        quality_df, [*trimmed_rows, (5, False, False, [0], 6), *unchanged_rows]
    )

    filtered_df = apply_quality_rules(docs_df)
    expected = [(n, f"{random_text(n)}\n") for n in (0, 0, 1, 2, 3, 4)] + [
        row[:2] for row in (rows[6], *rows[-2:])
    ]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)
    assert_keeps_other_columns(filtered_df, docs_df)


def test_duplicates_count_once_and_line_threshold_scales_with_host_size(spark):
    texts = [random_text("copied")] * 30 + [
        f"{random_text(n)}\n{'seven' if n < 7 else 'the other thirteen'}"
        for n in range(20)
    ]
    quality_df = assess_quality(
        documents(spark, texts), QualityThresholds(line_share=0.5)
    )
    assert_same_rows(
        quality_df.groupBy("kept", "n_removed_words").count(),
        [(True, 0, 37), (True, 3, 13)],
    )
