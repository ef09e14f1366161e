import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, udf

from quotemill.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_passages,
    index_documents,
    measure_contamination,
)
from quotemill.llm.postings import PositionalIndex
from quotemill.llm.text import ascii_lower
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_keeps_other_columns, documents, random_text, table

ITEM_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = random_text("question", 13)


def tokens(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force(text, items, width):
    words = tokens(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokens(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_contamination_metrics_match_brute_force(spark):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(n, generate_text(rng.randint(4, 12))) for n in range(12)] + [
        (20, None),
        (21, "?!"),
        (22, "Lone"),
        (23, "x " * 9),
    ]
    items += [items[0], (1, "absent words only")]
    texts = [generate_text(rng.randrange(400)) for _ in range(40)] + [
        None,
        "",
        "lone",
        "alone",
        "x " * 20_000,
    ]
    metrics_df = measure_contamination(
        documents(spark, texts),
        table(spark, items, ITEM_SCHEMA),
        OverlapConfig(width=6),
    )
    assert_same_rows(
        metrics_df.drop("near_item_ids"),
        [(n, *brute_force(text, items, 6)) for n, text in enumerate(texts)],
    )


def test_tokenizer_lowercases_and_splits_on_ascii_only(spark, tmp_path):
    texts = ["".join(f"A{chr(code)}b" for code in range(end)) for end in (128, 600)]
    texts += ["İSTANBUL ΟΔΟΣ \u212a\u00a0K \U00010400Z\U0010ffff", "", "?!"]
    # The last three values are synthetic, deliberately malformed UTF-8.
    encoded = [
        *(text.encode() for text in texts),
        b"A\x80\x80B \xffC",
        b"CUT\xc3",
        b"\xc3\x89 \xe2A B",
    ]
    docs_df = table(
        spark, [*enumerate(encoded), (None, None)], "doc_id BIGINT, text BINARY"
    )
    postings_df = index_documents(docs_df, str(tmp_path / "index")).postings
    tokenized = [tokens(text.decode(errors="replace")) for text in encoded]
    expected = [
        (n, position, term)
        for n, terms in enumerate(tokenized)
        for position, term in enumerate(terms)
    ]
    assert_same_rows(postings_df.select("key.id", "position", "term"), expected)


def test_ascii_lower_skips_translate_for_ascii_text(spark, capsys):
    spark.range(1).select(ascii_lower(col("id")).alias("folded")).explain()
    assert re.search(r"THEN lower\(.* ELSE translate\(", capsys.readouterr().out)


def test_index_stores_all_tokens_without_dictionary_encoding(spark, tmp_path):
    rows = [(1, "To be, or not to be " * 50, None)] * 2 + [
        (1, "Été", None),
        (None, "no id", None),
    ]
    rows += [(2, None, None), (3, "", None), (4, "?!", None)]
    postings_df = index_documents(table(spark, rows), str(tmp_path / "index")).postings
    expected = [
        (doc_id, position, term)
        for doc_id, text, _ in rows
        for position, term in enumerate(tokens(text))
    ]
    assert_same_rows(postings_df.select("key.id", "position", "term"), expected)
    footers = map(pq.read_metadata, tmp_path.glob("index/*.parquet"))
    chunks = [
        chunk
        for footer in footers
        for group in footer.to_dict()["row_groups"]
        for chunk in group["columns"]
    ]
    assert chunks and not any(chunk["has_dictionary_page"] for chunk in chunks)


def test_stored_index_returns_exact_and_proximity_matches(spark, tmp_path):
    words = QUESTION.split()
    swapped = [words[1], words[0], *words[2:]]
    padded = [*words[:6], "um", *words[6:]]
    texts = [
        f"{random_text(0, 60)} {QUESTION}",
        " ".join(swapped),
        " ".join(padded),
        " ".join(words[::-1]),
        " ".join(words[:12]),
    ]
    index_documents(documents(spark, texts), str(tmp_path / "index"))
    matches_df = find_passages(
        PositionalIndex.open(spark, str(tmp_path / "index")),
        table(spark, [(5, QUESTION)], ITEM_SCHEMA),
    )
    assert_same_rows(
        matches_df.select("key.id", "item_id", "exact"),
        [(0, 5, True), (1, 5, False), (2, 5, False)],
    )
    assert_same_rows(matches_df.filter("exact").select("start", "end"), [(60, 73)])


def test_search_scans_index_three_times(spark, tmp_path):
    rows = [
        (1, "a b c", None),
        (1, "a b c", None),
        (1, "b a c", None),
        (None, "c a b c lone", None),
        (2, None, None),
    ]
    postings_df = index_documents(table(spark, rows), str(tmp_path / "index")).postings
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    items_df = table(
        spark, [(5, "a b c"), (None, "lone"), (6, "a absent"), (7, None)], ITEM_SCHEMA
    )
    matches_df = find_passages(
        PositionalIndex(postings_df.filter(count_rows_udf("term"))), items_df
    )
    expected = [
        (1, 5, 0, True),
        (1, 5, 1, False),
        (None, 5, 1, True),
        (None, None, 4, True),
    ]
    assert_same_rows(matches_df.select("key.id", "item_id", "start", "exact"), expected)
    assert rows_read.value == 3 * postings_df.count()


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    at_threshold, below_threshold = (
        f"{QUESTION} {random_text(1, n_words - 13)}" for n_words in (260, 261)
    )
    docs_df = table(
        spark,
        [
            (1, at_threshold, None),
            (1, at_threshold, None),
            (1, below_threshold, None),
            (None, QUESTION, "x"),
            (3, None, "x"),
        ],
    )
    clean_df = decontaminate(
        docs_df, table(spark, [(None, QUESTION.upper())], ITEM_SCHEMA)
    )
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, below_threshold), (3, None)]
    )
    assert_keeps_other_columns(clean_df, docs_df)
