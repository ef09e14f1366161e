import math
import random
import re
from collections import defaultdict

from pyspark.sql.functions import col, lit

from quotemill.llm.pii import PII_RULES, RedactionPolicy, find_personal_data, sanitise
from quotemill.llm.queries import personal_data_spans
from quotemill.llm.spans import find_spans, format_spans
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_keeps_other_columns,
    assert_reports_spans,
    documents,
    random_text,
    table,
)

# Synthetic PII. The card number is a standard test number.
EMAIL = "q.marlowe@mail.example"
CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    EMAIL,
    CARD,
    "10.0.0.255",
    "0001.2.3.4",
    "256",
    "+1 (555) 010-0199",
    "\U0001f600",
    "\ufeff",
    *"a@. -+(17\n",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return ",".join(span for *_, span in sorted(matches))


def collect_spans(spark, texts):
    return [
        row[0]
        for row in documents(spark, texts)
        .select(format_spans(find_spans(col("text"), PII_RULES)))
        .collect()
    ]


def test_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(1_000)
    ] + ["a@b.c_d@e.f"]
    assert collect_spans(spark, texts) == list(map(brute_force, texts))


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 150_000,
        "1.2.3.4, " * 30_000,
    ]
    spans = collect_spans(spark, texts)
    assert spans[:4] == ["", "", "", "email:0:300001"] and spans[4] == brute_force(
        texts[4]
    )


def test_masks_entities_in_edge_case_rows(spark):
    text = f"\U0001f600 {EMAIL}\ufeff or +{CARD[:-1]}6@pay.example, {CARD}."
    docs_df = table(
        spark,
        [
            (1, text, None),
            (1, text, None),
            (1, "clean", None),
            (None, CARD, "x"),
            (2, None, "x"),
            (3, "", "x"),
        ],
    )
    masked = "\U0001f600 [EMAIL]\ufeff or +4111 1111 1111 [EMAIL], [CARD]."
    result_df = sanitise(docs_df)
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(1, masked), (1, masked), (1, "clean"), (None, "[CARD]"), (2, None), (3, "")],
    )
    assert_keeps_other_columns(result_df, docs_df)


def test_generalises_or_removes_quasi_identifiers(spark):
    signed_texts = [
        f"{random_text(n, 300)}. Write to Marlowe of Zyxwell at {EMAIL} today"
        for n in range(6)
    ]
    duplicate_texts = [f"Only Hapaxton knows 10.0.0.7. {random_text('copied')}"] * 20
    clean_texts = [
        f"Write to the market of {random_text(n)} at example mail today q"
        for n in range(100, 300)
    ]
    result_df = find_personal_data(
        documents(
            spark,
            [
                "Did MARLOWE leave Zyxwell?",
                *signed_texts,
                *duplicate_texts,
                *clean_texts,
            ],
        )
    )
    rows = (
        result_df.withColumn("spans", format_spans(col("spans")))
        .orderBy("doc_id")
        .collect()
    )

    # Other words begin with "ma", but none with "zy".
    assert (rows[0].text, rows[0].spans) == (
        "Did ma* leave [REMOVED]?",
        "generalised:4:11,removed:18:25",
    )
    assert all(
        row.text.endswith(". Write to ma* of [REMOVED] at [EMAIL] today")
        for row in rows[1:7]
    )
    assert all(row.text.startswith("Only Hapaxton knows [IP].") for row in rows[7:27])
    assert [row.text for row in rows[27:]] == clean_texts


def test_redacts_quasi_identifiers_regardless_of_distance_from_entity(spark):
    # The names are fictional. One is always far from the email address; the other is far in half of the documents.
    distant_texts = [
        f"By Zyxwell and Qoppard. {random_text(n, 300)}. Write to {EMAIL}"
        for n in range(3)
    ]
    mixed_texts = [
        f"By Zyxwell and {random_text(n, 300)}. Write to Qoppard {EMAIL}"
        for n in range(3, 6)
    ]
    clean_texts = [f"By us and {random_text(n)}. Write to us" for n in range(100, 300)]
    rows = (
        find_personal_data(
            documents(spark, [*distant_texts, *mixed_texts, *clean_texts])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.text.startswith("By [REMOVED] and ") and "Qoppard" not in row.text
        for row in rows[:6]
    )
    assert [row.text for row in rows[6:]] == clean_texts


def test_quasi_identifiers_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    texts = []
    postings = defaultdict(set)
    for doc_id in range(150):
        # Synthetic email addresses, each with names that tend to co-occur with it.
        people = rng.sample(range(12), rng.choice([0, 0, 1, 2]))
        names = [
            f"name{person}x{rng.randrange(3)}"
            for person in [*people, *people, rng.randrange(30)]
        ]
        addresses = [f"p{person}@mail.example" for person in people]
        texts.append(f" own{doc_id} ".join([*names, *["filler"] * 20, *addresses]))
        for token in [*addresses, *re.findall(r"\w+", texts[-1])]:
            postings[token].add(doc_id)

    def is_quasi_identifier(term, entity):
        n_both = len(postings[term] & postings[entity])
        information = math.log(151 / len(postings[entity]))
        return (
            n_both >= 3
            and information + math.log(n_both / len(postings[term]))
            > 0.95 * information
        )

    names, entities = [token for token in postings if token.startswith("name")], [
        token for token in postings if "@" in token
    ]
    expected = {
        name
        for name in names
        if any(is_quasi_identifier(name, entity) for entity in entities)
    }
    rows = find_personal_data(
        documents(spark, texts),
        RedactionPolicy(broaden=lambda _: lit(None).cast("string")),
    ).collect()
    assert 0 < len(expected) < len(names)
    assert {
        span.value for row in rows for span in row.spans if span.kind == "removed"
    } == expected


def test_full_table_report_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_reports_spans(
        personal_data_spans(spark, str(data_dir)),
        data_dir,
        REFERENCE_RULES,
        brute_force,
    )
