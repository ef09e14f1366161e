"""Tests for secret scanning. All credentials are synthetic, randomly generated to match real formats."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from quotemill.llm.automata import infer_automaton
from quotemill.llm.queries import secret_spans
from quotemill.llm.secret_scan import SECRET_RULES, FormatModel, scan_secrets
from quotemill.llm.spans import find_spans, format_spans
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_reports_spans, documents, random_text, table

CREDENTIAL_FORMATS = {
    "access": ("AKIA", string.ascii_uppercase + string.digits, 16),
    "hex": ("", "0123456789abcdef", 40),
    "service": ("svc_", string.ascii_letters + string.digits, 30),
}
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def make_credentials(label, count, seed=0):
    (prefix, alphabet, length), rng = CREDENTIAL_FORMATS[label], random.Random(
        f"{label}{seed}"
    )
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def make_long_words(count, seed=0):
    separators = ["", "_", "-", "/"]
    return [
        random_text(f"{seed}-{index}", 5).replace(" ", separators[index % 4]) + "x"
        for index in range(count)
    ]


def brute_force(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def test_secret_rules_match_reference_regexes(spark):
    fragments = [
        "Token",
        "API_KEY=",
        "passwd: ",
        "ſecret=",
        "AKIA",
        "0123456",
        "abcdef",
        "XYZ0987",
        "\U0001f600",
        *"\"' =:\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)]
    actual = (
        documents(spark, texts)
        .select(format_spans(find_spans(col("text"), SECRET_RULES)))
        .collect()
    )
    assert [row[0] for row in actual] == list(map(brute_force, texts))


def test_automaton_keeps_prefix_states_and_merges_random_suffix_states():
    automaton = infer_automaton(make_credentials("access", 300))
    assert 5 <= len(automaton.moves) <= 10
    assert automaton.bits("AKIA" + "Q7" * 8) + 20 < automaton.bits("QQQQ" + "Q7" * 8)
    assert all(
        sum(2**-cost for cost, _ in transitions.values()) == pytest.approx(1)
        for transitions in automaton.moves
    )


def test_recognises_held_out_credentials_but_not_ordinary_tokens():
    unlabelled = make_long_words(300) + make_credentials("service", 10, seed=2)
    model = FormatModel.from_examples(
        {label: make_credentials(label, 200) for label in CREDENTIAL_FORMATS},
        unlabelled,
    )
    for label in CREDENTIAL_FORMATS:
        assert (
            sum(
                model.recognise(value) == label
                for value in make_credentials(label, 200, seed=1)
            )
            >= 196
        )
    assert not any(
        map(
            model.recognise,
            [
                *make_long_words(500, seed=1),
                "getUserAccountInformation",
                "2024-01-11T06-00-00",
            ],
        )
    )


def test_format_learned_from_assignments_detects_standalone_secret(spark):
    [secret] = make_credentials("service", 1, seed=1)
    assignment_rows = [
        (100 + n, f'token = "{value}" {make_long_words(1, n)[0]}', None)
        for n, value in enumerate(make_credentials("service", 60))
    ]
    edge_case_rows = [
        (1, f"é {secret}.", None),
        (1, f"é {secret}.", None),
        (None, None, None),
        (2, "", None),
        (3, "z" * 200_000, None),
    ]
    result_df = scan_secrets(table(spark, assignment_rows + edge_case_rows)).select(
        "doc_id", format_spans(col("spans")), "formats"
    )
    learned_match = (1, "learned:2:36", ["assign"])
    assignment_matches = [(100 + n, "assign:0:43", ["assign"]) for n in range(60)]
    assert_same_rows(
        result_df,
        [
            learned_match,
            learned_match,
            (None, "", []),
            (2, "", []),
            (3, "", []),
            *assignment_matches,
        ],
    )


@pytest.mark.parametrize(("length", "padding"), [(12, ""), (15, ""), (12, "=")])
def test_shortest_learned_format_detects_standalone_secret_but_not_words(
    spark, length, padding
):
    rng = random.Random(0)
    alphabet = string.ascii_uppercase + string.digits
    secret, *values = [
        "pk_" + "".join(rng.choices(alphabet, k=length - 3 - len(padding))) + padding
        for _ in range(201)
    ]
    assignments = [
        f"token={value} {random_text(n, 3).replace(' ', '')}"
        for n, value in enumerate(values)
    ]
    result_df = scan_secrets(
        documents(
            spark,
            [f"{secret}. Nevertheless, well-meaning administrators", *assignments],
        )
    )
    assert_same_rows(
        result_df.filter("doc_id = 0").select(format_spans(col("spans"))),
        [(f"learned:0:{length}",)],
    )


def test_secret_spans_report_matches_brute_force_on_full_table(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_reports_spans(
        secret_spans(spark, str(data_dir)), data_dir, REFERENCE_RULES, brute_force
    )
