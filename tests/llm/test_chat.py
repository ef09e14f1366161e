"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.chat import (
    Message,
    audit_tagged,
    format_conversations,
    parse_tagged,
    render,
    tagged_template,
    unescape,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import table

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(["<turn>", "</turn>", "<text>", "turn>", *"\\<\n01é\U0001f600"])
).map("".join)
CHAT = [
    Message("user", "Hi"),
    Message("assistant", "(Greet.) Hello"),
    Message("user", "1+1?"),
    Message("assistant", "(Add.) 2"),
]


def extract_message_texts(rendering):
    return [
        rendering.text[span.text_start : span.text_end] for span in rendering.places
    ]


def with_opening(messages):
    return "<s>" + " | ".join(f"{role}: {text.upper()}" for role, text in messages)


@given(st.lists(st.builds(Message, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=5))
def test_conversation_round_trips_through_text_and_spans(messages):
    rendering = render(tagged_template, messages)
    assert parse_tagged(rendering.text) == messages and not rendering.rewrites_history
    assert list(map(unescape, extract_message_texts(rendering))) == [
        message.text for message in messages
    ]
    assert [rendering.text[span.start : span.end] for span in rendering.places] == [
        tagged_template([message]) for message in messages
    ]


def test_finds_spans_when_template_transforms_text():
    rendering = render(with_opening, CHAT)
    assert (
        extract_message_texts(rendering) == [message.text.upper() for message in CHAT]
        and not rendering.rewrites_history
    )


def test_detects_history_rewrite_and_still_finds_spans():
    def strip_reasoning_template(messages):
        visible_texts = [text.rpartition(") ")[2] for _, text in messages[:-1]] + [
            messages[-1].text
        ]
        return "".join(f"[{text}]" for text in visible_texts)

    rendering = render(strip_reasoning_template, CHAT)
    assert rendering.rewrites_history and extract_message_texts(rendering) == [
        "Hi",
        "Hello",
        "1+1?",
        "(Add.) 2",
    ]


def test_long_conversation_segments_concatenate_to_full_output(spark):
    messages = [Message(("user", "assistant")[i % 2], f"text {i}") for i in range(96)]
    rows = [(1, 500 * i - 9_000, *message) for i, message in enumerate(messages)]
    segments = (
        format_conversations(table(spark, rows[::-1], TURN_SCHEMA), with_opening)
        .orderBy("segment")
        .collect()
    )
    assert len(segments) == 3 and "".join(row.text for row in segments) == with_opening(
        messages
    )
    loss_texts = [
        row.text[turn.text_start : turn.text_end]
        for row in segments
        for turn in row.turns
        if turn.in_loss
    ]
    assert loss_texts == [text.upper() for _, text in messages[1::2]]


def test_history_dependent_template_receives_full_prefixes(spark):
    def numbered_template(messages):
        return "".join(
            f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(messages)
        )

    def truncating_template(messages):
        return tagged_template(messages[-50:])

    messages = [Message(("user", "assistant")[i % 2], f"text {i}") for i in range(70)]
    turns_df = table(
        spark, [(1, i, *message) for i, message in enumerate(messages)], TURN_SCHEMA
    )
    segments = (
        format_conversations(turns_df, numbered_template).orderBy("segment").collect()
    )
    assert len(segments) == 3 and "".join(
        row.text for row in segments
    ) == numbered_template(messages)
    loss_texts = [
        row.text[turn.text_start : turn.text_end]
        for row in segments
        for turn in row.turns
        if turn.in_loss
    ]
    assert loss_texts == [text for _, text in messages[1::2]] and not any(
        row.rewrites_history for row in segments
    )

    [conversation] = format_conversations(turns_df, truncating_template).collect()
    assert conversation.rewrites_history and conversation.text == truncating_template(
        messages
    )
    explicit_context_df = format_conversations(turns_df, with_opening, context_turns=2)
    assert sorted(explicit_context_df.collect()) == sorted(
        format_conversations(turns_df, with_opening).collect()
    )


def test_edge_case_rows_round_trip(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    long_text = "\\</turn>" * 100_000
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    audit_df = audit_tagged(
        format_conversations(
            table(spark, [*rows, (None, 0, "assistant", long_text)], TURN_SCHEMA),
            segment_turns=2,
        )
    )
    expected = [
        (
            1,
            5,
            sha256_hex("user\na\nuser\na\nuser\nb\n\n\nassistant\nz\n"),
            1,
            sha256_hex("z"),
        ),
        (
            None,
            1,
            sha256_hex(f"assistant\n{long_text}\n"),
            len(long_text),
            sha256_hex(long_text),
        ),
    ]
    assert_same_rows(audit_df.drop("formatted_chars", "rewrites_history"), expected)
