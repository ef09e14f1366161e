"""Chat formatting with loss masks, treating the chat template as a black box.

Conversation prefixes are rendered incrementally. The text appended to the previous output is the new turn's span; if
the previous output is not a prefix of the new one, the template rewrites history. A turn's text is located within its
span by re-rendering with two different placeholders: the common prefix and suffix belong to the template.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from quotemill.llm.frames import named
from quotemill.llm.rowwise import map_rows
from quotemill.llm.text import null_to_empty

TURNS_PER_RANGE = 4_096
TAGGED_CONTEXT_TURNS = 2

_SEGMENT_SCHEMA = """segment BIGINT, text STRING, rewrites_history BOOLEAN,
    turns ARRAY<STRUCT<role STRING, start INT, end INT, text_start INT, text_end INT, in_loss BOOLEAN>>"""
_SUMMARY_SCHEMA = """n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT,
    rewrites_history BOOLEAN"""
_NEEDS_ESCAPE_PATTERN = re.compile(r"(\\|<(?=/?turn>|text>))")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)")
_TAGGED_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


class Message(NamedTuple):
    role: str
    text: str


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and its text in the rendered output. End offsets are exclusive."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    text: str
    places: list[TurnSpan]
    rewrites_history: bool


Template = Callable[[Sequence[Message]], str]


def escape(text: str) -> str:
    """Double each backslash and insert one after the ``<`` of each control tag."""
    return _NEEDS_ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)


def tagged_template(messages: Sequence[Message]) -> str:
    return "".join(
        f"<turn>{escape(role)}<text>{escape(text)}</turn>\n" for role, text in messages
    )


def parse_tagged(output: str) -> list[Message]:
    """Parse the output of ``tagged_template`` back into messages."""
    return [
        Message(*map(unescape, turn)) for turn in _TAGGED_TURN_PATTERN.findall(output)
    ]


def render(
    template: Template, messages: Sequence[Message], n_context: int = 0
) -> Rendering:
    """Render the messages after the first ``n_context`` and return the text with each turn's span.

    If the template rewrites history, incremental rendering is not possible. The full final output is returned instead,
    with each turn's text located in it. A turn then spans from the end of the previous text to the end of its own.
    """
    output = template(messages[:n_context]) if n_context else ""
    context_length, spans = len(output), []
    for index in range(n_context, len(messages)):
        previous, output = output, template(messages[: index + 1])
        if not output.startswith(previous):
            return _render_rewritten(template, messages, n_context)
        offsets = (
            len(previous),
            len(output),
            *_locate_text(template, messages[: index + 1], index, output),
        )
        spans.append(
            TurnSpan(
                *(max(offset, len(previous)) - context_length for offset in offsets)
            )
        )
    return Rendering(output[context_length:], spans, False)


def format_conversations(
    turns_df: DataFrame,
    template: Template = tagged_template,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 32,
    context_turns: int | None = None,
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Render one row per ``conv_id`` and ``segment``, with ``text``, spans in ``turns`` and ``rewrites_history``.

    Each segment has up to ``segment_turns`` turns, and concatenating the segments in order gives the full rendered
    conversation. The loss mask covers the text of turns flagged ``in_loss``.

    By default every prefix is rendered, which takes one task per conversation and quadratic time. Output with
    rewritten history cannot be split and forms a single segment. Setting ``context_turns`` declares that the template
    looks back at most that many turns and never rewrites history, as is true of ``tagged_template``. Each segment is
    then rendered independently with that much context, so no conversation is too long for a task.

    Turns are ordered by turn number (nulls last), then role and text; duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null ID form one conversation.
    """
    if segment_turns < 1:
        raise ValueError("A segment must have at least one turn")
    if context_turns is None and template is tagged_template:
        context_turns = min(TAGGED_CONTEXT_TURNS, segment_turns)
    indexed_df = _index_turns(turns_df, *columns)
    if context_turns is None:
        assigned_df = indexed_df.withColumn("segment", lit(0))
    else:
        assigned_df = _assign_segments(indexed_df, segment_turns, context_turns)
    messages = sort_array(collect_list(struct("place", "role", "text")))
    segments_df = assigned_df.groupBy("conversation", "segment").agg(
        messages.alias("messages")
    )

    def format_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            row_messages = [
                Message(message["role"], message["text"]) for message in row["messages"]
            ]
            n_context = context_turns if row["segment"] else 0
            roles = (role for role, _ in row_messages[n_context:])
            renderings = _split_rendering(
                render(template, row_messages, n_context), segment_turns
            )
            for segment, (text, spans, rewrites_history) in enumerate(
                renderings, row["segment"]
            ):
                turns = [
                    {"role": role, "in_loss": role in loss_roles, **span._asdict()}
                    for role, span in zip(islice(roles, len(spans)), spans, strict=True)
                ]
                yield row | {
                    "segment": segment,
                    "text": text,
                    "turns": turns,
                    "rewrites_history": rewrites_history,
                }

    return map_rows(
        segments_df.withColumn("conv_id", col("conversation.id")),
        format_segments,
        _SEGMENT_SCHEMA,
        ["conv_id"],
    )


def audit_tagged(segments_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests by parsing segments rendered with ``tagged_template``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. Digests must be computed sequentially, so a conversation's segments
    are streamed through a single task.
    """

    def summarize_conversations(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, segments in groupby(rows, lambda row: row["conv_id"]):
            totals = {
                "n_turns": 0,
                "loss_chars": 0,
                "formatted_chars": 0,
                "rewrites_history": False,
            }
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for segment in segments:
                output, messages = segment["text"], parse_tagged(segment["text"])
                escaped_texts = [
                    output[turn["text_start"] : turn["text_end"]]
                    for turn in segment["turns"]
                    if turn["in_loss"]
                ]
                loss_text = "".join(map(unescape, escaped_texts))
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in messages).encode()
                )
                loss_hash.update(loss_text.encode())
                totals["n_turns"] += len(messages)
                totals["loss_chars"] += len(loss_text)
                totals["formatted_chars"] += len(output)
                totals["rewrites_history"] |= segment["rewrites_history"]
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **digests, **totals}

    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_rows(sorted_df, summarize_conversations, _SUMMARY_SCHEMA, ["conv_id"])


def _index_turns(
    turns_df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str
) -> DataFrame:
    """Add a zero-based turn index (``place``) and ``n_turns``. Texts are sorted only within turn number buckets."""
    bucketed_df = turns_df.select(
        struct(named(id_col).alias("id")).alias("conversation"),
        struct(
            named(turn_col).isNull().alias("last"),
            floor(named(turn_col) / TURNS_PER_RANGE),
        ).alias("range"),
        named(turn_col).alias("turn"),
        null_to_empty(named(role_col)).alias("role"),
        null_to_empty(named(text_col)).alias("text"),
    )
    conversation_window = Window.partitionBy("conversation")
    ranges_df = bucketed_df.groupBy("conversation", "range").count()
    ranges_df = ranges_df.withColumns(
        {
            "first": F.sum("count").over(conversation_window.orderBy("range"))
            - col("count"),
            "n_turns": F.sum("count").over(conversation_window),
        }
    )
    row_number = F.row_number().over(
        Window.partitionBy("conversation", "range").orderBy("turn", "role", "text")
    )
    return bucketed_df.join(ranges_df, ["conversation", "range"]).withColumn(
        "place", col("first") + row_number - 1
    )


def _assign_segments(
    indexed_df: DataFrame, segment_turns: int, context_turns: int
) -> DataFrame:
    """Assign each turn to a ``segment``, duplicating it into the next segment if it is needed there as context."""
    if not 0 < context_turns <= segment_turns:
        raise ValueError(
            "The context must have at least one turn, and no more than a segment"
        )
    index = col("place")
    segment = floor(col("place") / segment_turns)
    is_context = (index % segment_turns >= segment_turns - context_turns) & (
        (segment + 1) * segment_turns < col("n_turns")
    )
    return indexed_df.withColumn(
        "segment",
        explode(
            when(is_context, array(segment, segment + 1)).otherwise(array(segment))
        ),
    )


def _split_rendering(rendering: Rendering, n_turns: int) -> Iterator[Rendering]:
    """Yield segments of up to ``n_turns`` turns with segment-relative spans. Rewritten output is not split."""
    if rendering.rewrites_history:
        yield rendering
        return
    for first_turn in range(0, len(rendering.places), n_turns):
        spans = rendering.places[first_turn : first_turn + n_turns]
        start, end = spans[0].start, spans[-1].end
        yield Rendering(
            rendering.text[start:end],
            [TurnSpan(*(offset - start for offset in span)) for span in spans],
            False,
        )


def _render_rewritten(
    template: Template, messages: Sequence[Message], n_context: int
) -> Rendering:
    output = template(messages)
    spans = []
    previous_end = 0
    for index in range(len(messages)):
        start, end = _locate_text(template, messages, index, output)
        start, end = (start, end) if start < end else (previous_end, previous_end)
        spans.append(TurnSpan(min(previous_end, start), end, start, end))
        previous_end = end
    return Rendering(output, spans[n_context:], True)


def _locate_text(
    template: Template, messages: Sequence[Message], index: int, output: str
) -> tuple[int, int]:
    """Return the span of ``output`` that depends on the text of ``messages[index]``."""
    before, (role, _), after = messages[:index], messages[index], messages[index + 1 :]
    probes = [
        template([*before, Message(role, placeholder), *after]) for placeholder in "01"
    ]
    min_length = min(map(len, [output, *probes]))
    start = _longest_match_length(
        min_length, lambda n: all(probe.startswith(output[:n]) for probe in probes)
    )
    suffix_length = _longest_match_length(
        min_length - start,
        lambda n: all(probe.endswith(output[-n:]) for probe in probes),
    )
    return start, len(output) - suffix_length


def _longest_match_length(max_length: int, is_match: Callable[[int], bool]) -> int:
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )
