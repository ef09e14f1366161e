"""Column expressions for finding, formatting and replacing text spans.

A span is a struct of ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``value`` (the matched text)
and ``rank``, which breaks ties between spans with the same start.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from quotemill.llm.text import let, null_to_empty, prefix_scan, extract_words


@dataclass(frozen=True)
class Rule:
    """Selects the leftmost, non-overlapping matches of the Java regex ``pattern`` that satisfy ``accepts``.

    ``needs`` is a substring that every match contains. Texts without it are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)
    needs: str = ""


def find_spans(text: Column, rules: Sequence[Rule], first_rank: int = 0) -> Column:
    """Return the spans of all rules, sorted by start and then by rule order. Null text gives an empty array."""
    spans_per_rule = [
        _find_rule_spans(text, rule, rank)
        for rank, rule in enumerate(rules, first_rank)
    ]
    return sort_array(concat(*spans_per_rule))


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
    )


def add_spans(base: Column, extra: Column, n_rules: int) -> Column:
    """Merge and sort ``base`` (the spans of ``n_rules`` rules) and the ``extra`` spans not contained in any of them."""

    def drop_contained(spans: Column) -> Column:
        return let(
            _prefix_max_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["rank"] < n_rules) | (span["end"] > max_ends[i]),
            ),
        )

    return let(sort_array(concat(base, extra)), drop_contained)


def with_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a function that returns ``text[start:end]``.

    ``substring`` scans a string from its beginning, so slices are taken from a fixed-width UTF-32 copy.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        return decode(
            concat(
                lit(BOM_UTF32_BE), substring(encoded, 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    return let(
        encode(text, "UTF-32"),
        lambda encoded: func(lambda start, end: slice_utf32(encoded, start, end)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted ``spans`` in ``text``. Overlapping spans are merged and use the first one's replacement."""

    def rebuild_text(
        slicer: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(slicer(max_ends[i], span["start"]), replacement(span)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slicer(element_at(max_ends, -1), F.length(text)),
        )

    replaced = with_slicer(
        text,
        lambda slicer: let(
            _prefix_max_ends(spans), lambda max_ends: rebuild_text(slicer, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def make_span(
    start: Column, end: Column, kind: Column, value: Column, rank: Column
) -> Column:
    return struct(
        start.alias("start"),
        rank.alias("rank"),
        end.alias("end"),
        kind.alias("kind"),
        value.alias("value"),
    )


def _prefix_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _find_rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Find one rule's spans. Spark doesn't return match offsets, so they are running sums of gap and match lengths."""

    def to_span(value: Column, end: Column) -> Column:
        return make_span(end - F.length(value), end, lit(rule.kind), value, lit(rank))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(null_to_empty(text), rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(
            matches, prefix_scan(lengths, lambda acc, length: acc + length), to_span
        )
        accepted = F.filter(spans, lambda span: rule.accepts(span["value"]))
        return when(exists(matches, rule.accepts), accepted).otherwise(array())

    return let(
        extract_words(when(text.contains(rule.needs), text), rule.pattern),
        locate_matches,
    )
