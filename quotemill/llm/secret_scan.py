"""Secret scanning: regex rules detect credentials in known contexts, and learned formats detect them anywhere.

Rule matches serve as labelled training examples. One automaton is inferred per label, plus a background automaton
from ordinary long tokens. Every candidate token in the corpus is then scored by its likelihood under each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    arrow_udf,
    col,
    explode,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    row_number,
    rtrim,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.automata import Automaton, infer_automaton
from quotemill.llm.frames import named, materialize
from quotemill.llm.spans import Rule, add_spans, find_spans
from quotemill.workspace import collect_at_most

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEARNED_KIND = "learned"

_SAMPLE_HASH_RANGE = 1 << 52


def _assigned_value(match: Column) -> Column:
    return regexp_extract(match, ASSIGNMENT_PATTERN, 2)


SECRET_RULES = (
    Rule(
        "assign", ASSIGNMENT_PATTERN, lambda match: length(_assigned_value(match)) >= 12
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", needs="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Candidates need at least 12 characters including padding, the same minimum as assigned credentials.
_EDGE, _INNER = "[A-Za-z0-9]", "[A-Za-z0-9+/_.-]"
CANDIDATE_RULE = Rule(
    LEARNED_KIND,
    f"{_EDGE}{_INNER}{{8}}(?:{_INNER}{{2,}}{_EDGE}|{_INNER}{_EDGE}=|{_EDGE}==)=*",
)


@dataclass(frozen=True)
class Training:
    """Parameters for learning credential formats.

    For each of up to ``max_labels`` labels, at most ``max_examples`` values of up to ``max_example_chars`` are sampled.
    Labels with fewer than ``min_examples`` are skipped. ``significance`` is the level of the state-merging test.
    A candidate needs a log-likelihood ratio of at least ``min_bits`` against the background automaton, and may cost
    at most ``slack_bits`` more per character than the format's worst example.
    """

    max_examples: int = 1_000
    max_example_chars: int = 256
    max_labels: int = 100
    min_examples: int = 5
    significance: float = 0.05
    min_bits: float = 20.0
    slack_bits: float = 0.5


@dataclass(frozen=True)
class FormatModel:
    """Credential format classifier. ``formats`` maps each label to its automaton and maximum bits per character."""

    formats: dict[str, tuple[Automaton, float]]
    ordinary: Automaton
    min_bits: float

    @classmethod
    def fit(cls, examples: DataFrame, config: Training = Training()) -> FormatModel:
        """Fit on the ``label`` and ``value`` columns. A null label marks a token not known to be a credential."""
        values_by_label = defaultdict(list)
        for row in _sample_examples(examples, config).collect():
            values_by_label[row.label].append(row.value)
        return cls.from_examples(values_by_label, values_by_label.pop(None, []), config)

    @classmethod
    def from_examples(
        cls,
        credentials: Mapping[str, Sequence[str]],
        unlabelled: Sequence[str],
        config: Training = Training(),
    ) -> FormatModel:
        formats = {}
        for label, values in sorted(credentials.items()):
            if len(values) >= config.min_examples:
                automaton = infer_automaton(values, config.significance)
                formats[label] = (
                    automaton,
                    max(automaton.bits(v) / len(v) for v in values) + config.slack_bits,
                )
        # Filter out unlabelled credentials with an initial model so the background automaton doesn't learn them.
        initial_model = cls(
            formats,
            infer_automaton(unlabelled, config.significance).without_order(),
            config.min_bits,
        )
        background_tokens = [
            value for value in unlabelled if initial_model.recognise(value) is None
        ]
        return replace(
            initial_model,
            ordinary=infer_automaton(background_tokens, config.significance),
        )

    def recognise(self, token: str) -> str | None:
        """Return the most likely matching format's label if it beats the background by ``min_bits``, else None."""
        costs = (
            (automaton.bits(token), label, limit)
            for label, (automaton, limit) in self.formats.items()
        )
        matches = [
            (bits, label) for bits, label, limit in costs if bits <= limit * len(token)
        ]
        if matches and self.ordinary.bits(token) - min(matches)[0] >= self.min_bits:
            return min(matches)[1]
        return None

    def recognise_all(self, tokens: Column) -> Column:
        """Apply ``recognise`` to each element of an array column."""

        @arrow_udf("ARRAY<STRING>")
        def predict_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            recognise = lru_cache(maxsize=1 << 14)(self.recognise)
            for batch in batches:
                yield pa.array(
                    [list(map(recognise, row)) for row in batch.to_pylist()],
                    pa.list_(pa.string()),
                )

        return predict_labels(tokens)


def scan_secrets(
    docs: DataFrame,
    known_secrets: DataFrame | None = None,
    config: Training = Training(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, secret ``spans`` and ``formats`` (the matching label per span, or null).

    All rule matches are kept. A candidate that matches a format and is not contained in a rule match becomes a span
    of kind ``learned``. ``known_secrets`` supplies additional training examples (``label``, ``value``).

    Null and empty texts have no spans. With too few labelled credentials, only rule matches are reported. Rows with
    null or duplicate ids are scanned like any other, and duplicate credentials count as one example.
    """
    text, n_rules = col("text"), len(SECRET_RULES)
    spans = add_spans(
        find_spans(text, SECRET_RULES),
        find_spans(text, [CANDIDATE_RULE], n_rules),
        n_rules,
    )
    texts = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    candidates = materialize(
        texts.select("doc_id", spans.alias("spans")), "secret-candidates"
    )

    span = col("span")
    examples = candidates.select(explode("spans").alias("span"))
    examples = examples.select(
        nullif(span["kind"], lit(LEARNED_KIND)).alias("label"),
        _extract_credential(span).alias("value"),
    )
    model = FormatModel.fit(
        (
            examples
            if known_secrets is None
            else examples.union(known_secrets.select("label", "value"))
        ),
        config,
    )

    scored = candidates.withColumn(
        "format", model.recognise_all(transform("spans", _extract_credential))
    )
    pairs = arrays_zip("spans", "format")
    findings = F.filter(
        pairs,
        lambda pair: (pair["spans"]["kind"] != LEARNED_KIND)
        | pair["format"].isNotNull(),
    )
    return scored.select(
        "doc_id", findings["spans"].alias("spans"), findings["format"].alias("formats")
    )


def _sample_examples(examples: DataFrame, config: Training) -> DataFrame:
    """Sample the distinct values with the lowest hashes per label. Only about twice the sample size is shuffled."""
    eligible = examples.filter(
        length("value").between(1, config.max_example_chars)
    ).select("label", "value")
    label_counts = eligible.groupBy("label").agg(approx_count_distinct("value"))
    hash_fraction = (
        pmod(xxhash64("value"), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    prefilter = lit(False)
    for label, n_values in collect_at_most(
        label_counts, config.max_labels + 1, "labels"
    ):
        prefilter |= col("label").eqNullSafe(label) & (
            hash_fraction * n_values < 2 * config.max_examples
        )
    rank = row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, "value")
    )
    return (
        eligible.filter(prefilter)
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= config.max_examples)
    )


def _extract_credential(span: Column) -> Column:
    """Return a span's secret value, stripping the key name and trailing full stops from assignments."""
    assigned = rtrim(_assigned_value(span["value"]), lit("."))
    return when(span["kind"] == "assign", assigned).otherwise(span["value"])
