"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated within a host.

Lines are normalised and hashed, and distinct documents are counted per host and hash. A line whose document
frequency exceeds the host's threshold is boilerplate, and a document with too little text left after boilerplate
removal is rejected. Only hashes and counts are shuffled to decide this.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.frames import (
    Materializer,
    field,
    named,
    pack_rows,
    row_key,
    scratch_tables,
    materialize,
    unpack_rows,
    left_join_sparse,
)
from quotemill.llm.text import (
    WORD_PATTERN,
    covered_length,
    let,
    null_to_empty,
    sliding_windows,
    extract_words,
)
from quotemill.operators.joins import balanced_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``line_share`` of its host's documents, with that document count
    clamped between ``line_floor`` and ``line_ceiling``.

    A document needs at least ``min_words`` both before and after boilerplate removal. At most ``max_repeat_percent``
    of its words may be in repeated n-grams, and at most ``max_removed_percent`` in boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 50
    line_share: float = 0.005
    line_floor: int = 5
    line_ceiling: int = 1_000


def assess_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, quality metrics and filter results for each row.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram. ``base_failed`` flags texts that
    are too short or too repetitive. ``removed_lines`` holds the 0-based indices of boilerplate lines, and
    ``n_removed_words`` counts their words. ``kept`` is true if the row is neither ``base_failed`` nor ``depleted``
    (too little text left after boilerplate removal).

    Null texts are treated as empty and fail. Rows with a null host are grouped as one host. Identical texts count once
    towards a line's frequency, so duplicate documents never turn each other's lines into boilerplate. Rows with null
    or duplicate ids are processed normally.
    """
    return _evaluate_quality_rules(docs, thresholds, id_col, text_col, host_col).drop(
        "key"
    )


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns preserved and boilerplate lines removed."""
    results = _evaluate_quality_rules(docs, thresholds, id_col, text_col, host_col)
    changes = results.filter(~col("kept") | (size("removed_lines") > 0)).select(
        "key", "kept", "removed_lines"
    )
    rows = left_join_sparse(
        pack_rows(docs, row_key(id_col, text_col, host_col)), changes.distinct()
    )
    cleaned_text = when(
        col("kept"), _remove_lines(field(text_col), col("removed_lines"))
    ).otherwise(field(text_col))
    return unpack_rows(
        rows.filter(coalesce("kept", lit(True))), {text_col: cleaned_text}
    )


def _evaluate_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds,
    id_col: str,
    text_col: str,
    host_col: str,
) -> DataFrame:
    texts = docs.select(
        row_key(id_col, text_col, host_col).alias("key"),
        xxhash64(named(host_col)).alias("host"),
        null_to_empty(named(text_col)).alias("text"),
    )
    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words - n_removed < thresholds.min_words) | (
        100 * n_removed > thresholds.max_removed_percent * n_words
    )
    boilerplate_failed = (n_removed > 0) & too_few_words_left

    with scratch_tables(docs.sparkSession, "line-counts") as store:
        profiles = store(_profile_texts(texts))
        results = profiles.join(
            _find_boilerplate_lines(profiles, thresholds, store), "key", "left"
        ).select(
            "key",
            col("key.id").alias("doc_id"),
            *METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & ~boilerplate_failed).alias("kept"),
            boilerplate_failed.alias("depleted"),
            coalesce("removed_lines", array()).alias("removed_lines"),
            n_removed.alias("n_removed_words"),
        )
        return materialize(results, "quality")


def _profile_texts(texts: DataFrame) -> DataFrame:
    """Compute each text's quality metrics and line hashes in a single pass."""

    def profile_line(line_words: Column, line_no: Column) -> Column:
        normalised = regexp_replace(lower(concat_ws(" ", line_words)), "[0-9]+", "0")
        return struct(
            line_no.alias("line_no"),
            xxhash64(normalised).alias("line"),
            size(line_words).alias("line_words"),
        )

    tokenised = texts.withColumn("lines", split("text", "\n"))
    tokenised = tokenised.withColumn(
        "by_line", transform("lines", lambda line: extract_words(line))
    )
    tokenised = tokenised.withColumn("words", flatten("by_line"))
    lines_with_words = F.filter("lines", lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenised.select(
        "key",
        "host",
        xxhash64("text").alias("text_hash"),
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        F.filter(
            transform("by_line", profile_line), lambda line: line["line_words"] > 0
        ).alias("lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting n-grams by their 64-bit hash makes duplicates adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return covered_length(
            transform(
                starts,
                lambda start: struct(
                    start.alias("start"), (start + REPEAT_NGRAM_SIZE).alias("end")
                ),
            )
        )

    def count_if_has_duplicates(hashes: Column) -> Column:
        indexed_hashes = transform(
            hashes,
            lambda value, index: struct(value.alias("hash"), index.alias("start")),
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(sort_array(indexed_hashes), count_covered_words),
        ).otherwise(0)

    return let(
        sliding_windows(words, REPEAT_NGRAM_SIZE, xxhash64), count_if_has_duplicates
    )


def _find_boilerplate_lines(
    profiles: DataFrame, thresholds: QualityThresholds, store: Materializer
) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each ``key`` with lines above its host's threshold."""
    lines = profiles.select("key", "host", "text_hash", inline("lines"))
    n_texts = count_distinct("text_hash")
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(n_texts.alias("n_texts"))
        .filter(col("n_texts") > thresholds.line_floor)
    )
    limit = least(n_texts * thresholds.line_share, lit(thresholds.line_ceiling))
    host_limits = profiles.groupBy("host").agg(limit.alias("limit"))
    boilerplate = balanced_join(
        store(repeated_lines), store(host_limits), "host"
    ).filter(col("n_texts") > col("limit"))

    removed_lines = balanced_join(
        lines, store(boilerplate.select("host", "line")), "host", "line"
    )
    sorted_lines = sort_array(collect_set(struct("line_no", "line_words")))
    return removed_lines.groupBy("key").agg(
        sorted_lines["line_no"].alias("removed_lines"),
        aggregate(
            sorted_lines["line_words"], lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_removed_words"),
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
