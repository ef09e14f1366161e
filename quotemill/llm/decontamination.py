"""Benchmark decontamination: use a positional index to find training documents that overlap with test items."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.frames import (
    named,
    pack_rows,
    row_key,
    scratch_folder,
    materialize,
    unpack_rows,
    left_join_sparse,
)
from quotemill.llm.postings import PositionalIndex
from quotemill.llm.text import (
    ascii_lower,
    covered_length,
    sliding_windows,
    extract_words,
)

# Excludes ASCII punctuation, controls, whitespace and uppercase. Ranges are tested in order, so letters come first.
TOKEN_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """A document is contaminated if exact test n-gram matches cover at least ``min_percent`` of its words.

    An n-gram is ``width`` consecutive words of an item, or the entire item if it is shorter. Proximity matches, with
    words up to ``slop`` positions off, are reported but do not count towards the threshold.
    """

    width: int = 13
    min_percent: int = 5
    slop: int = 2


def index_documents(
    docs_df: DataFrame, index_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> PositionalIndex:
    """Build a positional index of all words in a new directory. The index can be reused across benchmarks."""
    return PositionalIndex.build(
        docs_df, row_key(id_col, text_col), _tokenize(named(text_col)), index_dir
    )


def find_passages(
    index: PositionalIndex, items_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Search the index for every occurrence of the n-grams in ``items_df`` (``item_id``, ``text``).

    Each result row has the document ``key``, the ``item_id``, word positions ``start`` and ``end``, and ``exact``.
    """
    tokens = col("tokens")
    ngrams = when(size(tokens) < config.width, array(tokens)).otherwise(
        sliding_windows(tokens, config.width, array)
    )
    tokenized_df = items_df.select(
        "item_id", _tokenize(col("text")).alias("tokens")
    ).filter(size(tokens) > 0)
    ngrams_df = tokenized_df.select(
        "item_id", explode(ngrams).alias("terms")
    ).distinct()
    ngrams_df = materialize(
        ngrams_df.withColumn("phrase", xxhash64("terms")), "test-windows"
    )
    matches_df = index.search(
        ngrams_df.select("phrase", "terms").distinct(), config.slop
    )
    return matches_df.join(ngrams_df, "phrase").select(
        "key", "item_id", "start", "end", "exact"
    )


def measure_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``near_item_ids`` and ``contaminated`` for each row.

    ``n_hit`` counts the words covered by exact matches, and ``item_ids`` lists the matched items as sorted strings.
    ``near_item_ids`` lists items with only proximity matches. Null text has no words, and an item without words
    matches nothing. Items with a null ID count towards ``n_hit`` but are not listed; duplicate items count once.
    Documents with null or duplicate IDs are measured like any other.
    """
    with scratch_folder(docs_df.sparkSession, "postings") as temp_dir:
        index = index_documents(docs_df, f"{temp_dir}/index", id_col, text_col)
        metrics_df = _compute_overlap_metrics(index, items_df, config)
    joined_df = docs_df.select(row_key(id_col, text_col).alias("key")).join(
        metrics_df, "key", "left"
    )
    return joined_df.select(
        col("key.id").alias("doc_id"),
        *(coalesce(name, lit(0)).alias(name) for name in ("n_words", "n_hit")),
        *(
            coalesce(name, array()).alias(name)
            for name in ("item_ids", "near_item_ids")
        ),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated and return the rest unchanged."""
    with scratch_folder(docs_df.sparkSession, "postings") as temp_dir:
        metrics_df = _compute_overlap_metrics(
            index_documents(docs_df, f"{temp_dir}/index", id_col, text_col),
            items_df,
            config,
        )
    contaminated_df = metrics_df.filter("contaminated").select("key", "contaminated")
    joined_df = left_join_sparse(
        pack_rows(docs_df, row_key(id_col, text_col)), contaminated_df
    )
    return unpack_rows(joined_df.filter(col("contaminated").isNull()))


def _tokenize(text: Column) -> Column:
    return extract_words(ascii_lower(text), TOKEN_PATTERN)


def _compute_overlap_metrics(
    index: PositionalIndex, items_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Materialize overlap metrics per indexed ``key``, separately from the index. They are null for unmatched keys."""

    def collect_item_ids(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("item_id").cast("string"))))

    is_exact, n_hit = col("exact"), col("n_hit")
    hits_df = (
        find_passages(index, items_df, config)
        .groupBy("key")
        .agg(
            covered_length(collect_set(when(is_exact, struct("start", "end")))).alias(
                "n_hit"
            ),
            collect_item_ids(is_exact).alias("item_ids"),
            array_except(collect_item_ids(~is_exact), collect_item_ids(is_exact)).alias(
                "near_item_ids"
            ),
        )
    )
    metrics_df = (
        index.lengths()
        .withColumnRenamed("n_terms", "n_words")
        .join(hits_df, "key", "left")
    )
    is_contaminated = (n_hit > 0) & (100 * n_hit >= config.min_percent * col("n_words"))
    return materialize(
        metrics_df.withColumn("contaminated", is_contaminated), "contamination"
    )
