"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

1. ``rarity`` filters out documents with too many singleton shingles, deduplicates the remaining sets, and orders
   each set's shingles by ascending frequency.
2. ``families`` delta-encodes each set against a highly similar pivot.
3. ``skipping`` probes an inverted index of set prefixes, using a positional filter to skip posting list blocks.
4. ``families`` intersects only pivots, and derives each member's overlaps from its pivot's.

A group of near-duplicates therefore costs one comparison per member. See Wang, Qin, Lin, Zhang and Chang, "Leveraging
set relations in exact set similarity join", 2017. Shingles and sets are identified by 64-bit hashes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from quotemill.llm.frames import (
    BitmapFilter,
    named,
    pack_rows,
    row_key,
    scratch_tables,
    materialize,
    unpack_rows,
    left_join_sparse,
)
from quotemill.llm.jaccard.families import Families
from quotemill.llm.jaccard.rarity import find_isolated_texts, order_by_rarity
from quotemill.llm.jaccard.shingles import SimilarityConfig, build_shingle_sets
from quotemill.llm.jaccard.skipping import candidate_families
from quotemill.llm.text import WORD_PATTERN, null_to_empty
from quotemill.operators.components import connected_components
from quotemill.operators.joins import balanced_join


def group_similar(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Rows are linked if they meet the similarity threshold. Each connected component is identified by its smallest id.
    Null texts and texts without words have no shingles and no links. Rows with null or duplicate ids are matched on
    their text as usual; ``component_id`` is null only if every id in the component is null.

    ``count_links`` adds ``n_links``, the number of other rows each row links to. This does not shuffle row pairs, but
    the computation is quadratic in the number of distinct texts in a group.
    """
    components = _assign_components(docs, similarity, id_col, text_col, count_links)
    columns = [
        "key.id AS doc_id",
        "n_shingles",
        "leader.id AS component_id",
        "component_size",
    ]
    return components.selectExpr(*columns, *(["n_links"] if count_links else []))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each ``group_similar`` component."""
    duplicates = _assign_components(docs, similarity, id_col, text_col).filter(
        col("component_size") > 1
    )
    leader_flags = duplicates.select(
        "key", (col("key") == col("leader")).alias("leads")
    ).distinct()
    rows = left_join_sparse(pack_rows(docs, row_key(id_col, text_col)), leader_flags)
    leaders = rows.filter("leads").dropDuplicates(["key"])
    return unpack_rows(rows.filter(col("leads").isNull()).unionByName(leaders))


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_col: str,
    text_col: str,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``leader`` (its component's first key) and ``component_size``."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        null_to_empty(named(text_col)).alias("text"),
    )
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        screened = texts.select(
            "key", col("text").rlike(WORD_PATTERN).alias("has_words")
        )
        screened = screened.join(find_isolated_texts(texts, similarity), "key", "left")
        screened = store(
            screened.selectExpr("key", "if(has_words, n_shingles, 0) AS n_shingles")
        )
        candidate_keys = screened.filter(col("n_shingles").isNull()).select("key")
        candidate_texts = (
            BitmapFilter(candidate_keys)
            .possible(texts, "key")
            .join(candidate_keys, "key", "semi")
        )
        shingled = store(build_shingle_sets(candidate_texts, similarity))
        sets = store(
            order_by_rarity(shingled.filter(col("shingles").isNotNull()), similarity)
        )

        families = Families.gather(sets, similarity, store)
        candidates = candidate_families(
            sets.join(families.assignment, "set_id"), similarity, store
        )
        components = connected_components(
            store(families.links(candidates, store))
        ).withColumnRenamed("node", "family")

        set_components = store(
            balanced_join(families.assignment, components, "family", how="left")
        )
        grouped = balanced_join(
            shingled.drop("shingles"), set_components, "set_id", how="left"
        )
        grouped = grouped.withColumn(
            "component", coalesce("component", "family", "set_id")
        )
        if count_links:
            copy_counts = store(
                shingled.groupBy("set_id").agg(count("*").alias("copies"))
            )
            link_counts = copy_counts.join(
                families.link_counts(candidates, copy_counts, store), "set_id", "left"
            )
            grouped = balanced_join(
                grouped,
                store(
                    link_counts.selectExpr(
                        "set_id", "nvl(n_linked, copies) - 1 AS n_links"
                    )
                ),
                "set_id",
            )
        grouped = store(
            grouped.withColumnRenamed("size", "n_shingles").drop("family", "set_id")
        )
        leaders = grouped.groupBy("component").agg(
            F.min(struct(col("key.id").isNull(), "key"))["key"].alias("leader"),
            count("*").alias("component_size"),
        )
        assigned = balanced_join(grouped, store(leaders), "component").drop("component")
        isolated = screened.filter(col("n_shingles").isNotNull())
        isolated = isolated.withColumns(
            {"leader": col("key"), "component_size": lit(1), "n_links": lit(0)}
        )
        return materialize(
            assigned.union(isolated.select(*assigned.columns)), "components"
        )
