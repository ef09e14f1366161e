"""A positional inverted index stored as Parquet, with phrase and proximity search implemented as joins.

The index is sharded by document, so building it needs no shuffle and common terms do not cause skew. A search
starts from the posting list of each phrase's rarest term and intersects it, adjusted by offset, with that of the
second rarest. The longer posting lists of the other terms are read only for the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from quotemill.llm.frames import (
    BitmapFilter,
    Materializer,
    scratch_tables,
    materialize,
    write_table,
)

POSITION_BLOCK_SIZE = 64

# Dictionary encoding costs a lookup per token on every write and read, and compression saves nearly as much space.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class PositionalIndex:
    """An index whose ``postings`` has one row per token: ``key`` (the document), 0-based ``position`` and ``term``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, key: Column, terms: Column, path: str
    ) -> PositionalIndex:
        """Index each row's ``terms`` array in a new directory. Rows that share a key must have the same terms."""
        tokens = docs.select(key.alias("key"), terms.alias("terms"))
        # Use an outer explode: with a plain one, Spark infers a filter that tokenises every text a second time.
        postings = tokens.select(
            "key", posexplode_outer("terms").alias("position", "term")
        )
        return cls(
            write_table(
                postings.filter(col("term").isNotNull()), path, _NO_DICTIONARY_OPTIONS
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the token count (``n_terms``) for each ``key`` with at least one token."""
        return self.postings.groupBy("key").agg(
            (F.max("position") + 1).cast("long").alias("n_terms")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase`` id and a non-empty ``terms`` array.

        Each match has ``key``, ``phrase``, the ``start`` and ``end`` positions implied by its rarest term, and
        ``exact``. In an exact match, every term is at its expected position. In a proximity match, every term is
        within ``slop`` positions of it, which allows for transposed or inserted words.
        """
        max_phrase_len = phrases.agg(F.max(size("terms"))).first()[0] or 1
        with scratch_tables(phrases.sparkSession, "search") as store:
            anchors = store(self._rarest_terms(phrases, store))
            # Fetch the posting lists for both sides of the intersection in a single index scan.
            rare_terms = anchors.select(explode(array("first.term", "second.term")))
            rare_term_index = PositionalIndex(store(self._lists_of(rare_terms)))
            candidates = store(
                rare_term_index._candidates(anchors, slop, max_phrase_len)
            )

            postings = BitmapFilter(candidates.select("block.key")).possible(
                self.postings, "key"
            )
            postings = BitmapFilter(phrases.select(explode("terms"))).possible(
                postings, "term"
            )
            postings = BitmapFilter(candidates.select("block")).possible(
                _assign_position_blocks(postings, slop, max_phrase_len), "block"
            )
            term_by_position = map_from_entries(collect_set(struct("position", "term")))
            blocks = postings.groupBy("block").agg(term_by_position.alias("term_at"))

            matches = (
                candidates.join(blocks, "block")
                .join(phrases, "phrase")
                .filter(_all_terms_within_slop(slop))
            )
            end = col("start") + size("terms")
            columns = (
                "block.key",
                "phrase",
                "start",
                end.alias("end"),
                _all_terms_within_slop(0).alias("exact"),
            )
            return materialize(matches.select(*columns), "matches")

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return BitmapFilter(terms).possible(self.postings, "term")

    def _rarest_terms(self, phrases: DataFrame, store: Materializer) -> DataFrame:
        """Return each phrase's two rarest terms (its anchors) with their offsets. A one-term phrase uses it twice."""
        terms = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
        counts = store(self._lists_of(terms.select("term")).groupBy("term").count())
        sort_key = struct(coalesce("count", lit(0)).alias("count"), "term", "offset")
        ranked = terms.join(counts, "term", "left").groupBy("phrase")
        ranked = ranked.agg(sort_array(collect_list(sort_key)).alias("by"))
        first = col("by")[0]
        second = coalesce(get("by", 1), col("by")[0])
        return ranked.filter(first["count"] > 0).select(
            "phrase", first.alias("first"), second.alias("second")
        )

    def _candidates(
        self, anchors: DataFrame, slop: int, max_phrase_len: int
    ) -> DataFrame:
        """Intersect the posting lists of each phrase's anchors to get candidates (``phrase``, ``block``, ``start``)."""
        first_postings = self._lists_of(anchors.select("first.term")).join(
            anchors, col("term") == col("first.term")
        )
        start = col("position") - col("first.offset")
        expected = first_postings.select(
            "phrase",
            _block_key(floor(start / POSITION_BLOCK_SIZE)).alias("block"),
            start.alias("start"),
            col("second.term").alias("term"),
            (start + col("second.offset")).alias("expected"),
        )
        second_postings = _assign_position_blocks(
            self._lists_of(anchors.select("second.term")), slop, max_phrase_len
        )
        matched = expected.join(second_postings, ["block", "term"]).filter(
            F.abs(col("position") - col("expected")) <= slop
        )
        return matched.select("phrase", "block", "start").distinct()


def _block_key(block_number: Column) -> Column:
    return struct("key", block_number.alias("number"))


def _assign_position_blocks(
    postings: DataFrame, slop: int, max_phrase_len: int
) -> DataFrame:
    """Replicate each posting to every position block in which a match containing it could start.

    Joining on the block bounds the work per candidate, even for long, repetitive documents.
    """
    position = col("position")
    block_numbers = sequence(
        floor((position - slop - max_phrase_len + 1) / POSITION_BLOCK_SIZE),
        floor((position + slop) / POSITION_BLOCK_SIZE),
    )
    exploded = postings.withColumn("number", explode(block_numbers))
    return exploded.select(_block_key(col("number")).alias("block"), "position", "term")


def _all_terms_within_slop(slop: int) -> Column:
    def is_within_slop(term: Column, offset: Column) -> Column:
        expected_pos = col("start") + offset
        return exists(
            sequence(expected_pos - slop, expected_pos + slop),
            lambda pos: try_element_at("term_at", pos).eqNullSafe(term),
        )

    return array_min(transform("terms", is_within_slop))
