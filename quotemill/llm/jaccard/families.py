"""Answer-level skipping: delta-encode sets against a similar pivot and derive their overlaps from the pivot's.

For a member x of pivot P, and any set Y:  |x & Y| = |P & Y| + |added & Y| - |removed & Y|, where & is intersection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
)

from quotemill.llm.frames import BitmapFilter, Materializer
from quotemill.llm.jaccard.shingles import SimilarityConfig
from quotemill.operators.joins import balanced_join
from quotemill.workspace import get_parallelism

CHUNK_MEMBERS = 256
CHUNK_SHINGLES = 100_000
MIN_PASS_RATIO = 0.1
MIN_PASS_SETS = 256

_COLUMN_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class Families:
    """Shingle sets clustered around pivots.

    ``members`` holds each set's ``family`` (a linked pivot, or itself) and its ``added`` and ``removed`` shingles.
    """

    sets: DataFrame
    members: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def gather(
        cls, sets: DataFrame, similarity: SimilarityConfig, store: Materializer
    ) -> Families:
        """Compare each set with the most central set for each of its anchors, then repeat on the unassigned sets.

        Iteration stops when few sets remain or a pass assigns too few. Stopping early affects only performance:
        a set without a pivot forms its own family.
        """
        pass_results = []
        pending = sets.select("set_id", "anchors", "centrality")
        n_pending = sets.count()
        while True:
            anchors = pending.select(
                struct("centrality", "set_id").alias("own"),
                explode("anchors").alias("anchor"),
            )
            pivots = store(anchors.groupBy("anchor").agg(F.max("own").alias("pivot")))
            pairs = balanced_join(anchors, pivots, "anchor").filter(
                col("own") != col("pivot")
            )
            pairs = store(
                pairs.selectExpr(
                    "own.set_id", "pivot.set_id AS family", "pivot.centrality"
                ).distinct()
            )
            pass_results.append(store(_compute_pivot_deltas(pairs, sets, similarity)))

            assigned = (
                pass_results[-1].select("set_id").union(pivots.select("pivot.set_id"))
            )
            pending = store(pending.join(assigned, "set_id", "anti"))
            n_before, n_pending = n_pending, pending.count()
            if (
                n_pending < MIN_PASS_SETS
                or pass_results[-1].count() < MIN_PASS_RATIO * n_before
            ):
                break

        members = sets.select("set_id", "size").join(
            reduce(DataFrame.union, pass_results), "set_id", "left"
        )
        delta_columns = {
            name: coalesce(name, F.array()) for name in ("added", "removed")
        }
        members = members.withColumns(
            {"family": coalesce("family", "set_id"), **delta_columns}
        )
        return cls(sets, store(members), similarity)

    @property
    def assignment(self) -> DataFrame:
        return self.members.select("set_id", "family")

    def links(self, candidates: DataFrame, store: Materializer) -> DataFrame:
        """Return edges (``a``, ``b``) for linked candidate families and for pivots that belong to another family."""
        bounds = store(self._bounds())
        pivots = self._pivots(candidates).join(bounds, "family")
        x = col("x")
        y = col("y")
        meets_threshold = self.similarity.links
        compared = _join_pair_families(candidates, pivots)
        compared = compared.withColumn(
            "overlap", size(array_intersect(x["shingles"], y["shingles"])).cast("long")
        )
        max_overlap = col("overlap") + x["most_added"] + y["most_added"]
        results = store(
            compared.select(
                "a",
                "b",
                meets_threshold(col("overlap"), x["size"], y["size"]).alias("linked"),
                meets_threshold(max_overlap, x["least_size"], y["least_size"]).alias(
                    "possible"
                ),
            )
        )
        nested_pivots = self.assignment.join(
            bounds.select(col("family").alias("set_id")), "set_id", "semi"
        )
        member_links = self._member_links(
            results.filter("possible AND NOT linked"), bounds, store
        )
        return (
            results.filter("linked")
            .select("a", "b")
            .union(member_links)
            .union(nested_pivots)
        )

    def link_counts(
        self, candidates: DataFrame, copy_counts: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return ``n_linked`` per ``set_id``: the sum of ``copies`` over the sets it links to, including itself."""
        similarity = self.similarity
        bounds = store(self._bounds())
        pairs = candidates.union(bounds.select("family", "family"))

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ids, sums = [], []
                for left_chunk, right_chunks in zip(
                    batch["host"], batch["guests"], strict=True
                ):
                    left = left_chunk["members"].values
                    right = right_chunks.values.field("members").flatten()
                    linked = _compute_link_matrix(
                        left_chunk, right_chunks.values, similarity
                    )
                    # Chunks of the same family are compared in both directions, so avoid double counting.
                    is_cross_family = (
                        right.field("family").to_numpy() != left_chunk["family"].as_py()
                    )
                    ids += left.field("set_id"), right.field("set_id")
                    sums.append(linked @ right.field("copies").to_numpy())
                    sums.append(
                        is_cross_family * (left.field("copies").to_numpy() @ linked)
                    )
                yield pa.record_batch(
                    {"set_id": pa.concat_arrays(ids), "n": np.concatenate(sums)}
                )

        cells = self._cells(
            pairs, self.members.join(copy_counts, "set_id"), bounds, store
        )
        return (
            cells.mapInArrow(count_links, "set_id BIGINT, n BIGINT")
            .groupBy("set_id")
            .agg(F.sum("n").alias("n_linked"))
        )

    def _bounds(self) -> DataFrame:
        """Compute pruning bounds and chunk counts for each family.

        ``load`` is the family's size in full chunks, counting a copy of the pivot in each of its ``n_chunks``.
        """
        member_load = count("*") / CHUNK_MEMBERS
        n_changes = F.sum(size("added") + size("removed"))
        n_chunks = ceil(greatest(member_load, n_changes / CHUNK_SHINGLES))
        return self.members.groupBy("family").agg(
            F.min("size").alias("least_size"),
            F.max(size("added")).alias("most_added"),
            n_chunks.alias("n_chunks"),
            greatest(
                member_load, (n_changes + n_chunks * F.max("size")) / CHUNK_SHINGLES
            ).alias("load"),
        )

    def _pivots(self, pairs: DataFrame) -> DataFrame:
        return _build_endpoint_filter(pairs).possible(
            self.sets.selectExpr("set_id AS family", "size", "shingles"), "family"
        )

    def _cells(
        self,
        pairs: DataFrame,
        members: DataFrame,
        bounds: DataFrame,
        store: Materializer,
    ) -> DataFrame:
        """Group each chunk of a pair's larger family (``host``) with batches of its candidate chunks (``guests``).

        Chunks and batches (``party``) are bounded in size to spread large families across tasks. A large family is
        replicated once per batch, not once for each of the many small families that narrowly fail to match its pivot.
        """
        pairs = store(_orient_pairs_by_size(pairs, bounds))
        batch_counts = store(
            pairs.groupBy("a").agg(ceil(F.sum("load")).alias("n_parties"))
        )
        family_filter = _build_endpoint_filter(pairs)
        chunk_counts = family_filter.possible(
            bounds.select("family", "n_chunks"), "family"
        )
        candidate_members = balanced_join(
            family_filter.possible(members, "family"), chunk_counts, "family"
        )
        chunks = candidate_members.groupBy(
            "family", pmod("set_id", "n_chunks").alias("chunk")
        )
        chunks = chunks.agg(collect_list(struct(*members.columns)).alias("members"))
        pivots = self._pivots(pairs).join(chunk_counts, "family")
        pivots = pivots.join(
            batch_counts.withColumnRenamed("a", "family"), "family", "left"
        )
        chunks = chunks.join(
            pivots.withColumn("chunk", _explode_range("n_chunks")), ["family", "chunk"]
        )
        content = struct("family", "shingles", "members").alias("content")
        chunks = store(chunks.select("family", "chunk", "n_parties", content))

        left = chunks.withColumn("party", _explode_range("n_parties"))
        left = left.selectExpr("family AS a", "chunk", "party", "content AS host")
        right = balanced_join(pairs, batch_counts, "a").withColumn(
            "b_chunk", _explode_range("b_chunks")
        )
        right = right.join(
            chunks.selectExpr("family AS b", "chunk AS b_chunk", "content AS guest"),
            ["b", "b_chunk"],
        )
        batch_id = (pmod("b", "n_parties") + col("b_chunk")) % col("n_parties")
        right = right.select(
            "a",
            _explode_range("a_chunks").alias("chunk"),
            batch_id.alias("party"),
            "guest",
        )

        cell_key = "a", "chunk", "party"
        combined = left.unionByName(right, allowMissingColumns=True).repartition(
            get_parallelism(pairs.sparkSession), *cell_key
        )
        cells = combined.groupBy(*cell_key).agg(
            *(collect_list(side).alias(f"{side}s") for side in ("host", "guest"))
        )
        return cells.filter(size("guests") > 0).select(
            explode("hosts").alias("host"), "guests"
        )

    def _member_links(
        self, unresolved_pairs: DataFrame, bounds: DataFrame, store: Materializer
    ) -> DataFrame:
        similarity = self.similarity

        def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                matches = []
                for left_chunk, right_chunks in zip(
                    batch["host"], batch["guests"], strict=True
                ):
                    families = (
                        right_chunks.values.field("members")
                        .flatten()
                        .field("family")
                        .to_numpy()
                    )
                    matches.append(
                        np.unique(
                            families[
                                _compute_link_matrix(
                                    left_chunk, right_chunks.values, similarity
                                ).any(axis=0)
                            ]
                        )
                    )
                left_families = np.repeat(
                    batch["host"].field("family").to_numpy(), list(map(len, matches))
                )
                yield pa.record_batch(
                    {"a": left_families, "b": np.concatenate(matches)}
                )

        return self._cells(unresolved_pairs, self.members, bounds, store).mapInArrow(
            find_links, "a BIGINT, b BIGINT"
        )


def _build_endpoint_filter(pairs: DataFrame) -> BitmapFilter:
    return BitmapFilter(pairs.select(explode(F.array("a", "b"))))


def _compute_pivot_deltas(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Delta-encode each set against the most central candidate pivot it links to, omitting unmatched sets."""
    members = BitmapFilter(pairs.select("set_id")).possible(
        sets.select("set_id", "size", "shingles"), "set_id"
    )
    pivots = sets.selectExpr(
        "set_id AS family", "size AS pivot_size", "shingles AS pivot"
    )
    joined = pairs.join(members, "set_id").join(
        BitmapFilter(pairs.select("family")).possible(pivots, "family"), "family"
    )
    joined = joined.withColumn("added", array_except("shingles", "pivot"))
    linked = joined.filter(
        similarity.links(col("size") - size("added"), col("size"), col("pivot_size"))
    )
    delta = struct(
        "family", "added", array_except("pivot", "shingles").alias("removed")
    )
    best = linked.groupBy("set_id").agg(
        max_by(delta, struct("centrality", "family")).alias("best")
    )
    return best.select("set_id", "best.*")


def _join_pair_families(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """Join ``families`` to ``pairs``, adding family ``a`` as struct ``x`` and family ``b`` as struct ``y``."""
    for join_key, side in (("a", "x"), ("b", "y")):
        pairs = pairs.join(
            families.select(col("family").alias(join_key), struct("*").alias(side)),
            join_key,
        )
    return pairs


def _orient_pairs_by_size(pairs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the pairs with the larger family as ``a``, plus both chunk counts and the ``load`` of ``b``."""
    joined = _join_pair_families(
        pairs.select("a", "b"), bounds.select("load", "family", "n_chunks")
    )
    return joined.selectExpr("greatest(x, y) AS x", "least(x, y) AS y").selectExpr(
        "x.family AS a",
        "y.family AS b",
        "x.n_chunks AS a_chunks",
        "y.n_chunks AS b_chunks",
        "y.load",
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _compute_link_matrix(
    left_chunk: pa.StructScalar,
    right_chunks: pa.StructArray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return a boolean matrix of links between left and right members. Only pivots are intersected in full."""
    x = left_chunk["members"].values
    y = right_chunks.field("members").flatten()
    x_deltas, y_deltas = (
        _SignedSparseMatrix.of(members.field("added"), members.field("removed"))
        for members in (x, y)
    )
    pivot = left_chunk["shingles"].values
    pivots = _SignedSparseMatrix.of(right_chunks.field("shingles"))
    pivot_overlaps = pivots.within(pivot) + x_deltas.products(pivots)
    overlaps = (
        pivot_overlaps[:, _list_parent_indices(right_chunks.field("members"))]
        + y_deltas.within(pivot)
        + x_deltas.products(y_deltas)
    )
    return similarity.links(
        overlaps, x.field("size").to_numpy()[:, None], y.field("size").to_numpy()
    )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists))


@dataclass(frozen=True)
class _SignedSparseMatrix:
    """Sparse matrix with one row per set or pivot delta: +1 for a present or added shingle, -1 for a removed one."""

    n_rows: int
    owners: np.ndarray
    shingles: pa.Array
    signs: np.ndarray

    @classmethod
    def of(
        cls, added: pa.ListArray, removed: pa.ListArray | None = None
    ) -> _SignedSparseMatrix:
        lists = {1: added} if removed is None else {1: added, -1: removed}
        shingles = [array.flatten() for array in lists.values()]
        signs = np.repeat(list(lists), list(map(len, shingles)))
        return cls(
            len(added),
            np.concatenate(list(map(_list_parent_indices, lists.values()))),
            pa.concat_arrays(shingles),
            signs,
        )

    def within(self, other: pa.Array) -> np.ndarray:
        """Sum each row over the shingles in the set ``other``."""
        mask = pc.is_in(self.shingles, other).to_numpy(zero_copy_only=False)
        return np.bincount(self.owners, self.signs * mask, self.n_rows)

    def products(self, other: _SignedSparseMatrix) -> np.ndarray:
        """Return the dot product of each row with each row of ``other``."""
        common = self.shingles.filter(pc.is_in(self.shingles, other.shingles)).unique()
        sums = np.zeros((self.n_rows, other.n_rows))
        for start in range(0, len(common), _COLUMN_BATCH_SIZE):
            columns = common.slice(start, _COLUMN_BATCH_SIZE)
            sums += self._matrix(columns) @ other._matrix(columns).T
        return sums

    def _matrix(self, columns: pa.Array) -> np.ndarray:
        column_indices = pc.index_in(self.shingles, columns).fill_null(-1).to_numpy()
        dense = np.zeros((self.n_rows, len(columns)), np.float32)
        mask = column_indices >= 0
        dense[self.owners[mask], column_indices[mask]] = self.signs[mask]
        return dense
