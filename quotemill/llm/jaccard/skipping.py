"""Index-level skipping: an inverted index of prefixes, with posting lists blocked by set size and sorted by position.

An entry's *reach* is the size of the largest set that could match with its first common shingle at that position.
Later positions leave fewer shingles to overlap, so their reach is smaller. A block scan stops at the first entry whose
reach is below the probing set's size, and blocks of sets larger than the probing set's own reach are skipped entirely.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
)

from quotemill.llm.frames import Materializer
from quotemill.llm.jaccard.shingles import SimilarityConfig
from quotemill.operators.joins import balanced_join

LANE_ENTRIES = 512
PAIR_BATCH_SIZE = 200_000


def candidate_families(
    prefixes: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return the family pairs (``a``, ``b``) that pass the prefix and positional filters.

    A family has one entry per posting list, with its members' minimum size and maximum reach. Long lists are split
    into shards (``lane``) and each pair of shards is compared in its own cell, so no task holds a whole list.
    """
    percent, size = similarity.percent, col("size")
    postings = prefixes.select(
        "family", "size", "n_lonely", posexplode("prefix").alias("place", "shingle")
    )
    remaining = size - col("n_lonely") - col("place")
    reach = floor(remaining * (100 + percent) / percent) - size
    entries = store(
        postings.groupBy("shingle", "family").agg(
            F.min(size).alias("size"), F.max(reach).alias("reach")
        )
    )
    list_sizes = entries.groupBy("shingle").count().filter(col("count") > 1)
    list_sizes = store(
        list_sizes.select("shingle", ceil(col("count") / LANE_ENTRIES).alias("n_lanes"))
    )

    sharded = balanced_join(entries, list_sizes, "shingle").withColumn(
        "lane", pmod("family", "n_lanes")
    )
    sharded = sharded.withColumn("other", explode(sequence(lit(0), col("n_lanes") - 1)))
    cells = sharded.groupBy(
        "shingle",
        least("lane", "other").alias("low"),
        greatest("lane", "other").alias("high"),
    )
    cells = cells.agg(
        collect_list(struct("size", "reach", "family", "lane")).alias("entries")
    )
    shard_pairs = cells.select("entries", (col("low") == col("high")).alias("one_lane"))
    return store(shard_pairs.mapInArrow(_probe_cells, "a BIGINT, b BIGINT").distinct())


def probe(sizes: list[int], reaches: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of posting list entries whose sizes are within each other's reach."""
    order = sorted(range(len(sizes)), key=lambda entry: (sizes[entry], -reaches[entry]))
    block_ends = {sizes[entry]: pos + 1 for pos, entry in enumerate(order)}
    for start, entry in enumerate(order, 1):
        pos = start
        while pos < len(order) and sizes[order[pos]] <= reaches[entry]:
            other = order[pos]
            if reaches[other] >= sizes[entry]:
                yield entry, other
                pos += 1
            else:
                pos = block_ends[sizes[other]]


def _probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs: set[tuple[int, int]] = set()
    for batch in batches:
        entries, ends = (
            batch["entries"].flatten(),
            np.cumsum(batch["entries"].value_lengths()).tolist(),
        )
        sizes, reaches, families, shards = (
            values.to_numpy().tolist() for values in entries.flatten()
        )
        for start, end, is_single_shard in zip(
            [0, *ends], ends, batch["one_lane"].to_pylist(), strict=False
        ):
            for first, second in probe(sizes[start:end], reaches[start:end]):
                if is_single_shard or shards[start + first] != shards[start + second]:
                    a = families[start + first]
                    b = families[start + second]
                    pairs.add((min(a, b), max(a, b)))
            if len(pairs) >= PAIR_BATCH_SIZE:
                yield _flush_pairs(pairs)
    yield _flush_pairs(pairs)


def _flush_pairs(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(list(pairs), np.int64).reshape(-1, 2).T
    pairs.clear()
    return pa.record_batch({"a": a, "b": b})
