"""Connected components by iterative graph contraction.

In each iteration, every node merges into the neighbour (or itself) with the lowest hash under a new seed. This removes
a constant fraction of the nodes regardless of the graph's shape, so even a single chain needs only a logarithmic
number of iterations. See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quotemill.operators.joins import LookupTable, balanced_join
from quotemill.workspace import materialize

MAX_EDGES_IN_ONE_TASK = 50_000


def connected_components(
    edges_df: DataFrame, max_local_edges: int | None = None
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is linked to another node by an edge (``a``, ``b``).

    A component is identified by one of its nodes. Contraction stops once at most ``max_local_edges`` edges remain
    (default: ``MAX_EDGES_IN_ONE_TASK``), and the remaining graph is labelled in a single task.
    """
    max_local_edges = (
        MAX_EDGES_IN_ONE_TASK if max_local_edges is None else max_local_edges
    )
    edges_df = _normalize_edges(edges_df)
    merge_history = []
    while edges_df.count() > max_local_edges:
        merges_df = materialize(_find_merge_targets(edges_df, seed=len(merge_history)))
        merge_history.append(merges_df)
        target_lookup = LookupTable(merges_df, ("node",))
        for endpoint in ("a", "b"):
            joined_df = target_lookup.join(edges_df.withColumnRenamed(endpoint, "node"))
            edges_df = joined_df.drop("node").withColumnRenamed("target", endpoint)
        edges_df = _normalize_edges(edges_df)

    components_df = materialize(_label_in_single_partition(edges_df))
    for merges_df in reversed(merge_history):
        labelled_df = balanced_join(
            merges_df,
            components_df.withColumnRenamed("node", "target"),
            "target",
            how="left",
        )
        components_df = materialize(
            labelled_df.select(
                "node", coalesce("component", "target").alias("component")
            )
        )
    return components_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.where(col("a") != col("b")).distinct())


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*map(rank, "ab")).alias("best")
    )
    return candidates_df.groupBy("node").agg(F.min("best")["node"].alias("target"))


def _label_in_single_partition(edges_df: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        codes, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
        endpoints = codes.reshape(-1, 2)
        root = np.arange(len(nodes))
        while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    return edges_df.coalesce(1).mapInPandas(
        label_components, edges_df.toDF("node", "component").schema
    )
