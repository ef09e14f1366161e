"""Test the generic operators against brute-force results and check task balance under key skew."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    spark_partition_id,
    when,
)

from quotemill.operators.asof import as_of_join
from quotemill.operators.components import connected_components
from quotemill.operators.frequent import find_frequent_values
from quotemill.operators.joins import LookupTable, salted_join
from quotemill.operators.latest import latest_per_key
from quotemill.operators.numbering import number_rows, number_distinct_values
from quotemill.operators.ordered import (
    lead_scan,
    ordered_scan,
    previous,
    running_max,
    sum_before,
)
from quotemill.workspace import small_table
from tests.comparison import assert_same_rows


def get_max_task_share(df) -> float:
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_latest_per_key_returns_entire_latest_row(spark):
    rows = [
        ("a", 1.0, 5, 0),
        ("a", None, 5, 1),
        ("a", 3.0, 4, 9),
        ("b", 4.0, None, None),
        ("b", 5.0, 0, 0),
    ]
    df = small_table(
        spark, rows, "id STRING, close DOUBLE, msg_offset BIGINT, msg_partition BIGINT"
    )
    assert_same_rows(
        latest_per_key(df, ["id"], seen=count("*")),
        [("a", None, 5, 1, 3), ("b", 5.0, 0, 0, 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_keys = (
        ["left-hot"] * 200
        + ["both-hot"] * 30
        + ["right-hot", "cold"]
        + ["lonely", None] * 50
    )
    right_keys = (
        ["left-hot", "cold", "idle", None] * 2 + ["both-hot"] * 30 + ["right-hot"] * 200
    )
    left = small_table(
        spark, [(key, i % 7) for i, key in enumerate(left_keys)], "key STRING, l INT"
    )
    right = small_table(
        spark, [(key, i % 5) for i, key in enumerate(right_keys)], "key STRING, r INT"
    )
    assert_same_rows(
        salted_join(left, right, "key", how=how), left.join(right, "key", how)
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(4_000, 2), (2, 4_000)])
def test_salted_join_distributes_hot_key_across_tasks(
    spark, as_if_large, left_rows, right_rows
):
    left = spark.range(left_rows).select(lit("hot").alias("key"), col("id").alias("l"))
    right = spark.range(right_rows).select(
        lit("hot").alias("key"), col("id").alias("r")
    )
    assert get_max_task_share(salted_join(left, right, "key")) < 0.3


def test_salted_join_rejects_mismatched_key_types(spark, as_if_large):
    with pytest.raises(ValueError, match="same types"):
        salted_join(spark.range(99).select(lit(0).alias("id")), spark.range(1), "id")


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10kb")
    lookup_dfs = [
        small_table(spark, [("a", "x" * size)], "key STRING, logo STRING")
        for size in (9_000, 11_000)
    ]
    assert [LookupTable(df, ("key",)).fits_broadcast for df in lookup_dfs] == [
        True,
        False,
    ]


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("key", [["key"], []])
def test_ordered_scan_matches_sequential_scan_per_group(spark, request, sliced, key):
    if sliced:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 9 + [f"k{seq % 9}"]), seq, rng.randrange(seq + 50))
        for seq in range(1_500)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if key else None].append(row)
    expected = []
    for group_rows in groups.values():
        values = [value for _, _, value in group_rows]
        scan_outputs = (
            [None, *values[:-1]],
            [*values[1:], None],
            accumulate(values, max),
            accumulate([0, *values[:-1]]),
        )
        expected += [
            (*row, *scan_values)
            for row, *scan_values in zip(group_rows, *scan_outputs, strict=True)
        ]

    value = col("value")
    scans = {
        "a": previous(value),
        "b": lead_scan(value),
        "c": running_max(value),
        "d": sum_before(value),
    }
    df = small_table(
        spark, rng.sample(rows, len(rows)), "key STRING, turn INT, value INT"
    )
    assert_same_rows(ordered_scan(df, key, ["turn"], scans), expected)


@pytest.mark.parametrize("copies", [2, 2_000])
@pytest.mark.parametrize(
    ("scan", "expect"),
    [
        (previous, lambda seq: seq - 1 or None),
        (sum_before, lambda seq: sum(range(seq))),
    ],
)
def test_ordered_scan_deduplicates_before_scanning(
    spark, as_if_large, copies, scan, expect
):
    seq_numbers = range(1, 1_000)
    df = small_table(
        spark,
        [("k", seq) for seq in [*seq_numbers, *[500] * copies]],
        "key STRING, turn INT",
    )
    scanned_df = ordered_scan(
        df, ["key"], ["turn"], {"found": scan(col("turn"))}, drop_copies=True
    )
    assert_same_rows(scanned_df, [("k", seq, expect(seq)) for seq in seq_numbers])


def test_ordered_scan_distributes_hot_key_across_tasks(spark, as_if_large):
    df = spark.range(8_000).withColumn("key", least(col("id") % 4, lit(1)))
    assert (
        get_max_task_share(
            ordered_scan(df, ["key"], ["id"], {"before": previous(col("id"))})
        )
        < 0.3
    )


def test_as_of_join_matches_latest_version_at_or_before_row_time(spark, as_if_large):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["cold", None]
    versions = [
        (rng.choice(keys), rng.randrange(5, 40), seq, rng.choice(["x", None]))
        for seq in range(60)
    ]
    probes = [
        (rng.choice([*keys, "unknown"]), rng.randrange(45)) for _ in range(400)
    ] + [("hot", 20)] * 200

    def find_version_as_of(key, time):
        return max(
            (
                v[1:]
                for v in versions
                if key is not None and v[0] == key and v[1] <= time
            ),
            default=None,
        )

    joined_df = as_of_join(
        small_table(spark, probes, "key STRING, time INT"),
        small_table(spark, versions * 2, "key STRING, time INT, turn INT, name STRING"),
        "key",
        ["time", "turn"],
        "found",
    )
    actual = Counter(
        (row.key, row.time, row.found and tuple(row.found))
        for row in joined_df.collect()
    )
    assert actual == Counter(
        (key, time, find_version_as_of(key, time)) for key, time in probes
    )


def test_number_rows_orders_by_code_point_across_partitions(spark, as_if_large):
    words = ["", "B", "a", "Ａ", "\U0001f4c8", *[f"w{i}" for i in range(500)]]
    numbered_df = number_rows(
        small_table(spark, [(word,) for word in words], "word STRING"),
        ["word"],
        "number",
    )
    assert_same_rows(numbered_df, [(word, i) for i, word in enumerate(sorted(words))])
    assert get_max_task_share(numbered_df) < 0.3


def test_number_distinct_values_includes_previous_and_next_values(spark):
    numbered_df = number_distinct_values(
        small_table(spark, [("c",), ("a",), ("b",), ("a",)], "day STRING"), "day"
    )
    expected = [("a", 0, None, "b"), ("b", 1, "a", "c"), ("c", 2, "b", None)]
    assert_same_rows(numbered_df.select("day", "number", "before", "after"), expected)


@pytest.mark.parametrize("finish_at", [0, 25, 1_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, finish_at):
    chain = random.Random(3).sample([f"chain{i}" for i in range(30)], 30)
    star = [f"star{i}" for i in range(20)]
    cycle = ["x", "y", "z"]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *pairwise(cycle * 2),
        ("alone", "alone"),
    ]

    nodes_by_component = defaultdict(set)
    for row in connected_components(
        small_table(spark, edges, "a STRING, b STRING"), finish_at
    ).collect():
        nodes_by_component[row.component].add(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def test_frequent_values_are_empty_for_empty_input(spark):
    assert find_frequent_values(
        spark.range(5).filter("hash(id) = 0"), "id", share=0.01
    ).isEmpty()


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    total, bucket = 200_000, col("id") % 1_000
    value = (
        when(bucket < 333, "third")
        .when(bucket < 343, "")
        .when(bucket < 347, "rare")
        .otherwise(F.hex("id"))
    )
    df = spark.range(total).select(explode(array(value, lit(None))).alias("value"))
    approx_counts = {
        row.value: row.approx_rows
        for row in find_frequent_values(df, "value", share=0.01).collect()
    }
    assert approx_counts == pytest.approx(
        {"third": 66_600, "": 2_000}, abs=0.001 * total
    )
