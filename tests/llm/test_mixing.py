from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import avg, lit

from quotemill.llm.mixing import MixConfig, assign_round_robin_weights, mix, plan_mix
from quotemill.llm.queries import source_mix
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_keeps_other_columns, documents, table, texts_by_id

WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # In source order, the weights are 5, 2, 1, 5 and 2. Capping "B" and "é" pushes "a" over its cap too.
    sizes = {"B": [10], "a": [20] * 5, "z": [5, 15, 40] * 20, "é": [0], None: [23] * 30}
    rows = [
        (None, "w " * size or None, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs_df = table(spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)])
    plan_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, (5, 2, 1)))
    by_source = defaultdict(list)
    for row in plan_df.collect():
        by_source[row.source].append(row)

    targets = {"B": 30, "a": 300, "z": 1670 / 3, "é": 0, None: 2 * 1670 / 3}
    assert {
        source: source_rows[0].target for source, source_rows in by_source.items()
    } == pytest.approx(targets)
    for source, source_rows in by_source.items():
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= max(sizes[source]) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            min(row.copies for row in source_rows) + 1, 3
        )
    assert_same_rows(
        plan_df,
        plan_mix(
            docs_df.repartition(5), assign_round_robin_weights(docs_df, (5, 2, 1))
        ),
    )


def test_sampling_follows_unequal_inclusion_probabilities(spark):
    docs_df = documents(spark, ["w " * (1 + 2 * (i % 3)) for i in range(9_000)])
    plan_df = plan_mix(
        docs_df,
        table(spark, [("web", 1.0)], WEIGHT_SCHEMA),
        MixConfig(total_share=1.5, preference=lambda size: size),
    )
    size_stats = (
        plan_df.groupBy("size")
        .agg(avg("inclusion"), avg("copies") - 1)
        .orderBy("size")
        .collect()
    )
    expected = [size * 4.5 / 35 for size in (1, 3, 5)]
    assert [row[1] for row in size_stats] == pytest.approx(expected)
    assert [row[2] for row in size_stats] == pytest.approx(expected, abs=0.025)


def test_sample_size_is_exact(spark):
    docs_df = documents(spark, map(str, range(1_000)))
    config = MixConfig(total_share=0.137, size=lambda _: lit(1), seed=3)
    assert (
        mix(docs_df, table(spark, [("web", 1.0)], WEIGHT_SCHEMA), config).count() == 137
    )


def test_mix_follows_plan_without_shuffling_text(spark, capsys):
    docs_df = documents(spark, ["w " * (i % 50) for i in range(300)])
    weights_df = table(spark, [("web", 1.0)], WEIGHT_SCHEMA)
    mixed_df, plan_df = (
        transform(docs_df, weights_df, MixConfig(total_share=1.3))
        for transform in (mix, plan_mix)
    )
    assert_same_rows(
        mixed_df.groupBy("doc_id").count(),
        plan_df.filter("copies > 0").select("doc_id", "copies"),
    )
    mixed_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_upsampling_replicates_entire_rows(spark):
    docs_df = table(
        spark,
        [
            (1, "a b", None),
            (1, "a b", None),
            (None, "c d", None),
            (2, "", None),
            (3, "e " * 6, "unweighted"),
        ],
    )
    mixed_df = mix(docs_df, table(spark, [(None, 1.0)], WEIGHT_SCHEMA))
    assert_same_rows(
        mixed_df.select("doc_id", "copy_no"),
        [(doc_id, copy_no) for doc_id in (1, 1, None) for copy_no in (1, 2)],
    )
    assert_keeps_other_columns(mixed_df, docs_df)


def test_full_table_mix_meets_per_source_targets(spark, data_root):
    plan_rows = source_mix(spark, str(data_root / "sf0.1")).collect()
    by_source = defaultdict(list)
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in texts_by_id(data_root / "sf0.1").items()
    }
    assert sorted((row.doc_id, row.size) for row in plan_rows) == sorted(sizes.items())
    for row in plan_rows:
        by_source[row.source].append(row)

    weights = dict(
        zip(
            sorted(by_source, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    totals = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    remaining = sum(sizes.values())
    for source in sorted(weights, key=lambda source: totals[source] / weights[source]):
        target, source_rows = (
            min(
                3 * totals[source], remaining * weights[source] / sum(weights.values())
            ),
            by_source[source],
        )
        assert all(
            (row.source_size, row.target) == pytest.approx((totals[source], target))
            for row in source_rows
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        remaining -= target
        del weights[source]
