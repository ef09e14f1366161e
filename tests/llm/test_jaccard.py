import random
import re
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import jaccard
from quotemill.llm.frames import row_key, scratch_tables
from quotemill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_similar,
    rarity,
)
from quotemill.llm.jaccard.families import Families
from quotemill.llm.jaccard.skipping import probe
from quotemill.workspace import small_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_keeps_other_columns, documents, random_text, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    " one\n",
    "É",
    "é",
    "a b",
    "a\x0bb",
    "a\xa0b",
    "a b c d",
    "a\x00",
    "a",
    "x" * 50_000,
]
EDGE_CASE_TEXTS += [
    "x" * 50_000 + "y",
    "abcdefgh12345678",
    "12345678abcdefgh",
    "la " * 20_000,
    "la " * 9,
]


def brute_force(texts, similarity):
    def get_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            ),
        )
        return {
            tuple(words[start : start + similarity.width])
            for start in range(max(len(words) - similarity.width + 1, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    component_ids, n_links = list(range(len(shingle_sets))), Counter()
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if x and 100 * len(x & y) >= similarity.percent * len(x | y):
            n_links.update((a, b))
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingle_sets[i]), label, component_ids.count(label), n_links[i])
        for i, label in enumerate(component_ids)
    ]


def make_near_duplicates(seed, n_groups=6, n_variants=40):
    """Generate near-duplicates by editing earlier variants, so many pairs are near the threshold and links form chains."""
    rng, texts = random.Random(seed), []
    for group in range(n_groups):
        variants = [random_text(f"{seed}-{group}", rng.randint(20, 120)).split()]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    ["the", "of"], k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += [
            f"{random_text('a line that all share', 8)}\n{' '.join(words)}"
            for words in variants
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(),
        SimilarityConfig(1, 60),
        SimilarityConfig(3, 100),
    ],
    ids=str,
)
def test_components_match_brute_force(spark, each_case, similarity):
    def check(similarity):
        texts = make_near_duplicates(similarity.percent) + EDGE_CASE_TEXTS
        expected = [row[:-1] for row in brute_force(texts, similarity)]
        assert_same_rows(group_similar(documents(spark, texts), similarity), expected)

    each_case(check)


def test_splitting_posting_lists_and_families_preserves_links(
    spark, monkeypatch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("quotemill.llm.jaccard.shingles.SLICE_BYTES", 3_000)
    monkeypatch.setattr("quotemill.llm.jaccard.skipping.LANE_ENTRIES", 3)
    monkeypatch.setattr("quotemill.llm.jaccard.families.CHUNK_MEMBERS", 2)
    monkeypatch.setattr("quotemill.llm.jaccard.families.MIN_PASS_SETS", 20)
    texts = make_near_duplicates("split") + EDGE_CASE_TEXTS
    assert_same_rows(
        group_similar(documents(spark, texts), count_links=True),
        brute_force(texts, SimilarityConfig()),
    )


def test_large_near_duplicate_group_generates_few_candidates(spark, monkeypatch):
    words = random_text("original", 200).split()
    candidate_counts = []
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(2_000)
    ]
    original = jaccard.candidate_families
    monkeypatch.setattr(
        jaccard,
        "candidate_families",
        lambda *args: candidate_counts.append(
            (candidates_df := original(*args)).count()
        )
        or candidates_df,
    )
    assert_same_rows(
        group_similar(documents(spark, texts)).groupBy("component_id").count(),
        [(0, 2_000)],
    )
    assert candidate_counts[0] < 500


@pytest.fixture
def arrow_maps(spark, monkeypatch):
    """Record the input and output DataFrames of each ``mapInArrow`` call."""
    df_class, calls = type(spark.range(0)), []
    original = df_class.mapInArrow

    def record_call(df, *args):
        calls.append((df, original(df, *args)))
        return calls[-1][1]

    monkeypatch.setattr(df_class, "mapInArrow", record_call)
    return calls


def test_large_family_is_not_replicated_per_candidate(spark, arrow_maps):
    def make_added_shingles(set_id, count):
        return list(range(100 * set_id, 100 * set_id + count))

    # No candidate links to pivot 0. Each even-numbered candidate links to the one member it shares six edits with.
    member_ids = range(2, 1_200, 2)
    candidate_ids = range(10_001, 10_301)
    sets = [(0, 100, list(range(100)))] + [
        (n, 100, [*range(14, 100), *make_added_shingles(n - 10_000, 14)])
        for n in candidate_ids
    ]
    members = [
        (n, 100, 0, make_added_shingles(n, 6), list(range(6))) for n in member_ids
    ] + [(n, 100, n, [], []) for n in (0, *candidate_ids)]
    diff_schema = "added ARRAY<BIGINT>, removed ARRAY<BIGINT>"
    families = Families(
        small_table(spark, sets, "set_id BIGINT, size BIGINT, shingles ARRAY<BIGINT>"),
        small_table(
            spark, members, f"set_id BIGINT, size BIGINT, family BIGINT, {diff_schema}"
        ),
        SimilarityConfig(),
    )
    with scratch_tables(spark, "families") as store:
        links_df = families.links(
            small_table(spark, [(n, 0) for n in candidate_ids], "a BIGINT, b BIGINT"),
            store,
        )
        links_df = links_df.filter("a != b").selectExpr("least(a, b)", "greatest(a, b)")
        assert_same_rows(links_df, [(0, n) for n in candidate_ids if n % 2 == 0])
        [(input_df, _)] = arrow_maps
        assert input_df.count() <= 6


def test_task_emits_at_most_one_batch_per_bucket(spark, setting, arrow_maps):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    docs_df = documents(spark, [random_text(n % 150) for n in range(200)]).coalesce(1)
    isolated_df = rarity.find_isolated_texts(
        docs_df.select(row_key("doc_id", "text").alias("key"), "text"),
        SimilarityConfig(),
    )
    assert_same_rows(
        isolated_df.select("key.id", "n_shingles"), [(n, 56) for n in range(50, 150)]
    )
    [(_, batches_df)] = arrow_maps
    assert (
        batches_df.filter("keys IS NULL")
        .groupBy("bucket")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("bound", "value"), [("SLICE_ROWS", 5), ("PROBES_PER_SLICE", 7)]
)
def test_starts_new_slice_at_size_limit(monkeypatch, bound, value):
    monkeypatch.setattr(rarity, bound, value)
    batches = pa.table(
        {"key": range(10), "text": [f"a{n} b{n}" for n in range(10)]}
    ).to_batches(2)
    slices = list(rarity._iter_sampled_slices(iter(batches), 1, 100))
    assert [keys for keys, _, _ in slices] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]
    for _, sizes, entries in slices:
        assert Counter(entries.astype("uint16").tolist()) == dict(enumerate(sizes))


@given(st.lists(st.tuples(st.integers(1, 8), st.integers(0, 10)), max_size=20))
def test_skipping_probe_matches_full_scan(entries):
    actual = probe(
        [size for size, _ in entries], [max_match_size for _, max_match_size in entries]
    )
    expected = [
        [a, b]
        for (a, x), (b, y) in combinations(enumerate(entries), 2)
        if x[0] <= y[1] and y[0] <= x[1]
    ]
    assert sorted(map(sorted, actual)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    a, b = random_text("a"), random_text("b")
    rows = [
        (None, a, None),
        (7, a, "x"),
        (7, a, "x"),
        (9, f"{a} more", "y"),
        (9, b, "y"),
        (1, None, "z"),
        (2, None, "z"),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(7, a), (9, b), (1, None), (2, None)]
    )
    assert_keeps_other_columns(deduplicated_df, docs_df)
