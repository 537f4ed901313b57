"""Test the generic operators against brute-force results, with thresholds low enough to trigger skew handling."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from filmlake.operators import overlap
from filmlake.operators.combining import join_skewed, filter_by_keys
from filmlake.operators.components import connected_components
from filmlake.operators.nesting import nest_children, explode_paged_list
from filmlake.operators.overlap import (
    DeferralConfig,
    intersect_groups_top_k,
    intersect_groups,
    top_overlaps,
    compute_union_sizes,
)
from filmlake.operators.pairing import join_tiled, compute_join_key_stats
from filmlake.operators.parallel import repartition_if_small
from filmlake.operators.ranking import rank_within_groups, join_top_ranked, top_k
from filmlake.operators.scans import (
    running_max,
    running_min,
    number_rows,
    with_running_aggregates,
    running_sum,
)
from filmlake.operators.similarity import find_similar_sets
from filmlake.operators.spelling import join_within_one_edit
from filmlake.sources.scratch import materialize, materialize_with_count
from tests.support import assert_same_rows, get_executed_plan, make_df

DEFERRAL_CONFIGS = {
    "never": DeferralConfig(),
    "large groups": DeferralConfig(large_group=8, min_pairs=0),
    "two per seed": DeferralConfig(large_group=0, groups_per_seed=2, min_pairs=0),
}


def test_running_aggregates_carry_across_blocks(wide_spark):
    rng = Random(1)
    keys = ["hot"] * 9 + ["a", "z", None]
    rows = [
        (rng.choice(keys), seq, rng.choice([None, *range(9)])) for seq in range(300)
    ]
    df = make_df(wide_spark, rows, "key string, seq int, value int")

    def get_preceding_values(key, seq):
        return [
            value
            for row_key, row_seq, value in rows
            if row_key == key and row_seq < seq and value is not None
        ]

    result = with_running_aggregates(
        df, ["key"], ["seq"], total=running_sum("value"), low=running_min("value")
    )
    inclusive = {row: get_preceding_values(row[0], row[1] + 1) for row in rows}
    assert_same_rows(
        result,
        [
            (*row, *((sum(v), min(v)) if v else (None, None)))
            for row, v in inclusive.items()
        ],
    )
    result = with_running_aggregates(
        df, ["key"], ["seq"], exclusive=True, high=running_max("value")
    )
    assert_same_rows(
        result,
        [(*row, max(get_preceding_values(*row[:2]), default=None)) for row in rows],
    )


def test_row_numbers_are_consecutive_and_independent_of_partitioning(wide_spark):
    values = [7] * 60 + list(range(40))
    df = make_df(wide_spark, [(value,) for value in values], "value int")
    expected = [
        (value, row_number)
        for row_number, value in enumerate(sorted(values, reverse=True), start=11)
    ]
    for num_partitions in (1, 5):
        assert_same_rows(
            number_rows(
                df.repartition(num_partitions), [F.desc("value")], "id", after=10
            ),
            expected,
        )
    assert_same_rows(number_rows(df.filter("value < 0"), ["value"], "id"), [])


def test_task_retries_do_not_affect_row_numbers_or_counts(wide_spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    flaky_df = wide_spark.range(0, 100, 1, 2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert materialize_with_count(flaky_df)[1] == 100
    assert_same_rows(
        number_rows(flaky_df, ["id"], "number"), [(i, i + 1) for i in range(100)]
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    ranked = top_k(
        spark.range(1000).withColumn("key", F.lit(1) + F.col("id") % 2),
        ["key"],
        [F.desc("id")],
        2,
    )
    assert "row_number(), 2, Partial" in get_executed_plan(ranked)
    assert_same_rows(ranked, [(998, 1, 1), (996, 1, 2), (999, 2, 1), (997, 2, 2)])


def test_join_top_ranked_applies_per_request_limit(wide_spark):
    items = make_df(
        wide_spark, [("a", i) for i in range(20)] + [("b", 0)], "key string, item int"
    )
    ranked = rank_within_groups(items, ["key"], ["item"])
    requests = make_df(
        wide_spark,
        [("a", 1), ("a", 8), ("b", 5), ("c", 2), ("a", 0)],
        "key string, wanted int",
    )
    result = join_top_ranked(requests, ranked, ["key"], "wanted").select(
        "key", "wanted", "item"
    )
    assert_same_rows(
        result, [("a", 1, 0), ("b", 5, 0)] + [("a", 8, item) for item in range(8)]
    )


def test_join_skewed_splits_hot_key_when_joined_to_own_aggregate(wide_spark):
    session = wide_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 50_000, 1, 8).withColumn(
        "key", F.expr("if(id % 10 > 0, 0, id)")
    )
    min_ids = df.groupBy("key").agg(F.min("id").alias("lowest"))
    assert "skew=true" not in get_executed_plan(df.join(min_ids, "key"))
    assert "skew=true" in get_executed_plan(join_skewed(df, min_ids, "key"))


def test_null_keys_never_match(spark):
    df = make_df(spark, [(1,), (2,), (None,)], "key int")
    lookup = make_df(spark, [(1, "one"), (None, "null")], "key int, name string")
    assert_same_rows(
        join_skewed(df, lookup, "key", "left"), [(1, "one"), (2, None), (None, None)]
    )
    assert_same_rows(join_skewed(df, lookup, "key", "left_anti"), [(2,), (None,)])
    for keys, expected in [
        (None, [1, 2, None]),
        (2, [2]),
        ([1, 2, 3], [1, 2]),
        ([], []),
        (lookup.union(lookup), [1]),
    ]:
        assert_same_rows(filter_by_keys(df, "key", keys), [(key,) for key in expected])


def test_nest_children_paginates_oversized_parents(wide_spark):
    parents = make_df(wide_spark, [("hot",), ("small",), ("childless",)], "key string")
    children = [("hot", n // 2) for n in range(7)] + [
        ("small", 2),
        ("small", None),
        ("orphan", 1),
    ]
    nested = nest_children(
        parents,
        "key",
        {"items": make_df(wide_spark, children, "key string, n int")},
        page_size=3,
    )
    assert_same_rows(
        nested.select("key", "page", "items.n"),
        [
            ("hot", 0, [0, 0, 1]),
            ("hot", 1, [1, 2, 2]),
            ("hot", 2, [3]),
            ("small", 0, [None, 2]),
            ("childless", 0, []),
        ],
    )
    expected_totals = [("hot", 3, 7)] * 3 + [("small", 1, 2), ("childless", 1, 0)]
    assert_same_rows(nested.select("key", "page_count", "items_total"), expected_totals)
    expected_exploded = [("hot", n + 1, n // 2) for n in range(7)] + [
        ("small", 1, None),
        ("small", 2, 2),
    ]
    assert_same_rows(explode_paged_list(nested, "key", "items"), expected_exploded)


def matches_like_pattern(pattern, text):
    if not pattern:
        return not text
    if pattern[0] == "%":
        return any(
            matches_like_pattern(pattern[1:], text[offset:])
            for offset in range(len(text) + 1)
        )
    if pattern[0] == "\\":
        return text[:1] == pattern[1] and matches_like_pattern(pattern[2:], text[1:])
    return (
        bool(text)
        and pattern[0] in ("_", text[0])
        and matches_like_pattern(pattern[1:], text[1:])
    )


def expected_matches(texts, searches):
    pairs = [
        (text, search)
        for text in texts
        for search in set(searches)
        if None not in (text, search)
    ]
    return [
        (text, search)
        for text, search in pairs
        if matches_like_pattern(f"%{search.lower()}%", text.lower())
    ]


@pytest.fixture(scope="module")
def groups():
    """Return seed and member mappings for three large overlapping groups and many small ones."""
    rng = Random(4)
    sizes = [45, 30, 20] + [rng.randint(1, 5) for _ in range(25)]
    members = dict(
        enumerate(
            {item: rng.randint(1, 3) for item in rng.sample(range(60), n)}
            for n in sizes
        )
    )
    seeds = {
        seed: {group for group in members if seed in members[group]} | {99}
        for seed in range(60)
    }
    return seeds, members


@pytest.fixture(scope="module")
def group_tables(spark, groups):
    seeds, members = groups
    return (
        make_df(
            spark,
            [(seed, group) for seed in seeds for group in seeds[seed]],
            "seed int, group int",
        ),
        make_df(
            spark,
            [(g, *entry) for g in members for entry in members[g].items()],
            "group int, item int, weight int",
        ),
    )


@pytest.mark.parametrize("labels", [None, 2, 60])
@pytest.mark.parametrize("deferral", DEFERRAL_CONFIGS)
def test_top_overlaps_are_exact_for_each_deferral_config(
    groups, group_tables, side_by_side, deferral, labels
):
    def run_case(deferral, labels):
        distinct_by = labels and (F.col("seed") % labels, F.col("item") % labels)
        ranked = top_overlaps(
            *group_tables,
            4,
            distinct_by=distinct_by,
            deferral=DEFERRAL_CONFIGS[deferral],
        )
        return [tuple(row) for row in ranked.collect()]

    seeds, members = groups
    expected = []
    for seed, seed_groups in seeds.items():
        scores = sum(
            (Counter(members.get(group, {})) for group in seed_groups), Counter()
        )
        candidates = [
            item for item in scores if not labels or item % labels != seed % labels
        ]
        top_items = sorted(candidates, key=lambda item: (-scores[item], item))[:4]
        expected += [
            (seed, item, scores[item], rank)
            for rank, item in enumerate(top_items, start=1)
        ]
    assert_same_rows(side_by_side(run_case), expected)


@pytest.mark.parametrize("deferral", DEFERRAL_CONFIGS)
def test_union_sizes_are_exact_for_each_deferral_config(
    groups, group_tables, side_by_side, deferral
):
    seeds, members = groups
    unions = {
        seed: set().union(*(members.get(group, ()) for group in seed_groups))
        for seed, seed_groups in seeds.items()
    }
    sizes = side_by_side(
        lambda deferral: dict(
            compute_union_sizes(*group_tables, DEFERRAL_CONFIGS[deferral]).collect()
        )
    )
    assert sizes == {seed: len(items) for seed, items in unions.items() if items}


def test_group_containing_all_items_avoids_pairwise_join(spark):
    single_group = materialize(
        spark.range(100_000).selectExpr(
            "id AS seed", "0 AS `group`", "id AS item", "1 AS weight"
        )
    )
    seeds = single_group.select("seed", "group")
    members = single_group.drop("seed")
    top_items = top_overlaps(
        seeds, members, 1, distinct_by=(F.col("seed"), F.col("item"))
    )
    assert_same_rows(top_items.groupBy("item").count(), [(0, 99_999), (1, 1)])
    assert_same_rows(
        compute_union_sizes(seeds, members).groupBy("size").count(),
        [(100_000, 100_000)],
    )


def test_join_tiled_balances_hot_key_across_partitions(wide_spark):
    session = wide_spark.newSession()
    for setting, value in {
        "shuffle.partitions": 32,
        "autoBroadcastJoinThreshold": -1,
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(41_000).selectExpr("id", "if(id < 1000, -1, id div 25) AS key")
    pairs = join_tiled(df, df.toDF("other", "key"), ["key"])
    partition_sizes = sorted(
        row[1] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes) == 2_000_000
    assert partition_sizes[-1] < 3 * partition_sizes[len(partition_sizes) // 2]


def test_many_identical_large_groups_avoid_pairwise_join(spark):
    df = spark.range(14 * 1500)
    members = materialize(
        df.selectExpr("id div 1500 AS `group`", "id % 1500 AS item", "1 AS weight")
    )
    seeds = members.selectExpr("item AS seed", "`group`")
    assert (
        overlap._select_deferred_groups(
            seeds, compute_join_key_stats(seeds, members, ["group"]), DeferralConfig()
        ).count()
        == 14 * 1500
    )
    top_items = top_overlaps(
        seeds, members, 1, distinct_by=(F.col("seed"), F.col("item"))
    )
    assert_same_rows(
        top_items.groupBy("item", "score").count(), [(0, 14, 1499), (1, 14, 1)]
    )


def test_repartition_if_small_skips_source_with_many_partitions(spark):
    large_df = spark.range(0, 10**8, numPartitions=28)
    assert repartition_if_small(large_df) is large_df
    assert (
        repartition_if_small(spark.range(0, 10, numPartitions=1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_intersect_groups_returns_common_items(spark, groups, group_tables):
    _, members = groups
    requests = list(enumerate([[0], [0, 1], [2, 1, 0], [0, 5], [0, 99], []]))
    common_items = {
        seed: set.intersection(*(set(members.get(g, ())) for g in group_ids))
        for seed, group_ids in requests
        if group_ids
    }
    expected = [(seed, item) for seed in common_items for item in common_items[seed]]
    assert_same_rows(
        intersect_groups(
            make_df(spark, requests, "seed int, groups array<int>"), group_tables[1]
        ),
        expected,
    )


@pytest.mark.parametrize("k", [2, 40, None])
def test_intersect_groups_top_k_finds_matches_late_in_sort_order(
    spark, side_by_side, k
):
    members = {
        0: range(200),
        1: range(0, 400, 2),
        2: range(197, 600),
        3: [0, *range(199, 600)],
        4: [5, 700],
    }
    requests = list(
        enumerate([[0], [0, 1], [0, 2], [0, 3], [0, 1, 2], [0, 4], [1, 4], [0, 99]])
    )
    expected = []
    for seed, group_ids in requests:
        common_items = sorted(
            set.intersection(*(set(members.get(group, ())) for group in group_ids))
        )
        expected += [
            (seed, item, rank) for rank, item in enumerate(common_items[:k], start=1)
        ]

    def run_case(k):
        members_df = make_df(
            spark,
            [(group, item) for group in members for item in members[group]],
            "group int, item int",
        )
        return intersect_groups_top_k(
            make_df(spark, requests, "seed int, groups array<int>"), members_df, k
        ).collect()

    assert_same_rows(map(tuple, side_by_side(run_case)), expected)


@pytest.mark.parametrize(("threshold", "max_array"), [(0.5, 256), (0.5, 4), (0.3, 6)])
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, side_by_side, threshold, max_array
):
    rng = Random(5)
    cum_weights = list(accumulate(1 / rank for rank in range(1, 16)))
    sets = {
        i: set(rng.choices(range(15), cum_weights=cum_weights, k=rng.randint(1, 14)))
        for i in range(120)
    }
    elements = make_df(
        spark,
        [(i, element) for i in sets for element in sets[i]],
        "id int, element int",
    )
    expected = []
    for i in sets:
        candidates = [
            other for other in sets if other != i and len(sets[i] & sets[other]) >= 2
        ]
        jaccard = {
            other: len(sets[i] & sets[other]) / len(sets[i] | sets[other])
            for other in candidates
        }
        ranked = sorted(
            (other for other in jaccard if jaccard[other] >= threshold),
            key=lambda o: (-jaccard[o], o),
        )
        expected += [
            (i, other, jaccard[other], rank)
            for rank, other in enumerate(ranked[:3], start=1)
        ]
    actual = side_by_side(
        lambda threshold, max_array: find_similar_sets(
            elements, 3, threshold, max_array
        ).collect()
    )
    assert_same_rows(map(tuple, actual), expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(500, n) for n in range(501, 600)]
        + [(900, 900)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(151)),
        set(range(500, 600)),
        {900},
    ]


def test_join_within_one_edit_counts_code_points_and_excludes_transpositions(spark):
    texts = make_df(spark, [("cat",), ("ёж",), ("",), ("x" * 5000,)], "text string")
    words = make_df(
        spark,
        [(word,) for word in ("cat", "act", "cart", "at", "cut", "уж", "ё🎬ж", "a")],
        "word string",
    )
    expected = [
        ("cat", "cart"),
        ("cat", "at"),
        ("cat", "cut"),
        ("ёж", "уж"),
        ("ёж", "ё🎬ж"),
        ("", "a"),
    ]
    assert_same_rows(join_within_one_edit(texts, "text", words, "word"), expected)
