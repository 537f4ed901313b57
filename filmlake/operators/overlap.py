"""Exact co-occurrence without a quadratic join on large groups.

Many rankings follow the same pattern. A *seed* references some *groups*, groups contain *items*, and
an item's score is the sum of its weights in the seed's groups. Examples are a performer, their titles
and the casts, or a query, its keywords and the matching titles. The operators take two tables:

* ``seeds``: distinct ``(seed, group)`` rows.
* ``members``: ``(group, item, weight)``, one row per group and item, with non-negative weights.

Both are read several times, so pass materialized tables or plain scans.

A join emits a group's members once for each of its seeds, which is quadratic for a hot group. Each
seed therefore *expands* only its small groups and *defers* the large ones. Sorted by descending size,
its deferred groups form a path, and each prefix of that path is a *chain*. The contribution of a
chain's last group is computed once and shared by all seeds with that chain. The largest group ends
only one chain, the second largest at most two, and so on. A large group that is expanded anyway is
distributed across many tasks.

A ranking defers groups only when the join output far exceeds the input row count. Below that it is
cheaper to aggregate the pairs within tasks, as ``filmlake.operators.products`` does.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.combining import (
    MAX_BROADCAST_KEYS,
    semi_join,
    join_skewed,
    union_all,
)
from filmlake.operators.pairing import JoinKeyStats, join_tiled, compute_join_key_stats
from filmlake.operators.parallel import repartition_by_source_size
from filmlake.operators.products import best_sums, worth_multiplying
from filmlake.operators.ranking import top_k
from filmlake.operators.scans import with_running_aggregates, running_sum, running_xor
from filmlake.sources.scratch import materialize, materialize_with_metrics

# Number of members probed per requested item in a seed's first pass.
_INITIAL_PROBE_SIZE = 8


@dataclass(frozen=True)
class DeferralConfig:
    """Thresholds for deferring groups. They affect the query plan, never the result."""

    large_group: int = 200
    # A seed can always defer this many groups, and more while the number of seeds sharing the chain exceeds its length.
    groups_per_seed: int = 12
    # The extra stages pay off only if some group would produce more pairs than this.
    min_pairs: int = 2_000_000
    # The total pair count must also exceed this many pairs per row of the two input tables.
    pairs_per_row: int = 0


class DisjointCover(NamedTuple):
    """Each seed's items split into disjoint parts: ``parts`` is ``(seed, part)``, ``items`` is ``(part, item)``."""

    parts: DataFrame
    items: DataFrame


def top_overlaps(
    seeds: DataFrame,
    members: DataFrame,
    k: int | None,
    *,
    distinct_by: tuple[Column, Column] | None = None,
    decimals: int | None = None,
    deferral: DeferralConfig = DeferralConfig(pairs_per_row=500),
    clustered: bool = False,
) -> DataFrame:
    """Return each seed's top ``k`` items as ``(seed, item, score, place)``, by descending score, then item.

    To break ties by name, make the item a struct with the name as its first field. ``distinct_by`` is
    a ``(seed label, item label)`` pair; items with the same label as the seed are excluded. ``decimals``
    rounds scores before comparing them. ``clustered`` indicates that each group's rows are contiguous
    in both tables, which saves one shuffle per table and never changes the result.
    """
    score = F.col("score") if decimals is None else F.round("score", decimals)
    order_by = [score.desc(), "item"]

    def select_top_items(scores: DataFrame) -> DataFrame:
        eligible = (
            scores
            if distinct_by is None
            else scores.filter(distinct_by[0] != distinct_by[1])
        )
        return top_k(eligible, ["seed"], order_by, k)

    def select_candidates(scores: DataFrame, key: str) -> DataFrame:
        if distinct_by is None:
            return top_k(scores, [key], order_by, k)
        # Keeping at most k per label and 2k overall preserves the top k, whichever label a seed excludes.
        top_per_label = top_k(
            scores.withColumn("_label", distinct_by[1]), [key, "_label"], order_by, k
        )
        return top_k(top_per_label, [key], order_by, 2 * k)

    key_stats = compute_join_key_stats(seeds, members, ["group"])
    deferred = (
        None if k is None else _select_deferred_groups(seeds, key_stats, deferral)
    )
    if (
        k is not None
        and deferred is None
        and worth_multiplying(seeds, members, key_stats)
    ):
        max_excluded = (
            0 if distinct_by is None else _count_max_excluded(members, distinct_by[1])
        )
        return select_top_items(
            best_sums(seeds, members, key_stats, k + max_excluded, decimals, clustered)
        )
    expanded_scores = (
        _expand_non_deferred_groups(seeds, members, key_stats, deferred)
        .groupBy("seed", "item")
        .agg(F.sum("weight").alias("score"))
    )
    if deferred is None:
        return select_top_items(expanded_scores)

    deferred_members = materialize(semi_join(members, deferred, "group"))
    exact_scores = (
        _lookup_deferred_weights(expanded_scores, deferred, deferred_members)
        .groupBy("seed", "item")
        .agg(F.expr("max(score) + coalesce(sum(weight), 0)").alias("score"))
    )
    # An item that is in none of a seed's expanded groups gets its full score from the chain ending
    # with the smallest group that contains it. If it is not among that chain's candidates, enough
    # other items outrank it for every seed with that chain.
    single_group_scores = deferred_members.withColumnRenamed("weight", "score")
    multi_group_scores = (
        _find_earlier_group_overlaps(deferred, deferred_members)
        .groupBy("chain", "item")
        .agg((F.max("weight") + F.sum("earlier_weight")).alias("score"))
    )
    candidate_dfs = [
        join_skewed(deferred, select_candidates(scores, key), key).select(
            exact_scores.columns
        )
        for scores, key in [
            (single_group_scores, "group"),
            (multi_group_scores, "chain"),
        ]
    ]
    return select_top_items(
        union_all([select_top_items(exact_scores), *candidate_dfs])
        .groupBy("seed", "item")
        .agg(F.max("score").alias("score"))
    )


def build_disjoint_cover(
    seeds: DataFrame, members: DataFrame, deferral: DeferralConfig = DeferralConfig()
) -> DisjointCover:
    """Split the distinct items of each seed's groups into disjoint parts, sharing large parts across seeds.

    Any additive aggregate over items can be computed once per part and then summed per seed.
    """
    members = members.select("group", "item", F.lit(1).alias("weight"))
    key_stats = compute_join_key_stats(seeds, members, ["group"])
    deferred = _select_deferred_groups(seeds, key_stats, deferral)
    seed_items = (
        _expand_non_deferred_groups(seeds, members, key_stats, deferred)
        .select("seed", "item")
        .distinct()
    )
    if deferred is None:
        return DisjointCover(
            seeds.selectExpr("seed", "seed AS part").distinct(),
            seed_items.toDF("part", "item"),
        )

    deferred_members = materialize(semi_join(members, deferred, "group"))
    match_counts = (
        _lookup_deferred_weights(seed_items, deferred, deferred_members)
        .groupBy("seed", "item")
        .agg(F.count("weight").alias("found"))
    )
    seed_items = match_counts.filter("found = 0")
    chain_items = join_skewed(
        deferred_members, deferred.select("chain", "group").distinct(), "group"
    ).join(
        _find_earlier_group_overlaps(deferred, deferred_members),
        ["chain", "item"],
        "left_anti",
    )
    items = union_all(
        [
            seed_items.withColumnRenamed("seed", "owner"),
            chain_items.select("chain", "item"),
        ]
    )
    seed_parts = seeds.selectExpr("seed", "seed AS owner").distinct()
    parts = union_all([seed_parts, deferred.select("seed", "chain")])
    part_key = F.struct("owner", "chain").alias("part")
    return DisjointCover(parts.select("seed", part_key), items.select(part_key, "item"))


def compute_union_sizes(
    seeds: DataFrame, members: DataFrame, deferral: DeferralConfig = DeferralConfig()
) -> DataFrame:
    """Return the exact distinct item count across each seed's groups as ``(seed, size)``."""
    parts, items = build_disjoint_cover(seeds, members, deferral)
    part_sizes = join_skewed(parts, items.groupBy("part").count(), "part")
    return part_sizes.groupBy("seed").agg(F.sum("count").alias("size"))


def intersect_groups(seed_groups: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(seed, item)`` for the items that belong to all of a seed's groups.

    ``seed_groups`` is ``(seed, groups)``, one row per seed with an array of distinct groups. Only a
    seed's smallest group is expanded. Its members are filtered map-side against each item's own group
    array if ``seed_groups`` is small enough to broadcast, and with a semi join otherwise. ``members``
    is read once and may contain duplicates.
    """
    grouped_by_item = repartition_by_source_size(
        members.select("group", "item"), "item"
    ).groupBy("item")
    memberships = materialize(
        grouped_by_item.agg(F.collect_set("group").alias("held"))
    ).withColumn("group", F.explode("held"))
    smallest_groups, key_count = _find_smallest_groups(seed_groups, memberships)
    if key_count > MAX_BROADCAST_KEYS:
        return _filter_by_other_groups(
            join_skewed(memberships.drop("held"), smallest_groups, "group"),
            memberships.drop("held"),
        )
    in_other_groups = (
        "forall(others, other -> item IS NOT NULL AND array_contains(held, other))"
    )
    return (
        memberships.join(F.broadcast(smallest_groups), "group")
        .filter(in_other_groups)
        .select("seed", "item")
    )


def intersect_groups_top_k(
    seed_groups: DataFrame, members: DataFrame, k: int | None
) -> DataFrame:
    """Return each seed's first ``k`` items from ``intersect_groups``, with their rank in ``place``.

    Probes the first members of a seed's smallest group, and falls back to the whole group only if
    that yields too few matches.
    """
    if k is None:
        return top_k(intersect_groups(seed_groups, members), ["seed"], ["item"], k)
    smallest_groups, _ = _find_smallest_groups(seed_groups, members)
    probe_members = top_k(members, ["group"], ["item"], _INITIAL_PROBE_SIZE * k)
    candidates = join_skewed(probe_members, smallest_groups, "group").filter(
        f"size(others) > 0 OR place <= {k}"
    )
    probe_matches = materialize(
        top_k(_filter_by_other_groups(candidates, members), ["seed"], ["item"], k)
    )
    complete_seeds = probe_matches.filter(F.col("place") == k)
    incomplete_seeds = materialize(
        smallest_groups.filter(F.col("count") > _INITIAL_PROBE_SIZE * k).join(
            complete_seeds, "seed", "left_anti"
        )
    )
    fallback_matches = top_k(
        _filter_by_other_groups(
            join_skewed(members, incomplete_seeds, "group"), members
        ),
        ["seed"],
        ["item"],
        k,
    )
    return probe_matches.join(incomplete_seeds, "seed", "left_anti").unionByName(
        fallback_matches
    )


def _count_max_excluded(members: DataFrame, label: Column) -> int:
    """Return the most items a seed can exclude: those with the most frequent label plus those with a null label."""
    label_counts = (
        members.select("item").distinct().groupBy(label.alias("label")).count()
    )
    max_excluded_df = label_counts.selectExpr(
        "max(if(label IS NULL, 0, count)) + max(if(label IS NULL, count, 0))"
    )
    return max_excluded_df.first()[0]


def _find_smallest_groups(
    seed_groups: DataFrame, members: DataFrame
) -> tuple[DataFrame, int]:
    """Return each seed's smallest group and its size as ``(seed, group, count, others)``.

    Seeds with an empty group are dropped. Also returns the total number of seed and group keys in the result.
    """
    smallest_groups, metrics = materialize_with_metrics(
        join_skewed(
            seed_groups.withColumn("group", F.explode("groups")),
            members.groupBy("group").count(),
            "group",
        )
        .groupBy("seed", "groups")
        .agg(
            F.min(F.struct("count", "group")).alias("smallest"),
            F.count("*").alias("found"),
        )
        .filter("found = size(groups)")
        .select(
            "seed",
            "smallest.*",
            F.array_except("groups", F.array("smallest.group")).alias("others"),
        ),
        keys=F.sum(F.size("others") + 2),
    )
    return smallest_groups, metrics["keys"] or 0


def _filter_by_other_groups(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(seed, item)`` for the candidates that also belong to every group in ``others``."""
    matches = (
        candidates.selectExpr(
            "seed", "item", "size(others) AS needed", "explode(others) AS `group`"
        )
        .join(members, ["group", "item"], "left_semi")
        .groupBy("seed", "item", "needed")
        .count()
        .filter("count = needed")
    )
    return (
        candidates.filter("size(others) = 0")
        .select("seed", "item")
        .union(matches.select("seed", "item"))
    )


def _select_deferred_groups(
    seeds: DataFrame, key_stats: JoinKeyStats, deferral: DeferralConfig
) -> DataFrame | None:
    """Return ``(seed, group, chain, earlier)`` for each deferred group, or None if deferral is not worth the cost."""
    input_row_count = key_stats.left_rows + key_stats.right_rows
    if (
        key_stats.most_pairs <= deferral.min_pairs
        or key_stats.pairs <= deferral.pairs_per_row * input_row_count
    ):
        return None
    group_sizes = join_skewed(
        seeds, key_stats.rows.selectExpr("`group`", "right_rows AS size"), "group"
    )
    is_large = F.col("size") > deferral.large_group
    expanded_counts = (
        group_sizes.filter(~is_large).groupBy("seed").agg(F.sum("size").alias("listed"))
    )
    prefix_hashes = {
        half: running_xor(F.xxhash64(F.lit(half), "group")) for half in ("low", "high")
    }
    chains = with_running_aggregates(
        group_sizes.filter(is_large),
        ["seed"],
        [F.desc("size"), "group"],
        place=running_sum(F.lit(1)),
        **prefix_hashes,
    )
    chains = chains.withColumn("chain", F.struct(*prefix_hashes))
    chain_seed_counts = (
        chains.filter(F.col("place") > deferral.groups_per_seed)
        .groupBy("chain")
        .agg(F.count("*").alias("sharers"))
    )
    return materialize(
        join_skewed(chains, chain_seed_counts, "chain", "left")
        .filter(f"place <= {deferral.groups_per_seed} OR place < sharers")
        .join(expanded_counts, "seed", "left")
        # Every expanded item is looked up in every deferred group, so only defer groups larger than the expanded item count.
        .filter("size > coalesce(listed, 0)")
        .withColumn(
            "path",
            F.collect_list("group").over(Window.partitionBy("seed").orderBy("place")),
        )
        .selectExpr(
            "seed", "`group`", "chain", "slice(path, 1, size(path) - 1) AS earlier"
        )
    )


def _expand_non_deferred_groups(
    seeds: DataFrame,
    members: DataFrame,
    key_stats: JoinKeyStats,
    deferred: DataFrame | None,
) -> DataFrame:
    """Join each seed to the members of its non-deferred groups."""
    if deferred is None:
        return join_tiled(seeds, members, ["group"], key_stats)
    return join_tiled(
        seeds.join(deferred, ["seed", "group"], "left_anti"), members, ["group"]
    )


def _lookup_deferred_weights(
    pairs: DataFrame, deferred: DataFrame, members: DataFrame
) -> DataFrame:
    """Join each ``(seed, item)`` to its ``weight`` in each of the seed's deferred groups, or null if it has none."""
    probes = join_skewed(pairs, deferred.select("seed", "group"), "seed", "left")
    return join_skewed(probes, members, ["group", "item"], "left")


def _find_earlier_group_overlaps(deferred: DataFrame, members: DataFrame) -> DataFrame:
    """Return the items of each chain's last group, once per earlier group in the chain that also contains them."""
    group_pairs = deferred.select(
        "chain", "group", F.explode("earlier").alias("earlier")
    ).distinct()
    earlier_members = members.selectExpr(
        "`group` AS earlier", "item", "weight AS earlier_weight"
    )
    common_items = join_skewed(
        members, group_pairs.select("group", "earlier").distinct(), "group"
    ).join(earlier_members, ["earlier", "item"])
    chain_overlaps = join_skewed(common_items, group_pairs, ["group", "earlier"])
    return chain_overlaps.select("chain", "item", "weight", "earlier_weight")
