"""Reachability and shortest paths in the co-player network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.network.graph import label_groups
from filmlake.operators.combining import join_skewed, union_all
from filmlake.operators.components import connected_components
from filmlake.sources.scratch import materialize, materialize_with_count


def components(appearances: DataFrame) -> DataFrame:
    """Return each performer's connected component as ``(nconst, component, component_size)``.

    An edge from every cast member to one representative is enough to connect a title's cast.
    """
    representatives = appearances.groupBy("tconst").agg(F.min("nconst").alias("b"))
    edges = materialize(
        join_skewed(appearances, representatives, "tconst").selectExpr(
            "nconst AS a", "b"
        )
    )
    return label_groups(
        connected_components(edges).toDF("nconst", "component"), "component"
    )


def find_most_credited_performer(appearances: DataFrame) -> DataFrame:
    """Return the ``nconst`` with the most titles, breaking ties by lowest ID."""
    return (
        appearances.groupBy("nconst")
        .count()
        .orderBy(F.desc("count"), "nconst")
        .limit(1)
        .select("nconst")
    )


def distances(appearances: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(nconst, distance, via_nconst)`` from the nearest of ``sources``, using breadth-first search.

    ``via_nconst`` is the co-player with the lowest ID among those one hop closer to a source.
    Both ``distance`` and ``via_nconst`` are null for unreachable performers.
    """
    initial_frontier = sources.selectExpr(
        "nconst", "0 AS distance", "string(NULL) AS via_nconst"
    )
    frontier, frontier_size = materialize_with_count(initial_frontier)
    levels = [frontier]
    while frontier_size:
        frontier_titles = (
            appearances.join(frontier, "nconst")
            .groupBy("tconst")
            .agg(F.min("nconst").alias("via_nconst"))
        )
        frontier, frontier_size = materialize_with_count(
            join_skewed(appearances, frontier_titles, "tconst")
            .groupBy("nconst")
            .agg(
                F.lit(len(levels)).alias("distance"),
                F.min("via_nconst").alias("via_nconst"),
            )
            # An already visited neighbor of the frontier can only be in the current or previous level.
            .join(union_all(levels[-2:]), "nconst", "left_anti")
        )
        levels.append(frontier)
    return (
        appearances.select("nconst")
        .distinct()
        .join(union_all(levels), "nconst", "left")
    )


def estimate_neighborhood_sizes(
    appearances: DataFrame, precision: int = 11
) -> DataFrame:
    """Estimate the number of performers within one and two hops as ``(nconst, one_step, two_steps)``.

    Counts include the performer. Neighborhoods are propagated as HyperLogLog sketches (Boldi, Rosa and
    Vigna, WWW 2011), so the cost is linear in the number of appearances even with high-degree nodes.
    """

    def propagate_sketches(
        sketches: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        grouped = join_skewed(appearances, sketches, source_key).groupBy(target_key)
        return grouped.agg(F.hll_union_agg("sketch").alias("sketch"))

    cast_sketches = appearances.groupBy("tconst").agg(
        F.hll_sketch_agg("nconst", precision).alias("sketch")
    )
    one_hop_sketches = materialize(
        propagate_sketches(cast_sketches, "tconst", "nconst")
    )
    two_hop_sketches = propagate_sketches(
        propagate_sketches(one_hop_sketches, "nconst", "tconst"), "tconst", "nconst"
    )
    one_hop_counts, two_hop_counts = (
        sketches.select("nconst", F.hll_sketch_estimate("sketch").alias(name))
        for name, sketches in [
            ("one_step", one_hop_sketches),
            ("two_steps", two_hop_sketches),
        ]
    )
    return one_hop_counts.join(two_hop_counts, "nconst")
