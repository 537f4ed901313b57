"""The k-core of the co-star graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.network.graph import compute_cast_sizes
from filmlake.operators.combining import (
    broadcast_if_small,
    flag_key_exists,
    join_skewed,
    union_all,
)
from filmlake.operators.overlap import build_disjoint_cover
from filmlake.sources.scratch import materialize, materialize_with_metrics

MIN_DEGREE = 8


def core(appearances: DataFrame, min_links: int = MIN_DEGREE) -> DataFrame:
    """Return ``(nconst, core_links, all_links)`` for the largest subgraph whose degrees are all at least ``min_links``."""
    flagged = materialize(
        flag_key_exists(
            appearances, _find_core_members(appearances, min_links), "nconst", "in_core"
        )
    )
    parts, part_members = build_disjoint_cover(
        flagged.filter("in_core").selectExpr("nconst AS seed", "tconst AS `group`"),
        flagged.selectExpr("tconst AS `group`", "struct(nconst, in_core) AS item"),
    )
    counts = part_members.groupBy("part").agg(
        F.count_if("item.in_core").alias("inside"), F.count("*").alias("all")
    )
    return (
        join_skewed(parts, counts, "part")
        .groupBy(F.col("seed").alias("nconst"))
        .agg(
            (F.sum("inside") - 1).alias("core_links"),
            (F.sum("all") - 1).alias("all_links"),
        )
    )


def _find_core_members(appearances: DataFrame, min_links: int) -> DataFrame:
    """Return the k-core members by iteratively removing performers with a degree below ``min_links``.

    A cast larger than ``min_links`` is a clique that lies entirely in the core. All other performers
    have only smaller casts, so their edges can be materialized: fewer than ``min_links`` per appearance.
    Each iteration updates degrees using only the edges to the performers just removed.
    """
    large_casts = compute_cast_sizes(appearances).filter(F.col("cast_size") > min_links)
    guaranteed_members = materialize(
        join_skewed(appearances, large_casts, "tconst", "left_semi")
        .select("nconst")
        .distinct()
    )
    edges = materialize(
        appearances.join(guaranteed_members, "nconst", "left_anti")
        .join(appearances.withColumnRenamed("nconst", "other"), "tconst")
        .filter("nconst != other")
        .select("nconst", "other")
        .distinct()
    )
    below_min_degree = F.col("count") < min_links
    degrees = edges.groupBy("nconst").count()
    while True:
        degrees, metrics = materialize_with_metrics(
            degrees, peeled=F.count_if(below_min_degree)
        )
        if not metrics["peeled"]:
            return degrees.select("nconst").union(guaranteed_members)
        removed = broadcast_if_small(
            degrees.filter(below_min_degree).selectExpr("nconst AS other"),
            metrics["peeled"],
        )
        degrees = (
            union_all(
                [
                    degrees.filter(~below_min_degree),
                    edges.join(removed, "other", "left_semi"),
                ]
            )
            .groupBy("nconst")
            .agg((F.sum("count") - F.count("other")).alias("count"))
            .filter("count IS NOT NULL")
        )
