"""Graph construction from appearances, and basic statistics such as cast sizes and degrees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.catalog.normalize import filter_acting_credits
from filmlake.operators.combining import join_skewed
from filmlake.operators.overlap import compute_union_sizes
from filmlake.sources.scratch import materialize, materialize_with_metrics


class IndexedGraph(NamedTuple):
    """The graph with integer ids, which are far cheaper for iterative algorithms to shuffle.

    ``people`` is ``(nconst, person, strength, titles)``, where ``strength`` is the weighted degree.
    ``ties`` is the bipartite edge list ``(person, title)``. Single-performer titles connect no performers and
    are excluded from both ``ties`` and ``titles``. ``mean_titles`` is averaged over non-isolated performers.
    """

    people: DataFrame
    ties: DataFrame
    total_strength: float
    mean_titles: float


def get_appearances(credits: DataFrame) -> DataFrame:
    """Return the distinct ``(nconst, tconst)`` pairs of the acting credits, materialized."""
    return materialize(
        filter_acting_credits(credits).select("nconst", "tconst").distinct()
    )


def compute_cast_sizes(appearances: DataFrame) -> DataFrame:
    """Return the number of performers per title as ``(tconst, cast_size)``."""
    return appearances.groupBy("tconst").agg(F.count("*").alias("cast_size"))


def build_indexed_graph(appearances: DataFrame) -> IndexedGraph:
    """Assign surrogate ids to performers and titles. The ids are arbitrary, and materialized to keep them stable."""
    surrogate_id = F.monotonically_increasing_id()
    with_cast_size = appearances.join(
        materialize(compute_cast_sizes(appearances).withColumn("title", surrogate_id)),
        "tconst",
    )
    people, metrics = materialize_with_metrics(
        with_cast_size.groupBy("nconst")
        .agg(
            F.expr("sum(cast_size - 1) AS strength"),
            F.expr("count_if(cast_size > 1) AS titles"),
        )
        .withColumn("person", surrogate_id),
        total_strength=F.sum(F.col("strength").cast("double")),
        mean_titles=F.expr("avg(nullif(titles, 0))"),
    )
    edges = materialize(
        with_cast_size.filter("cast_size > 1")
        .join(people, "nconst")
        .select("person", "title")
    )
    return IndexedGraph(
        people, edges, metrics["total_strength"] or 0, metrics["mean_titles"] or 1
    )


def compute_degrees(appearances: DataFrame, output_col: str) -> DataFrame:
    """Return each performer's exact number of distinct co-stars as ``(nconst, <output_col>)``."""
    seeds = appearances.selectExpr("nconst AS seed", "tconst AS `group`")
    members = appearances.selectExpr("tconst AS `group`", "nconst AS item")
    return compute_union_sizes(seeds, members).selectExpr(
        "seed AS nconst", f"size - 1 AS {output_col}"
    )


def label_groups(membership: DataFrame, group_col: str) -> DataFrame:
    """Relabel each group in ``(nconst, <group_col>)`` with its lowest ``nconst`` and add ``<group_col>_size``."""
    membership = materialize(
        membership.select("nconst", F.col(group_col).alias("label"))
    )
    groups = membership.groupBy("label").agg(
        F.min("nconst").alias(group_col), F.count("*").alias(f"{group_col}_size")
    )
    return join_skewed(membership, groups, "label").drop("label")
