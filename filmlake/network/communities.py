"""Circles of performers, by label propagation that climbs modularity (Barber and Clark, 2009)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.network.graph import NumberedGraph, named_groups, numbered
from filmlake.operators.combining import among, join_skewed, union_all
from filmlake.operators.overlap import top_overlaps
from filmlake.operators.parallel import run_together
from filmlake.operators.ranking import top_k
from filmlake.sources.scratch import materialize, materialize_measured

_FIRST_CHOICES = 3
_WIDENING = 16
# Someone with this share of all links would draw everyone into one circle, so founds none.
_HUB_SHARE = 0.05


class _Split(NamedTuple):
    """``circles`` is ``(person, strength, circle)``; the other two sum it up per title and per circle."""

    circles: DataFrame
    heads: DataFrame
    volumes: DataFrame
    modularity: float


def communities(appearances: DataFrame, min_gain: float = 0.04) -> DataFrame:
    """``(nconst, community, community_size)``; a community is named after its lowest ``nconst``.

    In each step everyone moves to the neighbouring circle that raises modularity most, until a step
    improves it by less than the fraction ``min_gain``. Circles spread only along links, so none
    spans two components.
    """
    graph = numbered(appearances)
    if not graph.total_strength:
        return named_groups(
            graph.people.selectExpr("nconst", "nconst AS community"), "community"
        )
    best = _measured(graph, _around_leads(graph))
    worthwhile = True
    while worthwhile:
        moved = _measured(graph, _best_moves(graph, best))
        worthwhile = moved.modularity - best.modularity > min_gain * abs(
            best.modularity
        )
        best = max(best, moved, key=lambda split: split.modularity)
    membership = graph.people.join(best.circles, "person", "left")
    return named_groups(
        membership.selectExpr("nconst", "coalesce(circle, nconst) AS community"),
        "community",
    )


def _around_leads(graph: NumberedGraph) -> DataFrame:
    """Start everyone with the best-connected cast member whom they meet in the most titles."""
    standing = F.when(
        F.col("strength") < _HUB_SHARE * graph.total_strength, F.col("strength")
    ).otherwise(0)
    ranked = graph.ties.join(
        graph.people.select("person", "nconst", standing.alias("standing")), "person"
    )
    leads = top_k(ranked, ["title"], [F.desc("standing"), "nconst"], 1).select(
        "title", "standing", "nconst"
    )
    met = (
        join_skewed(graph.ties, leads, "title")
        .groupBy("person", "standing", "nconst")
        .count()
    )
    chosen = top_k(met, ["person"], [F.desc("count"), F.desc("standing"), "nconst"], 1)
    return chosen.selectExpr("person", "nconst AS circle").join(
        graph.people.select("person", "strength"), "person"
    )


def _measured(graph: NumberedGraph, circles: DataFrame) -> _Split:
    circles = materialize(circles)
    (heads, links), (volumes, chance) = run_together(
        circles.sparkSession,
        lambda: materialize_measured(
            graph.ties.join(circles, "person").groupBy("title", "circle").count(),
            inside=F.expr("sum(double(count) * (count - 1))"),
        ),
        lambda: materialize_measured(
            circles.groupBy("circle").agg(
                (F.sum("strength") / graph.total_strength).alias("volume")
            ),
            inside=F.expr("sum(volume * volume)"),
        ),
    )
    return _Split(
        circles,
        heads,
        volumes,
        links["inside"] / graph.total_strength - chance["inside"],
    )


def _best_moves(graph: NumberedGraph, split: _Split) -> DataFrame:
    """``(person, strength, circle)``: everyone's circle of the highest gain, which may be their own.

    No circle gains more than the links into it. So circles are tried in the order of those links, and
    among equals the smallest first, as it gains most. Only someone whose best gain could be beaten with
    one link less than the last other circle tried has to look further.
    """
    undecided = graph.people.select("person", "titles").join(
        split.circles.withColumnRenamed("circle", "own"), "person"
    )
    at_home = join_skewed(
        graph.ties.join(split.circles, "person"), split.heads, ["title", "circle"]
    )
    links_at_home = at_home.groupBy("person", "circle").agg(
        F.sum("count").alias("score")
    )
    staying = materialize(join_skewed(links_at_home, split.volumes, "circle"))
    sized = join_skewed(split.heads, split.volumes, "circle")
    heads = materialize(
        sized.selectExpr(
            "title AS `group`", "struct(volume, circle) AS item", "count AS weight"
        )
    )
    # In their own circle a performer is counted once per title and in the volume; take that out.
    own = (F.col("circle") == F.col("own")).cast("int")
    others_volume = F.col("volume") - own * F.col("strength") / graph.total_strength
    gain = F.col("score") - own * F.col("titles") - F.col("strength") * others_volume
    fewest_links = F.min(F.when(F.col("circle") != F.col("own"), F.col("score")))
    beatable = F.coalesce(fewest_links - 1 > F.max(gain), F.lit(True))

    moves = []
    ties = graph.ties
    depth = _FIRST_CHOICES
    while True:
        nearest = top_overlaps(ties.toDF("seed", "group"), heads, depth)
        choices = union_all(
            [nearest.selectExpr("seed AS person", "item.*", "score", "place"), staying]
        )
        best, measured = materialize_measured(
            choices.join(undecided, "person")
            .groupBy(undecided.columns)
            .agg(
                F.min(F.struct(-gain, "circle"))["circle"].alias("circle"),
                (F.max("place").eqNullSafe(depth) & beatable).alias("open"),
            ),
            open=F.count_if("open"),
        )
        moves.append(best.filter("NOT open").select("person", "strength", "circle"))
        if not measured["open"]:
            return union_all(moves)
        undecided = best.filter("open").select(undecided.columns)
        ties = materialize(among(ties, undecided, "person"))
        depth = depth * _WIDENING
        heads = materialize(among(heads, ties.toDF("seed", "group"), "group"))
