"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import join_skewed
from filmlake.sources.scratch import materialize, materialize_with_count

_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected ``edges`` ``(a, b)``.

    ``component`` is the ID of a representative node. Each iteration contracts every node into the
    node with the lowest hash within a few hops. This shrinks any graph by a constant factor, so the
    iteration count is logarithmic even for a long path graph, and each iteration is cheaper than the last.
    """
    contractions = []
    edge_count = None
    while edge_count != 0:
        node_mapping = materialize(_find_min_neighbors(edges, seed=len(contractions)))
        contractions.append(node_mapping)
        edges, edge_count = materialize_with_count(
            edges.join(node_mapping.toDF("a", "new_a"), "a")
            .join(node_mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )

    components = contractions.pop()
    for node_mapping in reversed(contractions):
        final_labels = components.toDF("component", "final")
        components = join_skewed(
            node_mapping, final_labels, "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def _find_min_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    endpoint = F.explode(F.array("a", "b")).alias("node")

    def get_min_label_per_node(labeled_edges: DataFrame) -> DataFrame:
        return (
            labeled_edges.select(endpoint, "lowest")
            .groupBy("node")
            .agg(F.min("lowest").alias("lowest"))
        )

    edge_label = F.least(
        *(
            F.struct(F.xxhash64(column, F.lit(seed)), F.col(column).alias("id"))
            for column in "ab"
        )
    )
    min_labels = get_min_label_per_node(edges.withColumn("lowest", edge_label))
    for _ in range(_HOPS - 1):
        min_labels = get_min_label_per_node(
            join_skewed(edges.select("a", "b", endpoint), min_labels, "node")
        )
    return min_labels.selectExpr("node", "lowest.id AS component")
