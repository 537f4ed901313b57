"""Compare the graph algorithms with brute-force implementations on an in-memory reference graph."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from filmlake.network import paths, queries
from filmlake.network.communities import communities
from filmlake.network.core import core
from filmlake.network.influence import influence
from filmlake.plain_sql import load_plain_sql
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, write_tables


class ReferenceGraph:
    def __init__(self, data_dir):
        casts = run_sql(
            data_dir,
            f"SELECT list(DISTINCT nconst) FROM ({load_plain_sql('cast_credits')}) GROUP BY tconst",
        )
        self.titles = Counter()
        self.links = defaultdict(Counter)
        for (cast,) in casts.fetchall():
            self.titles.update(cast)
            for src, dst in permutations(cast, 2):
                self.links[src][dst] += 1
        self.nodes = sorted(self.titles)

    def distances(self, source):
        distance_by_node, queue = {source: 0}, [source]
        for node in queue:
            for neighbor in self.links[node].keys() - distance_by_node.keys():
                distance_by_node[neighbor] = distance_by_node[node] + 1
                queue.append(neighbor)
        return distance_by_node

    def components(self):
        component_by_node = {}
        for node in self.nodes:
            if node not in component_by_node:
                members = self.distances(node)
                component_by_node |= dict.fromkeys(members, (node, len(members)))
        return component_by_node


def check_distances(graph, rows):
    distances = graph.distances(min(graph.nodes, key=lambda node: -graph.titles[node]))
    predecessors = {
        n: min(
            (
                neighbor
                for neighbor in graph.links[n]
                if distances[neighbor] < distances[n]
            ),
            default=None,
        )
        for n in distances
    }
    assert_same_rows(
        rows,
        [(node, distances.get(node), predecessors.get(node)) for node in graph.nodes],
    )


def check_components(graph, rows):
    assert_same_rows(
        rows, [(node, *component) for node, component in graph.components().items()]
    )


def check_core(graph, rows):
    members = set(graph.nodes)
    while low_degree_nodes := {
        node for node in members if len(graph.links[node].keys() & members) < 8
    }:
        members -= low_degree_nodes
    assert members
    assert_same_rows(
        rows,
        [
            (n, len(graph.links[n].keys() & members), len(graph.links[n]))
            for n in members
        ],
    )


def check_influence(graph, rows):
    pagerank = dict.fromkeys(graph.nodes, 1.0)
    for _ in range(80):
        contributions = {
            node: pagerank[node] / (graph.links[node].total() or 1) for node in pagerank
        }
        pagerank = {
            n: 0.15
            + 0.85
            * sum(
                contributions[neighbor] * weight
                for neighbor, weight in graph.links[n].items()
            )
            for n in pagerank
        }
    assert sorted(rows) == [
        (n, len(graph.links[n]), pytest.approx(pagerank[n], rel=0.009))
        for n in graph.nodes
    ]


def check_reach(graph, rows):
    assert sorted(row[0] for row in rows) == graph.nodes
    for node, one_hop_reach, two_hop_reach in rows:
        neighborhood = {node, *graph.links[node]}
        assert one_hop_reach == pytest.approx(len(neighborhood), rel=0.1, abs=1)
        assert two_hop_reach == pytest.approx(
            len(
                neighborhood.union(
                    *(graph.links[neighbor] for neighbor in neighborhood)
                )
            ),
            rel=0.1,
            abs=1,
        )


def check_communities(graph, rows):
    assert sorted(row[0] for row in rows) == graph.nodes
    members_by_community = defaultdict(set)
    component_by_node = graph.components()
    for node, label, size in rows:
        members_by_community[label, size].add(node)
    total_weight = sum(edge_weights.total() for edge_weights in graph.links.values())
    modularity = 0
    for (label, size), members in members_by_community.items():
        assert (label, size) == (min(members), len(members))
        assert len({component_by_node[node] for node in members}) == 1
        internal_weight = sum(
            weight
            for node in members
            for neighbor, weight in graph.links[node].items()
            if neighbor in members
        )
        modularity += (
            internal_weight / total_weight
            - (sum(graph.links[node].total() for node in members) / total_weight) ** 2
        )
    assert modularity > 0.45


CHECKS = {
    "co_player_influence": check_influence,
    "co_player_core": check_core,
    "co_player_communities": check_communities,
    "co_player_components": check_components,
    "degrees_of_separation": check_distances,
    "approx_co_player_reach": check_reach,
}


@pytest.fixture(scope="module")
def shapes_dir(spark, tmp_path_factory):
    """Write source tables for a graph with edge-case topologies.

    The graph has a large clique with a path attached, a chain of overlapping casts that k-core peeling
    removes from the ends inward, a k-core built from two-person casts, and an isolated node.
    """
    casts = [
        [f"crowd{i}" for i in range(12)],
        ["crowd0", "tail0"],
        ["loner"],
        ["loner", "unknown"],
    ]
    casts += [[f"tail{i}", f"tail{i + 1}"] for i in range(6)] + [
        ["crowd1", "crowd2"]
    ] * 9
    casts += [[f"band{i + j}" for j in range(5)] for i in range(30)]
    casts += [[f"pair{i}", f"pair{j}"] for i in range(9) for j in range(i)]
    credits = [
        (f"t{i}", None, person, "actor", None)
        for i, cast in enumerate(casts)
        for person in cast
    ]
    names = [
        {"nconst": person} for person in {credit[2] for credit in credits} - {"unknown"}
    ]
    credits += [
        *credits[:5],
        ("t0", 1, "loner", "director", None),
        ("t0", 1, "band0", None, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        {"title_principals": credits, "name_basics": names},
    )


@pytest.mark.parametrize("data", ["sample", "shapes"])
@pytest.mark.parametrize("name", CHECKS)
def test_job_matches_brute_force(
    spark, sample_dir, shapes_dir, side_by_side, name, data
):
    data_dirs = {"sample": sample_dir, "shapes": shapes_dir}
    rows = side_by_side(
        lambda name, data: collect_rows(getattr(queries, name)(spark, data_dirs[data]))
    )
    CHECKS[name](ReferenceGraph(data_dirs[data]), rows)


@pytest.mark.parametrize(
    ("algorithm", "expected"),
    [
        (paths.components, [("a", "a", 1), ("b", "b", 1)]),
        (communities, [("a", "a", 1), ("b", "b", 1)]),
        (influence, [("a", 0, 0.15), ("b", 0, 0.15)]),
        (core, []),
    ],
)
def test_handles_graph_without_edges(spark, side_by_side, algorithm, expected):
    appearances_df = make_df(
        spark, [("a", "t1"), ("b", "t2")], "nconst string, tconst string"
    )
    side_by_side(
        lambda algorithm, expected: assert_same_rows(
            algorithm(appearances_df), expected
        )
    )
