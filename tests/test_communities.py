from collections import Counter
from random import Random

import pytest

from filmlake.network import communities
from filmlake.network.graph import build_indexed_graph
from tests.support import make_df


def test_best_moves_maximize_modularity_gain(spark, monkeypatch):
    monkeypatch.setattr(communities, "_FIRST_CHOICES", 1)
    rng = Random(3)
    casts = [rng.sample(range(60), rng.randint(2, 9)) for _ in range(70)]
    appearances = [
        (str(person), str(title)) for title, cast in enumerate(casts) for person in cast
    ]
    graph = build_indexed_graph(
        make_df(spark, appearances, "nconst string, tconst string")
    )
    initial_df = graph.people.selectExpr(
        "person", "strength", "least(int(nconst), 25) AS circle"
    )
    moves_df = communities._find_best_moves(
        graph, communities._evaluate_clustering(graph, initial_df)
    ).join(graph.people, "person")

    edges = [
        (person, neighbor)
        for cast in casts
        for person in cast
        for neighbor in cast
        if neighbor != person
    ]
    assignments = dict(moves_df.selectExpr("int(nconst)", "circle").collect())
    assert assignments.keys() == {person for person, _ in edges}
    for person, community in assignments.items():
        weights = Counter(min(dst, 25) for src, dst in edges if src == person)
        volumes = Counter(min(src, 25) for src, _ in edges if src != person)
        gains = {
            c: weights[c] - weights.total() * volumes[c] / len(edges)
            for c in {*weights, min(person, 25)}
        }
        assert gains[community] == pytest.approx(max(gains.values()))


def test_communities_with_equal_edge_weights_need_one_ranking_pass(spark, monkeypatch):
    calls = []
    original_top_overlaps = communities.top_overlaps
    monkeypatch.setattr(
        communities,
        "top_overlaps",
        lambda *args: calls.append(1) or original_top_overlaps(*args),
    )
    graph = build_indexed_graph(
        make_df(
            spark,
            [(str(person), "t") for person in range(40)],
            "nconst string, tconst string",
        )
    )
    initial_df = graph.people.selectExpr("person", "strength", "int(nconst) AS circle")
    moves_df = communities._find_best_moves(
        graph, communities._evaluate_clustering(graph, initial_df)
    )
    assert Counter(row.circle for row in moves_df.collect()) == {0: 39, 1: 1}
    assert len(calls) == 1
