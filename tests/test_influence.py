from random import Random

import numpy as np
import pytest

from filmlake.network import influence
from tests.support import make_df


def test_influence_matches_exact_pagerank_across_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(influence, "_TIES_PER_BLOCK", 20)
    rng = Random(4)
    casts = [rng.sample(range(30), rng.randint(2, 6)) for _ in range(50)]
    rows = [
        (str(person), str(title)) for title, cast in enumerate(casts) for person in cast
    ]
    scores_df = influence.influence(
        make_df(spark, rows, "nconst string, tconst string")
    )

    adjacency = np.zeros((30, 30))
    for cast in casts:
        adjacency[np.ix_(cast, cast)] += 1 - np.eye(len(cast))
    exact_pagerank = np.linalg.solve(
        np.eye(30) - 0.85 * adjacency / adjacency.sum(axis=0).clip(1), np.full(30, 0.15)
    )
    expected = {person: exact_pagerank[int(person)] for person, _ in rows}
    assert dict(scores_df.select("nconst", "influence").collect()) == pytest.approx(
        expected, rel=0.009
    )
