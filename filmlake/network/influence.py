"""Weighted PageRank of performers.

Performers are hash-partitioned into *blocks*, each stored as one row of arrays, and titles into
*shards*. In each iteration the blocks and shards exchange arrays of values, which shuffles far less
data than a join on the performer-title edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.network.graph import IndexedGraph, compute_degrees, build_indexed_graph
from filmlake.operators.parallel import repartition_by_keys
from filmlake.sources.scratch import materialize, materialize_with_metrics

DAMPING_FACTOR = 0.85
BASE_RANK = 0.15

_MAX_ITERATIONS = 200
_TIES_PER_BLOCK = 200_000
_BLOCKS_PER_SHARD = 4

# ``ties`` concatenates the title IDs of all performers in the block; every other array has one element per performer.
_STATIC_SCHEMA = (
    "block int, strength array<bigint>, titles array<int>, ties array<bigint>"
)
_ITERATION_SCHEMA = "value array<double>, previous array<double>, next array<double>, excess double, leverage double"


def influence(appearances: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Return ``(nconst, co_player_count, influence)`` with a relative error of at most ``tolerance``.

    ``influence(v) = BASE_RANK + DAMPING_FACTOR * sum(influence(u) * weight(u, v) / strength(u))``.

    Convergence is based on a proven error bound rather than a fixed iteration count. If no residual
    exceeds ``a * BASE_RANK + b * strength``, no error exceeds ``a * influence + b * strength / BASE_RANK``,
    because the system's inverse is non-negative and maps ``BASE_RANK`` to the influences and the
    strengths to ``strength / BASE_RANK``. Each of the two terms gets half of the tolerance.
    """
    graph = build_indexed_graph(appearances)
    num_blocks = max(ceil(graph.ties.count() / _TIES_PER_BLOCK), 1)
    state = initial_state = materialize(_init_state(graph, num_blocks))
    for extrapolation_factor in islice(_chebyshev_factors(), _MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            _compute_next_state(state, num_blocks, extrapolation_factor, tolerance),
            excess=F.max("excess"),
            leverage=F.max("leverage"),
        )
        if (metrics["excess"] or 0) * (
            metrics["leverage"] or 0
        ) <= BASE_RANK * tolerance / 2:
            break
    else:
        raise RuntimeError(f"Influence did not converge in {_MAX_ITERATIONS} steps")
    ranks = (
        initial_state.select("block", "person")
        .join(state, "block")
        .select(F.inline(F.arrays_zip("person", "next")))
    )
    return (
        graph.people.join(ranks.hint("merge"), "person", "left")
        .join(compute_degrees(appearances, "co_player_count"), "nconst")
        .select(
            "nconst",
            "co_player_count",
            F.coalesce("next", F.lit(BASE_RANK)).alias("influence"),
        )
    )


def _init_state(graph: IndexedGraph, num_blocks: int) -> DataFrame:
    """Group the connected performers into blocks and set ``value`` to an initial rank estimate."""
    # Influence is roughly proportional to the number of titles, and averages 1.
    initial_ranks = F.transform(
        "titles",
        lambda title_count: BASE_RANK
        + DAMPING_FACTOR * title_count / graph.mean_titles,
    )
    titles_by_person = (
        repartition_by_keys(graph.ties, "person")
        .groupBy("person")
        .agg(F.collect_list("title").alias("ties"))
    )
    performer = F.struct("person", "strength", F.size("ties").alias("titles"), "ties")
    return (
        titles_by_person.join(graph.people, "person")
        .groupBy(F.pmod(F.hash("nconst"), F.lit(num_blocks)).alias("block"))
        .agg(F.collect_list(performer).alias("people"))
        .selectExpr(
            "block",
            "people.person",
            "people.strength",
            "people.titles",
            "flatten(people.ties) AS ties",
        )
        .withColumns({"value": initial_ranks, "previous": initial_ranks})
    )


def _compute_next_state(
    state: DataFrame, num_blocks: int, extrapolation_factor: float, tolerance: float
) -> DataFrame:
    """Run one PageRank iteration.

    Rank contributions are summed per title. Each performer then receives the totals of their titles,
    minus their own contribution.
    """
    num_shards = ceil(num_blocks / _BLOCKS_PER_SHARD)

    def flatten_columns(table: pa.Table, *columns: str) -> list[np.ndarray]:
        return [table[name].combine_chunks().flatten().to_numpy() for name in columns]

    def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.cumsum([0, *lengths], dtype=np.int32), values
        )

    def index_titles_by_shard(ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct titles sorted by shard, and each edge's index into that array."""
        titles, title_indices = np.unique(ties, return_inverse=True)
        shard_order = np.argsort(titles % num_shards, kind="stable")
        return titles[shard_order], np.argsort(shard_order)[title_indices]

    def emit_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            pa.table(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        ):
            strength, title_counts, ties, ranks = flatten_columns(
                block, "strength", "titles", "ties", "value"
            )
            titles, title_indices = index_titles_by_shard(ties)
            shard_ids, lengths = np.unique(titles % num_shards, return_counts=True)
            list_arrays = (
                to_list_array(values, lengths)
                for values in (
                    titles,
                    np.bincount(
                        title_indices, np.repeat(ranks / strength, title_counts)
                    ),
                )
            )
            block_ids = pa.repeat(block["block"][0], len(shard_ids))
            yield pa.record_batch(
                [block_ids, pa.array(shard_ids), *list_arrays],
                ["block", "shard", "titles", "shares"],
            )

    def sum_by_title(messages: pa.Table) -> pa.Table:
        titles, contributions = flatten_columns(messages, "titles", "shares")
        title_indices = np.unique(titles, return_inverse=True)[1]
        lengths = messages["titles"].combine_chunks().value_lengths().to_numpy()
        return messages.select(["block", "shard"]).append_column(
            "pools",
            to_list_array(
                np.bincount(title_indices, contributions)[title_indices], lengths
            ),
        )

    def update_ranks(block: pa.Table, messages: pa.Table) -> pa.Table:
        strength, title_counts, ties, ranks, previous_ranks = flatten_columns(
            block, "strength", "titles", "ties", "value", "previous"
        )
        [title_totals] = flatten_columns(messages.sort_by("shard"), "pools")
        performer_totals = np.add.reduceat(
            title_totals[index_titles_by_shard(ties)[1]],
            np.cumsum(title_counts) - title_counts,
        )
        next_ranks = BASE_RANK + DAMPING_FACTOR * (
            performer_totals - title_counts * ranks / strength
        )
        rank_arrays = {
            "value": previous_ranks
            + extrapolation_factor * (next_ranks - previous_ranks),
            "previous": ranks,
            "next": next_ranks,
        }
        return pa.table(
            {
                **{
                    name: block[name]
                    for name in ("block", "strength", "titles", "ties")
                },
                **{
                    name: to_list_array(values, [len(values)])
                    for name, values in rank_arrays.items()
                },
                "excess": [
                    np.max(
                        (abs(next_ranks - ranks) - BASE_RANK * tolerance / 2) / strength
                    )
                ],
                "leverage": [np.max(strength / np.maximum(ranks, BASE_RANK))],
            }
        )

    state = state.select("block", "strength", "titles", "ties", "value", "previous")
    title_totals_df = (
        state.drop("previous")
        .mapInArrow(
            emit_contributions,
            "block int, shard bigint, titles array<bigint>, shares array<double>",
        )
        .groupBy("shard")
        .applyInArrow(sum_by_title, "block int, shard bigint, pools array<double>")
    )
    return (
        state.groupBy("block")
        .cogroup(title_totals_df.groupBy("block"))
        .applyInArrow(update_ranks, f"{_STATIC_SCHEMA}, {_ITERATION_SCHEMA}")
    )


def _chebyshev_factors() -> Iterator[float]:
    """Yield Chebyshev extrapolation factors, which scale the error by 0.56 per iteration instead of 0.85.

    They apply because the graph is undirected, so the iteration matrix has real eigenvalues.
    """
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - DAMPING_FACTOR**2 * factor / 4)
        yield factor
