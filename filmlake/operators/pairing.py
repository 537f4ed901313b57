"""Many-to-many joins with key skew on both sides.

Adaptive query execution detects skew from input bytes, so a key with a few thousand rows on each
side and millions of output rows stays in one task. This module salts such keys, splitting them into
tiles of bounded output size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import join_skewed, union_all
from filmlake.operators.parallel import repartition_if_small
from filmlake.sources.scratch import materialize_with_metrics

PAIRS_PER_TILE = 20_000
# Keys that produce at most this many pairs are cheap enough for a single task.
HOT_KEY_PAIR_THRESHOLD = 250_000


class JoinKeyStats(NamedTuple):
    """Join key cardinality statistics.

    ``rows`` has the ``left_rows``, ``right_rows`` and ``pairs`` counts per key. The other fields are
    their maxima (``most_*``) and totals.
    """

    rows: DataFrame
    most_pairs: float
    most_left_rows: int
    most_right_rows: int
    pairs: float
    left_rows: int
    right_rows: int


def compute_join_key_stats(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> JoinKeyStats:
    """Compute row and pair counts for the join keys present on both sides."""
    key_dfs = [
        left.select(*on, F.lit(1).alias("left_rows")),
        right.select(*on, F.lit(1).alias("right_rows")),
    ]
    count_cols = ("pairs", "left_rows", "right_rows")
    key_counts, metrics = materialize_with_metrics(
        union_all(key_dfs)
        .groupBy(*on)
        .agg(
            F.count("left_rows").alias("left_rows"),
            F.count("right_rows").alias("right_rows"),
        )
        .withColumn("pairs", F.expr("double(left_rows) * right_rows"))
        .filter("pairs > 0"),
        **{f"most_{name}": F.max(name) for name in count_cols},
        **{name: F.sum(name) for name in count_cols},
    )
    return JoinKeyStats(
        key_counts, **{name: value or 0 for name, value in metrics.items()}
    )


def join_tiled(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    key_stats: JoinKeyStats | None = None,
) -> DataFrame:
    """Inner equi-join that salts a hot key's left rows into tiles and replicates its right rows to each tile.

    ``key_stats`` may be computed from supersets of ``left`` and ``right``.
    """
    key_stats = key_stats or compute_join_key_stats(left, right, on)
    if key_stats.most_pairs <= HOT_KEY_PAIR_THRESHOLD:
        return join_skewed(repartition_if_small(left), repartition_if_small(right), on)
    hot_key_tile_count = F.least(
        F.ceil(F.col("pairs") / PAIRS_PER_TILE), "left_rows"
    ).alias("_tiles")
    hot_keys = key_stats.rows.filter(F.col("pairs") > HOT_KEY_PAIR_THRESHOLD).select(
        *on, hot_key_tile_count
    )
    tile_count = F.coalesce("_tiles", F.lit(1))
    salted_left = join_skewed(
        repartition_if_small(left), hot_keys, on, "left"
    ).withColumn("_tile", F.pmod(F.xxhash64(*left.columns), tile_count))
    tile_ids = F.explode(F.sequence(F.lit(0), tile_count - 1))
    replicated_right = join_skewed(
        repartition_if_small(right), hot_keys, on, "left"
    ).withColumn("_tile", tile_ids)
    return join_skewed(
        salted_left.drop("_tiles"), replicated_right.drop("_tiles"), [*on, "_tile"]
    ).drop("_tile")
