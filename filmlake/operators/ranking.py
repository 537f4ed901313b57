"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.combining import broadcast_if_small, join_skewed
from filmlake.operators.parallel import repartition_by_keys
from filmlake.operators.scans import Order, with_running_aggregates, running_sum
from filmlake.sources.scratch import materialize, materialize_with_count

# Up to this threshold Spark applies the per-group limit map-side, before the shuffle
# (the default of spark.sql.optimizer.windowGroupLimitThreshold).
_MAP_SIDE_LIMIT = 1000


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int | None
) -> DataFrame:
    """Return the top ``k`` rows per group, or all rows if ``k`` is None, with a 1-based rank in ``place``."""
    if k is not None and k < _MAP_SIDE_LIMIT:
        ranked_df = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked_df.filter(F.col("place") <= k)
    ranked_df = rank_within_groups(df, keys, order_by)
    top_df = ranked_df if k is None else ranked_df.filter(F.col("place") <= k)
    return top_df.withColumn("place", F.col("place").cast("int"))


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``place``, a 1-based bigint row number within each group. Scales to groups of any size."""
    return with_running_aggregates(df, keys, order_by, place=running_sum(F.lit(1)))


def rank_large_groups(df: DataFrame, key: str, order_by: Order) -> DataFrame:
    """Like ``rank_within_groups``, but for low-cardinality keys, shuffling the rows only once.

    The ``key`` must not be null.
    """
    position_cols = {
        "_block": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(key, *order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy(key, "_block").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    offset = F.sum("_rows").over(Window.partitionBy(key).orderBy("_block")) - F.col(
        "_last"
    )
    offsets_df, offset_count = materialize_with_count(
        partition_stats.select(key, "_block", offset.alias("_shift"))
    )
    joined_df = join_skewed(
        sorted_df, broadcast_if_small(offsets_df, offset_count), [key, "_block"]
    )
    return joined_df.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("place")
    )


def join_top_ranked(
    requests_df: DataFrame, ranked_df: DataFrame, keys: Sequence[str], limit_col: str
) -> DataFrame:
    """Join each request to the top N rows of its group in ``ranked_df``, where N comes from ``limit_col``.

    Ranks are bucketed by bit length for the join, so a request matches fewer than 2N rows instead
    of its whole group.
    """
    buckets = F.explode(F.sequence(F.lit(1), bit_length(limit_col)))
    bucketed_requests = repartition_by_keys(
        requests_df, *requests_df.columns
    ).withColumn("_digits", buckets)
    bucketed_ranks = ranked_df.withColumn("_digits", bit_length("place"))
    joined_df = join_skewed(bucketed_requests, bucketed_ranks, [*keys, "_digits"])
    return joined_df.filter(F.col("place") <= F.col(limit_col)).drop("_digits")


def bit_length(column: str) -> Column:
    """Return the number of binary digits in a positive integer."""
    return F.length(F.bin(column))
