"""Skew-resistant running aggregates and row numbering.

A window function sorts each group in a single task. Here the rows are range-partitioned by group
keys and sort order into balanced blocks, so a skewed group spans many partitions. Each block is
aggregated independently, then combined with an offset: the aggregate of the group's preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.sources.scratch import materialize_with_metrics

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class RunningAggregate(NamedTuple):
    """An aggregate over ``value``, with ``combine`` to merge partial results. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum. To get the latest value, pass a struct that starts with the sort key."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, F.min, F.least)


def running_xor(value: Column | str) -> RunningAggregate:
    """Define a running bitwise XOR. Applied to hashes, it fingerprints the set of values seen so far."""
    return RunningAggregate(
        value,
        F.bit_xor,
        lambda left, right: F.coalesce(left.bitwiseXOR(right), left, right),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    exclusive: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, computed per group. ``exclusive`` omits the current row."""
    blocks_df, has_multiple_blocks = _materialize_ranges(
        _range_partition(rows, [*keys, *order])
    )
    running_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    )
    running_df = blocks_df.withColumns(
        {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
    )
    if has_multiple_blocks:
        group_key = F.struct(*keys)
        offsets_df = _compute_block_offsets(
            blocks_df.withColumn("_group", group_key), aggregates
        )
        running_df = (
            running_df.withColumn("_group", group_key)
            .join(F.broadcast(offsets_df), ["_block", "_group"], "left")
            .withColumns(
                {
                    name: agg.combine(F.col(f"_before_{name}"), F.col(name))
                    for name, agg in aggregates.items()
                }
            )
        )
    return running_df.select(*rows.columns, *aggregates)


def number_rows(
    rows: DataFrame, order: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in the given order, starting at ``after + 1``.

    The numbers are independent of the input partitioning. If ``order`` is empty, the rows are
    numbered in their existing order, which avoids a shuffle.
    """
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + (
        after + 1
    )
    ordered_df = (
        _range_partition(rows, order).sortWithinPartitions(*order) if order else rows
    )
    blocks_df, has_multiple_blocks = _materialize_ranges(
        ordered_df.withColumn(output_col, local_row_number)
    )
    if has_multiple_blocks:
        offsets_df = _compute_block_offsets(
            blocks_df.withColumn("_group", F.lit(0)), {"rows": running_sum(F.lit(1))}
        )
        blocks_df = blocks_df.join(F.broadcast(offsets_df), "_block").withColumn(
            output_col, F.col(output_col) + F.coalesce("_before_rows", F.lit(0))
        )
    return blocks_df.select(*rows.columns, output_col)


def _range_partition(rows: DataFrame, order: Order) -> DataFrame:
    # Use the input partition id as a tiebreaker so that even identical rows can be split across blocks.
    return rows.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )


def _materialize_ranges(partitioned_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize to pin the nondeterministic range bounds. Also return whether there are multiple blocks."""
    blocks_df, metrics = materialize_with_metrics(
        partitioned_df.drop("_origin").withColumn("_block", F.spark_partition_id()),
        first=F.min("_block"),
        last=F.max("_block"),
    )
    return blocks_df, metrics["first"] != metrics["last"]


def _compute_block_offsets(
    blocks_df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate over the preceding blocks for the first and last group of each block.

    Only these boundary groups can span adjacent blocks. The result therefore has at most two rows
    per shuffle partition regardless of data size, so it is safe to broadcast.
    """
    boundary_groups_df = (
        blocks_df.groupBy("_block")
        .agg(F.array(F.min("_group"), F.max("_group")).alias("_ends"))
        .select("_block", F.explode("_ends").alias("_group"))
    )
    subtotals_df = (
        blocks_df.join(
            F.broadcast(boundary_groups_df), ["_block", "_group"], "left_semi"
        )
        .groupBy("_block", "_group")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        agg.aggregate(name).over(preceding_window).alias(f"_before_{name}")
        for name, agg in aggregates.items()
    ]
    return subtotals_df.select("_block", "_group", *offsets)
