"""Helpers for repartitioning and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Compressed rows expand roughly 30x in a sort or a hash table.
_SOURCE_BYTES_PER_TASK = 4 << 20
# Spark reports at least this size for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return the steps' results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small source across all cores before expensive per-row work.

    Spark already reads larger sources with at least one split per core, so they are never shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    return (
        rows
        if rows.isStreaming
        or estimate_source_bytes(rows) >= num_cores * min_split_bytes
        else rows.repartition(num_cores)
    )


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables from optimizer statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by non-skewed keys before a step that multiplies the row count.

    The partition count is explicit because AQE would otherwise coalesce partitions based on their
    size before that step.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_source_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_by_keys``, but add partitions for a large source so each task can group and sort in memory."""
    source_bytes = estimate_source_bytes(rows)
    min_partitions = (
        source_bytes // _SOURCE_BYTES_PER_TASK if source_bytes < _UNKNOWN_BYTES else 0
    )
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), min_partitions), *keys
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for ``repartition_by_keys``: the configured value, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
