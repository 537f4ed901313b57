"""Windowed counts that remain correct with arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.activity.calls import get_distinct_calls
from filmlake.functions.times import start_of_hour
from filmlake.operators.combining import filter_to_batch_range, join_skewed
from filmlake.operators.parallel import run_concurrently, repartition_if_small
from filmlake.operators.ranking import top_k
from filmlake.request_log.protocol import STATUS_OK, with_status
from filmlake.sources.ledger import filter_unprocessed
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Transaction

TRENDING_DAYS = 7
TRENDING_LIMIT = 20


def count_statuses(tx: Transaction, requests: DataFrame) -> None:
    """Add new requests to the counts in ``hourly_statuses`` and quarantine invalid ones in ``invalid_requests``."""
    validated = with_status(repartition_if_small(requests))
    # Null out the payload of valid requests; only quarantined requests need it downstream.
    pruned = validated.withColumn(
        "request", F.when(F.col("status") != STATUS_OK, F.col("request"))
    ).distinct()
    new_requests = filter_unprocessed(pruned, tx, "counted_requests", "request_id")
    if new_requests is None:
        return
    statuses = new_requests.select(
        start_of_hour(F.col("request_time")).alias("hour_start"), "status"
    )
    key_cols = statuses.columns
    counts = _add_stored_counts(
        tx,
        "hourly_statuses",
        statuses.groupBy(key_cols).agg(F.count("*").alias("request_count")),
        key_cols,
    )
    run_concurrently(
        tx.spark,
        lambda: tx.upsert("hourly_statuses", counts, key_cols),
        lambda: tx.append(
            "invalid_requests", new_requests.filter(F.col("status") != STATUS_OK)
        ),
        lambda: tx.append("counted_requests", new_requests.select("request_id")),
    )


def update_title_activity(
    tx: Transaction, calls: DataFrame, titles: DataFrame, limit: int = TRENDING_LIMIT
) -> None:
    """Add new calls to ``weekly_title_calls`` and refresh each sliding week's top titles in ``trending_titles``.

    Counts never decrease, so only the previous top titles and those with updated counts need ranking.
    """
    title_calls = join_skewed(calls, titles, "tconst", "left_semi")
    day = F.col("call_time").cast("date").alias("day")
    new_calls = filter_unprocessed(
        get_distinct_calls(title_calls, None, "tconst", day),
        tx,
        "counted_title_calls",
        "call_id",
    )
    if new_calls is None:
        return
    key_cols = ["window_start", "tconst"]
    batch_counts = (
        new_calls.groupBy("tconst", "day")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(TRENDING_DAYS - 1))))
        .groupBy(F.date_sub("day", "age").alias("window_start"), "tconst")
        .agg(F.sum("count").alias("call_count"))
    )
    candidates = updated_counts = materialize(
        _add_stored_counts(tx, "weekly_title_calls", batch_counts, key_cols)
    )
    if "trending_titles" in tx:
        candidates = updated_counts.unionByName(
            tx.read("trending_titles")
            .drop("place")
            .join(updated_counts, key_cols, "left_anti")
        )
    top_titles = top_k(
        candidates, ["window_start"], [F.desc("call_count"), "tconst"], limit
    )
    run_concurrently(
        tx.spark,
        lambda: tx.upsert("weekly_title_calls", updated_counts, key_cols),
        lambda: tx.replace(
            "trending_titles",
            top_titles.select("window_start", "place", "tconst", "call_count"),
        ),
        lambda: tx.append("counted_title_calls", new_calls.select("call_id")),
    )


def _add_stored_counts(
    tx: Transaction, table: str, batch_counts: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add the counts in ``table`` to the last column of ``batch_counts``. The first key column must be the window."""
    if table not in tx:
        return batch_counts
    count_col = batch_counts.columns[-1]
    stored_counts = (
        filter_to_batch_range(batch_counts, tx.read(table), key_cols[0])
        .join(batch_counts, key_cols, "left_semi")
        .withColumnRenamed(count_col, "stored")
    )
    return batch_counts.join(stored_counts, key_cols, "left").selectExpr(
        *key_cols, f"{count_col} + coalesce(stored, 0) AS {count_col}"
    )
