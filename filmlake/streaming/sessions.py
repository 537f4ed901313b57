"""Sessionize user calls with a 30-minute inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.activity.calls import SEARCH_FUNCS, get_distinct_calls
from filmlake.functions.times import time_slot
from filmlake.operators.combining import join_skewed
from filmlake.operators.parallel import run_concurrently
from filmlake.sources.ledger import filter_unprocessed
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Transaction

SESSION_GAP_MINUTES = 30

_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
_COUNT_COLUMNS = ("call_count", "search_count", "rate_count", "bookmark_count")


def extend_sessions(tx: Transaction, calls: DataFrame) -> None:
    """Merge new calls into ``user_sessions``. A late call can move a session's start or merge two sessions."""
    signed_in_calls = get_distinct_calls(
        calls.filter("user_id IS NOT NULL"), None, "user_id", "call_time", "func"
    )
    new_calls = filter_unprocessed(signed_in_calls, tx, "session_calls", "call_id")
    if new_calls is None:
        return
    partial_sessions, affected_sessions = _preaggregate_calls(new_calls), None
    if "user_sessions" in tx:
        user_time_ranges = new_calls.groupBy("user_id").agg(
            F.min("call_time").alias("first"), F.max("call_time").alias("last")
        )
        affected_sessions = materialize(
            join_skewed(
                filter_adjacent_sessions(new_calls, tx.read("user_sessions")),
                user_time_ranges,
                "user_id",
            )
            .filter(
                f"session_end >= first - {_SESSION_GAP_INTERVAL} AND session_start <= last + {_SESSION_GAP_INTERVAL}"
            )
            .select(partial_sessions.columns)
        )
        partial_sessions = partial_sessions.unionByName(affected_sessions)
    run_concurrently(
        tx.spark,
        lambda: tx.upsert(
            "user_sessions",
            _merged(partial_sessions),
            ["user_id", "session_start"],
            delete=affected_sessions,
        ),
        lambda: tx.append("session_calls", new_calls.select("call_id")),
    )


def filter_adjacent_sessions(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return sessions within the session gap of the calls' time range. The bounds are pushed down to the scan."""
    bounds = calls.agg(
        F.min("call_time").cast("string"), F.max("call_time").cast("string")
    ).first()
    min_time, max_time = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    gap = F.expr(_SESSION_GAP_INTERVAL)
    return sessions.filter(
        (F.col("session_end") >= min_time - gap)
        & (F.col("session_start") <= max_time + gap)
    )


def _preaggregate_calls(calls: DataFrame) -> DataFrame:
    """Aggregate calls by user and 30-minute bucket; calls in the same bucket always share a session.

    This leaves at most 48 rows per user per day, even for a hot key such as a shared terminal.
    """
    func = F.col("func")
    return (
        calls.groupBy(
            "user_id", time_slot(F.col("call_time"), SESSION_GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min("call_time").alias("session_start"),
            F.max("call_time").alias("session_end"),
            F.count("*").alias("call_count"),
            F.count_if(func.isin(*SEARCH_FUNCS)).alias("search_count"),
            F.count_if(func == "rate").alias("rate_count"),
            F.count_if(func == "create_bookmark").alias("bookmark_count"),
        )
        .drop("slot")
    )


def _merged(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are within the session gap of each other."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    session_expiry = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.expr(_SESSION_GAP_INTERVAL)
    return (
        partial_sessions.withColumn(
            "opens", F.coalesce(F.col("session_start") > session_expiry, F.lit(True))
        )
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS),
        )
        .drop("session")
    )
