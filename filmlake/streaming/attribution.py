"""Attribute each vote to the same user's latest search within the attribution window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.activity.calls import SEARCH_FUNCS, get_distinct_calls
from filmlake.functions.times import MICROS_PER_MINUTE, epoch_micros, time_slot
from filmlake.operators.combining import semi_join, filter_to_batch_range
from filmlake.operators.parallel import run_concurrently
from filmlake.operators.scans import running_max, with_running_aggregates
from filmlake.sources.ledger import filter_unprocessed
from filmlake.sources.store import Transaction

WINDOW_MINUTES = 30


def attribute_votes(tx: Transaction, calls: DataFrame) -> None:
    """Incrementally update ``vote_attributions`` with new votes and searches.

    Events are grouped into time buckets the size of the window. A new call can only affect the user's
    votes in its own bucket and the next, and those votes look back at most one bucket for searches.
    """
    call_time = F.col("call_time")
    events = get_distinct_calls(
        calls.filter("user_id IS NOT NULL"),
        [*SEARCH_FUNCS, "rate"],
        "user_id",
        "tconst",
        (F.col("func") == "rate").alias("is_vote"),
        epoch_micros(call_time).alias("micros"),
        time_slot(call_time, WINDOW_MINUTES).alias("slot"),
    )
    new_events = filter_unprocessed(events, tx, "searches_and_votes", "call_id")
    if new_events is None:
        return
    if "searches_and_votes" in tx:
        buckets = _explode_time_buckets(new_events, [-1, 0, 1])
        stored_events = semi_join(
            filter_to_batch_range(buckets, tx.read("searches_and_votes"), "slot"),
            buckets,
            buckets.columns,
        )
        attributions = semi_join(
            _join_latest_searches(new_events.unionByName(stored_events)),
            _explode_time_buckets(new_events, [0, 1]),
            buckets.columns,
        )
    else:
        attributions = _join_latest_searches(new_events)
    run_concurrently(
        tx.spark,
        lambda: tx.upsert("vote_attributions", attributions.drop("slot"), ["call_id"]),
        lambda: tx.append("searches_and_votes", new_events),
    )


def _join_latest_searches(events: DataFrame) -> DataFrame:
    """As-of join votes to searches in one ordered scan, avoiding a many-to-many join for very active users."""
    search = F.when(~F.col("is_vote"), F.struct("micros", "call_id"))
    return (
        with_running_aggregates(
            events,
            ["user_id"],
            ["micros", "is_vote", "call_id"],
            search=running_max(search),
        )
        .filter(
            f"is_vote AND micros - search.micros <= {WINDOW_MINUTES * MICROS_PER_MINUTE}"
        )
        .selectExpr(
            "call_id",
            "user_id",
            "tconst",
            "search.call_id AS search_call_id",
            "micros - search.micros AS delay_micros",
            "slot",
        )
    )


def _explode_time_buckets(events: DataFrame, offsets: list[int]) -> DataFrame:
    buckets = F.array(*(F.col("slot") + offset for offset in offsets))
    return events.select("user_id", F.explode(buckets).alias("slot"))
