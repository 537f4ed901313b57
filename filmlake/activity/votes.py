"""Validate and apply user votes. Each user has one vote per title, and the latest replaces earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.activity.calls import get_distinct_calls
from filmlake.activity.known import ReferenceTables
from filmlake.catalog.constraints import MAX_RATING, MIN_RATING
from filmlake.operators.combining import semi_join, filter_to_batch_range, join_skewed
from filmlake.operators.parallel import run_concurrently
from filmlake.operators.scans import running_max, with_running_aggregates, running_sum
from filmlake.sources.ledger import allocate_ids, filter_unprocessed
from filmlake.sources.schemas import USER_SCHEMAS
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Snapshot, Transaction

ACCEPTED = "accepted"
VOTE_KEY = ["user_id", "tconst"]

_RATING_IN_RANGE_SQL = f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}"
_RATING_DELTA_SQL = "rating - coalesce(previous_rating, 0)"


def validate_votes(calls: DataFrame, ref_tables: ReferenceTables) -> DataFrame:
    """Return each vote with its ``outcome``: ``bad_rating``, ``unknown_title``, ``unknown_user`` or ``accepted``."""
    votes = get_distinct_calls(calls, ["rate"], "call_time", *VOTE_KEY, "rating")
    flagged = ref_tables.flag_users(ref_tables.flag_titles(votes))
    outcome = (
        F.when(F.expr(f"({_RATING_IN_RANGE_SQL}) IS NOT TRUE"), "bad_rating")
        .when(~F.col("known_title"), "unknown_title")
        .when(~F.col("known_user"), "unknown_user")
        .otherwise(ACCEPTED)
    )
    return flagged.select(*votes.columns, outcome.alias("outcome"))


def filter_valid_votes(calls: DataFrame, ref_tables: ReferenceTables) -> DataFrame:
    """Return votes with an in-range rating and a known title and user, without deduplicating."""
    votes = calls.filter(f"func = 'rate' AND {_RATING_IN_RANGE_SQL}").select(
        "call_id", "call_time", *VOTE_KEY, "rating"
    )
    return join_skewed(
        join_skewed(votes, ref_tables.titles, "tconst", "left_semi"),
        ref_tables.accounts,
        "user_id",
        "left_semi",
    )


def get_latest_votes(votes: DataFrame) -> DataFrame:
    """Return the latest vote per user and title as ``(user_id, tconst, rating, rating_time, call_id)``."""
    return votes.groupBy(VOTE_KEY).agg(
        F.max_by("rating", "call_id").alias("rating"),
        F.max_by("call_time", "call_id").alias("rating_time"),
        F.max("call_id").alias("call_id"),
    )


def current_votes(calls: DataFrame, ref_tables: ReferenceTables) -> DataFrame:
    """Return the latest valid vote per user and title in the call log."""
    return get_latest_votes(filter_valid_votes(calls, ref_tables))


def to_live_ratings(ratings: DataFrame) -> DataFrame:
    """Prepare ratings for incremental updates by adding an exact ``rating_sum`` and a ``user_votes`` count.

    Averages are always derived from the exact sum, so they do not depend on how votes are batched.
    """
    return ratings.selectExpr(
        "tconst",
        "double(averagerating) AS averagerating",
        "bigint(numvotes) AS numvotes",
        "CAST(averagerating * numvotes AS decimal(18,1)) AS rating_sum",
        "0L AS user_votes",
    )


def apply_rating_changes(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` ``(tconst, rating, previous_rating)`` to live ratings, returning only affected titles."""
    return (
        changes.groupBy("tconst")
        .agg(
            F.expr("count_if(previous_rating IS NULL) AS voters"),
            F.expr(f"sum({_RATING_DELTA_SQL}) AS points"),
        )
        .join(semi_join(ratings, changes, "tconst"), "tconst", "left")
        .selectExpr(
            "tconst",
            "coalesce(numvotes, 0) + voters AS numvotes",
            "CAST(coalesce(rating_sum, 0) + points AS decimal(18,1)) AS rating_sum",
            "coalesce(user_votes, 0) + voters AS user_votes",
        )
        .withColumn("averagerating", F.expr("try_divide(double(rating_sum), numvotes)"))
        .select(ratings.columns)
    )


def add_votes_to_ratings(ratings: DataFrame, votes: DataFrame) -> DataFrame:
    """Add the output of ``current_votes`` to the catalog ratings and return live ratings for all titles."""
    live_ratings = to_live_ratings(ratings)
    updated = materialize(
        apply_rating_changes(
            live_ratings, votes.withColumn("previous_rating", F.lit(None).cast("int"))
        )
    )
    return live_ratings.join(updated, "tconst", "left_anti").unionByName(updated)


def merge_history(tx: Transaction, votes: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_votes`` into ``user_rating_history``, preserving existing IDs.

    Votes no newer than the stored vote are ignored. Returns the upserted votes, each with the
    ``previous_rating`` it replaced. Files are sorted by user to enable data skipping on lookups.
    """
    history = tx.read("user_rating_history", USER_SCHEMAS["user_rating_history"])
    pruned_history = filter_to_batch_range(votes, history, *VOTE_KEY)
    existing_votes = pruned_history.join(votes, VOTE_KEY, "left_semi").selectExpr(
        *VOTE_KEY, "rating_id", "rating AS previous_rating", "call_id AS stored_call"
    )
    changes = materialize(
        votes.join(existing_votes, VOTE_KEY, "left").filter(
            "stored_call IS NULL OR call_id > stored_call"
        )
    )
    inserts = changes.filter("rating_id IS NULL")
    inserts_with_ids = allocate_ids(tx, "user_rating_history", "rating_id", inserts)
    upserts = inserts_with_ids.unionByName(
        changes.filter("rating_id IS NOT NULL")
    ).select(history.columns)
    tx.upsert("user_rating_history", upserts.sortWithinPartitions(VOTE_KEY), VOTE_KEY)
    return changes.select(*VOTE_KEY, "rating", "previous_rating")


def apply_votes(
    tx: Transaction,
    calls: DataFrame,
    ref_tables: ReferenceTables,
    source_ratings: DataFrame,
) -> None:
    """Apply unprocessed votes to ``user_rating_history`` and ``ratings``. Batches may arrive out of order.

    If the store has no ratings, they are initialized from ``source_ratings``. Each vote's outcome is
    appended to ``vote_outcomes``, and invalid votes are quarantined in full in ``rejected_votes``.
    """
    votes = filter_unprocessed(
        validate_votes(calls, ref_tables), tx, "vote_outcomes", "call_id"
    )
    if votes is None:
        return
    if "vote_outcomes" not in tx:
        tx.replace("ratings", _get_initial_ratings(tx, source_ratings))
    is_accepted = F.col("outcome") == ACCEPTED

    def upsert_accepted_votes() -> None:
        changes = merge_history(tx, get_latest_votes(votes.filter(is_accepted)))
        tx.upsert(
            "ratings", apply_rating_changes(tx.read("ratings"), changes), ["tconst"]
        )

    run_concurrently(
        tx.spark,
        upsert_accepted_votes,
        lambda: tx.append("rejected_votes", votes.filter(~is_accepted)),
        lambda: tx.append("vote_outcomes", votes.select("call_id", "outcome")),
    )


def build_vote_audit_trail(votes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each valid vote with the rating it replaced and the title's running vote count and average."""
    votes = votes.select("call_id", *VOTE_KEY, "rating").distinct()
    votes_with_previous = with_running_aggregates(
        votes,
        VOTE_KEY,
        ["call_id"],
        exclusive=True,
        previous=running_max(F.struct("call_id", "rating")),
    ).selectExpr(*votes.columns, "previous.rating AS previous_rating")
    running_totals = with_running_aggregates(
        votes_with_previous,
        ["tconst"],
        ["call_id"],
        voters=running_sum(F.expr("int(previous_rating IS NULL)")),
        points=running_sum(F.expr(_RATING_DELTA_SQL)),
    )
    vote_count_sql = "coalesce(numvotes, 0) + voters"
    return running_totals.join(ratings, "tconst", "left").selectExpr(
        *votes_with_previous.columns,
        f"{vote_count_sql} AS numvotes",
        f"try_divide(double(coalesce(averagerating * numvotes, 0) + points), {vote_count_sql}) AS averagerating",
    )


def _get_initial_ratings(snapshot: Snapshot, source_ratings: DataFrame) -> DataFrame:
    """Return the initial live ratings, which must include any votes already in ``user_rating_history``."""
    ratings = snapshot.get("ratings", source_ratings)
    if "user_rating_history" in snapshot:
        return add_votes_to_ratings(ratings, snapshot.read("user_rating_history"))
    return to_live_ratings(ratings)
