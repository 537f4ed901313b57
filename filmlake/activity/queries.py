"""Jobs that process the call log in a source data directory. All can be rerun against the same store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.activity import usage, votes
from filmlake.activity.calls import get_distinct_calls
from filmlake.activity.known import ReferenceTables
from filmlake.catalog.model import Catalog
from filmlake.catalog.ratings import refresh_stored_ratings
from filmlake.operators.combining import filter_by_keys
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Snapshot, Store
from filmlake.sources.tables import SourceTables


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome of each submitted vote: accepted, or the rejection reason."""
    raw = SourceTables(spark, data_dir)
    return votes.validate_votes(raw["user_calls"], ReferenceTables.of(raw)).select(
        "call_id", "outcome"
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid vote for each user and title."""
    raw = SourceTables(spark, data_dir)
    return votes.current_votes(raw["user_calls"], ReferenceTables.of(raw))


def rate_titles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply user votes to the vote history and title ratings, and return the updated ratings."""
    raw = SourceTables(spark, data_dir)
    with Store(spark, store_dir).transaction() as tx:
        votes.apply_votes(
            tx, raw["user_calls"], ReferenceTables.of(raw, tx), raw["title_ratings"]
        )
    return tx.read("ratings").select("tconst", "averagerating", "numvotes")


def upsert_rating_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff_date: str = "2025-03-01",
) -> DataFrame:
    """Load votes received before ``cutoff_date``, upsert the rest, and return each row with its merge action."""
    raw = SourceTables(spark, data_dir)
    store = Store(spark, store_dir)
    if "vote_outcomes" in store.snapshot():
        raise ValueError(
            "This store keeps title ratings in step with its vote history; use rate_titles"
        )
    before_cutoff = F.col("received_time") < F.lit(cutoff_date).cast("timestamp_ntz")
    for batch_filter in (before_cutoff, ~before_cutoff):
        with store.transaction() as tx:
            changes = votes.merge_history(
                tx,
                votes.current_votes(
                    raw["user_calls"].filter(batch_filter), ReferenceTables.of(raw, tx)
                ),
            )
    actions = changes.selectExpr(
        *votes.VOTE_KEY, "nvl2(previous_rating, 'updated', 'inserted') AS action"
    )
    return (
        store.read("user_rating_history")
        .join(actions, votes.VOTE_KEY, "left")
        .fillna({"action": "kept"})
        .select(*votes.VOTE_KEY, "rating", "rating_time", "action", "rating_id")
    )


def rating_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of valid votes, each with the vote it replaced and the resulting title rating."""
    raw = SourceTables(spark, data_dir)
    return votes.build_vote_audit_trail(
        votes.filter_valid_votes(raw["user_calls"], ReferenceTables.of(raw)),
        raw["title_ratings"],
    )


def refresh_person_ratings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the stored person ratings with user votes, and return their initial and updated values."""
    catalog = Catalog(spark, data_dir)
    store = Store(spark, store_dir)
    calls = catalog.raw["user_calls"]
    with store.transaction() as tx:
        credits = materialize(
            tx.get("participates_in_title", catalog.credits).select("tconst", "nconst")
        )
        if "person_ratings" not in tx:
            refresh_stored_ratings(tx, credits, catalog.ratings)
        if "opening_person_ratings" not in tx:
            tx.replace(
                "opening_person_ratings",
                tx.read("person_ratings").toDF("nconst", "previous_rating"),
            )
    with store.transaction() as tx:
        ref_tables = ReferenceTables.of(catalog.raw, tx)
        if "vote_outcomes" in tx:
            votes.apply_votes(tx, calls, ref_tables, catalog.ratings)
            ratings = tx.read("ratings")
        else:
            ratings = votes.add_votes_to_ratings(
                tx.get("ratings", catalog.ratings),
                votes.current_votes(calls, ref_tables),
            )
        refresh_stored_ratings(tx, credits, ratings)
    return tx.read("opening_person_ratings").join(
        tx.read("person_ratings"), "nconst", "right"
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return usage.estimate_active_users(SourceTables(spark, data_dir)["user_calls"])


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for terms that account for at least 0.5% of title searches or of name searches."""
    return usage.estimate_frequent_terms(SourceTables(spark, data_dir)["user_calls"])
