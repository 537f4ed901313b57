"""Streaming jobs over a directory of source tables.

Each job streams all available data from its log and returns the table it maintains. Rerunning it on
the same store processes only newly arrived files. To run a job continuously, pass the same update
function to ``filmlake.streaming.runner.start_stream`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from filmlake.activity.known import ReferenceTables
from filmlake.activity.votes import apply_votes
from filmlake.sources.schemas import SOURCE_SCHEMAS, empty_table
from filmlake.sources.store import Store, Transaction
from filmlake.sources.tables import SourceTables
from filmlake.streaming.attribution import attribute_votes
from filmlake.streaming.counts import count_statuses, update_title_activity
from filmlake.streaming.runner import Update, start_stream
from filmlake.streaming.sessions import extend_sessions

# Limits the work lost to a single failure while a stream catches up on a large backlog.
FILES_PER_BATCH = 10_000


def stream_title_ratings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update title ratings from new, changed and late-arriving votes."""
    sources = SourceTables(spark, data_dir)

    def update(tx: Transaction, calls: DataFrame) -> None:
        apply_votes(
            tx, calls, ReferenceTables.of(sources, tx), sources["title_ratings"]
        )

    ratings = _run_stream_and_read(sources, "user_calls", update, store_dir, "ratings")
    return ratings.filter("user_votes > 0").select(
        "tconst", "user_votes", "numvotes", "averagerating"
    )


def stream_trending_titles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the 20 titles with the most calls in each 7-day sliding window."""
    sources = SourceTables(spark, data_dir)

    def update(tx: Transaction, calls: DataFrame) -> None:
        update_title_activity(tx, calls, tx.get("titles", sources["title_basics"]))

    return _run_stream_and_read(
        sources, "user_calls", update, store_dir, "trending_titles"
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's calls and count the searches, votes and bookmarks per session."""
    return _run_stream_and_read(
        SourceTables(spark, data_dir),
        "user_calls",
        extend_sessions,
        store_dir,
        "user_sessions",
    )


def stream_search_to_rating(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Attribute each vote to the same user's latest search in the preceding 30 minutes."""
    return _run_stream_and_read(
        SourceTables(spark, data_dir),
        "user_calls",
        attribute_votes,
        store_dir,
        "vote_attributions",
    )


def stream_request_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count requests by hour and status, and quarantine invalid requests."""
    return _run_stream_and_read(
        SourceTables(spark, data_dir),
        "requests",
        count_statuses,
        store_dir,
        "hourly_statuses",
    )


def _run_stream_and_read(
    sources: SourceTables,
    source_table: str,
    update: Update,
    store_dir: str | None,
    target_table: str,
) -> DataFrame:
    store = Store(sources.spark, store_dir)
    start_stream(
        sources.stream(source_table, FILES_PER_BATCH), store, target_table, update
    ).awaitTermination()
    if target_table not in store.snapshot():
        # A source with no files triggers no micro-batch, so apply an empty one to create the output tables.
        with store.transaction() as tx:
            update(tx, empty_table(sources.spark, SOURCE_SCHEMAS[source_table]))
    return store.read(target_table)
