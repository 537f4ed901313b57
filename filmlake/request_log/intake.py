"""Ingestion of the request log into accepted and quarantined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import union_all
from filmlake.operators.parallel import run_concurrently, repartition_if_small
from filmlake.request_log.protocol import STATUS_OK, with_route, with_status
from filmlake.sources.ledger import filter_unprocessed
from filmlake.sources.store import Snapshot, Transaction


def ingest_requests(tx: Transaction, requests_df: DataFrame) -> None:
    """Append each unprocessed request to ``accepted_requests`` or ``quarantined_requests``.

    A request is accepted if it is valid and its path parses. Both tables keep the original fields.
    """
    validated_df = with_route(with_status(repartition_if_small(requests_df))).distinct()
    unprocessed_df = filter_unprocessed(validated_df, tx, "seen_requests", "request_id")
    if unprocessed_df is None:
        return
    is_accepted = (F.col("status") == STATUS_OK) & F.col("parsed")
    run_concurrently(
        tx.spark,
        lambda: tx.append("accepted_requests", unprocessed_df.filter(is_accepted)),
        lambda: tx.append("quarantined_requests", unprocessed_df.filter(~is_accepted)),
        lambda: tx.append("seen_requests", unprocessed_df.select("request_id")),
    )


def count_daily_requests(snapshot: Snapshot) -> DataFrame:
    """Count stored requests by day, route and status. The route is empty if the path did not parse."""
    requests_df = union_all(
        snapshot.read(table).withColumn("accepted", F.lit(is_accepted))
        for table, is_accepted in [
            ("accepted_requests", True),
            ("quarantined_requests", False),
        ]
    )
    day = F.col("request_time").cast("date").alias("request_day")
    route = F.coalesce("route", F.lit("")).alias("route")
    return requests_df.groupBy(day, route, "status", "accepted").agg(
        F.count("*").alias("request_count")
    )
