"""Request log jobs over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators.parallel import repartition_if_small
from filmlake.request_log.intake import count_daily_requests, ingest_requests
from filmlake.request_log.protocol import with_route, with_status
from filmlake.sources.store import Store
from filmlake.sources.tables import SourceTables


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protocol status of every logged request."""
    requests_df = repartition_if_small(SourceTables(spark, data_dir)["requests"])
    return with_status(requests_df).select("request_id", "status").distinct()


def parse_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the path of every logged request into its route and optional id."""
    routes_df = with_route(SourceTables(spark, data_dir)["requests"])
    return routes_df.select("request_id", "parsed", "route", "id", "has_id").distinct()


def process_request_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined requests to separate tables and return their daily counts."""
    with Store(spark, store_dir).transaction() as tx:
        ingest_requests(tx, SourceTables(spark, data_dir)["requests"])
    return count_daily_requests(tx)
