"""Filters that select the valid requests for a given route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.request_log.protocol import STATUS_OK, with_route, with_status

_NUMERIC_ID_PATTERN = r"\A[0-9]{1,18}\z"


def filter_valid_requests(requests_df: DataFrame, route: str) -> DataFrame:
    """Return the valid requests for a route, with ``id`` cast to bigint, or null if the path has no id.

    Requests with a non-numeric id are dropped.
    """
    matches_route = (F.col("route") == route) & (
        ~F.col("has_id") | F.col("id").rlike(_NUMERIC_ID_PATTERN)
    )
    valid_df = with_status(with_route(requests_df).filter(matches_route)).filter(
        F.col("status") == STATUS_OK
    )
    return valid_df.select(*requests_df.columns, F.col("id").try_cast("bigint"))


def get_reads_by_id(requests_df: DataFrame, route: str, key_col: str) -> DataFrame:
    """Return one ``(request_id, <key_col>)`` row per valid read-by-id request for a route."""
    reads_df = filter_valid_requests(
        requests_df.filter("request.method = 'read'"), route
    )
    return reads_df.select("request_id", F.col("id").alias(key_col)).dropna().distinct()
