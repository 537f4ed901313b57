"""Request validation and path parsing as stateless column expressions, for batch or streaming use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.json_text import is_strict_json
from filmlake.functions.text import is_blank, trim_white_space

# Methods, maximum body nesting depth and status messages defined by the protocol.
METHODS = ("create", "read", "update", "delete", "echo")
JSON_BODY_METHODS = ("create", "update")
MAX_JSON_DEPTH = 64
STATUS_OK = "1 Ok"
BAD_REQUEST_PREFIX = "4 "
STATUS_MISSING_REQUEST = "4 Missing method, missing path, missing date"
MISSING_METHOD_ERROR = "missing method"


def with_status(requests_df: DataFrame) -> DataFrame:
    """Add ``status``: ``1 Ok``, or the validation errors for the request's method, path, date and body."""
    request = F.col("request")
    method = request["method"]
    errors = F.concat_ws(
        ", ",
        F.when(~method.isin(*METHODS), "illegal method"),
        _path_error(request["path"]),
        _date_error(request["date"]),
        _body_error(F.lower(method), request["body"]),
    )
    status = (
        F.when(request.isNull(), STATUS_MISSING_REQUEST)
        .when(method.isNull() | (method == ""), MISSING_METHOD_ERROR)
        .when(F.col("_issues") == "", STATUS_OK)
        .otherwise(F.concat(F.lit(BAD_REQUEST_PREFIX), "_issues"))
    )
    return (
        requests_df.withColumn("_issues", errors)
        .withColumn("status", status)
        .drop("_issues")
    )


def with_route(requests_df: DataFrame) -> DataFrame:
    """Add ``parsed``, ``route``, ``id`` and ``has_id`` from the non-empty segments of the path.

    The first two segments are the route and the third is the id. ``parsed`` is false if there are
    fewer than two segments.
    """
    segments = F.array_remove(F.split(trim_white_space("request.path"), "/"), "")
    return requests_df.withColumn("_segments", segments).selectExpr(
        *requests_df.columns,
        "get(_segments, 1) IS NOT NULL AS parsed",
        "'/' || get(_segments, 0) || '/' || get(_segments, 1) AS route",
        "get(_segments, 2) AS id",
        "get(_segments, 2) IS NOT NULL AS has_id",
    )


def _path_error(path: Column) -> Column:
    return F.when(is_blank(path), "missing path").when(
        ~path.startswith("/"), "invalid path"
    )


def _date_error(date: Column) -> Column:
    epoch_seconds = F.regexp_extract(
        trim_white_space(date), r"\A[+-]?[0-9]+\z", 0
    ).try_cast("bigint")
    return F.when(is_blank(date), "missing date").when(
        epoch_seconds.isNull(), "illegal date"
    )


def _body_error(method: Column, body: Column) -> Column:
    is_missing = method.isin(*JSON_BODY_METHODS, "echo") & (
        body.isNull() | (body == "")
    )
    is_invalid_json = method.isin(*JSON_BODY_METHODS) & ~is_strict_json(
        body, MAX_JSON_DEPTH
    )
    return F.when(is_missing, "missing body").when(is_invalid_json, "illegal body")
