"""Incremental maintenance of the category service's table from its request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.json_text import get_string_field
from filmlake.operators.combining import (
    Keys,
    semi_join,
    join_skewed,
    anti_join,
    filter_by_keys,
    union_all,
)
from filmlake.operators.parallel import run_concurrently, repartition_if_small
from filmlake.operators.ranking import top_k
from filmlake.operators.scans import running_max, with_running_aggregates
from filmlake.request_log.protocol import JSON_BODY_METHODS
from filmlake.request_log.routing import filter_valid_requests
from filmlake.sources.ledger import allocate_ids, filter_unprocessed
from filmlake.sources.scratch import materialize, materialize_with_count
from filmlake.sources.store import Snapshot, Transaction

ROUTE = "/api/categories"
TABLE = "service_categories"
SCHEMA = "category_id bigint, name string, description string, changed_by bigint"

_ADDED_CATEGORIES_SCHEMA = (
    "request_id bigint, category_id bigint, name string, description string"
)


def parse_category_requests(requests: DataFrame) -> DataFrame:
    """Parse valid requests to the category route into ``(request_id, method, category_id, name, description)``.

    ``category_id`` is null if the path has no id.
    """
    method = F.col("request.method")
    body = F.when(method.isin(*JSON_BODY_METHODS), F.col("request.body"))
    body_fields = [
        get_string_field(body, name).alias(name) for name in ("name", "description")
    ]
    valid_requests = filter_valid_requests(
        repartition_if_small(requests).filter(method != "echo"), ROUTE
    )
    return valid_requests.select(
        "request_id", method, F.col("id").alias("category_id"), *body_fields
    ).distinct()


def read_stored_categories(snapshot: Snapshot, category_ids: Keys = None) -> DataFrame:
    """Read the stored categories, optionally filtered by id."""
    return filter_by_keys(snapshot.read(TABLE, SCHEMA), "category_id", category_ids)


def evaluate_requests(requests: DataFrame, stored_categories: DataFrame) -> DataFrame:
    """Add a ``succeeded`` flag to parsed requests with a category id, as if they ran sequentially.

    A category exists if and only if the most recent preceding create or delete was a create,
    successful or not. Outcomes are therefore independent and can be computed in a single scan.
    """
    is_create = F.col("method") == "create"
    lifecycle_event = F.when(
        F.col("method").isin("create", "delete"),
        F.struct("request_id", is_create.alias("exists")),
    )
    with_prior_event = with_running_aggregates(
        requests,
        ["category_id"],
        ["request_id"],
        exclusive=True,
        last=running_max(lifecycle_event),
    )
    stored_ids = stored_categories.select(
        "category_id", F.lit(True).alias("was_stored")
    )
    existed = F.coalesce("last.exists", "was_stored", F.lit(False))
    return join_skewed(with_prior_event, stored_ids, "category_id", "left").select(
        *requests.columns, (existed != is_create).alias("succeeded")
    )


def build_responses(outcomes: DataFrame) -> DataFrame:
    """Add the category's resulting ``name`` to each row of ``evaluate_requests``, assuming an empty initial table."""
    successful_write = F.when(
        F.expr("succeeded AND method != 'read'"), F.struct("request_id", "name")
    )
    return with_running_aggregates(
        outcomes.drop("description"),
        ["category_id"],
        ["request_id"],
        last=running_max(successful_write),
    ).select("request_id", "method", "category_id", "succeeded", "last.name")


def apply_category_requests(tx: Transaction, requests: DataFrame) -> None:
    """Apply the unprocessed creates, updates and deletes by id from ``parse_category_requests``.

    An update overwrites both fields, even with null. Each request is recorded in ``category_outcomes``.
    A late-arriving request triggers a replay of its category's history, so batch order does not matter.
    """
    write_requests = requests.filter("category_id IS NOT NULL AND method != 'read'")
    pending_requests = filter_unprocessed(
        write_requests, tx, "category_outcomes", "request_id"
    )
    if pending_requests is None:
        return
    stored_categories = read_stored_categories(tx)
    if "category_outcomes" in tx:
        stored_categories, pending_requests = _rewind_for_late_requests(
            tx, stored_categories, pending_requests
        )
    outcomes = materialize(evaluate_requests(pending_requests, stored_categories))
    latest_writes = top_k(
        outcomes.filter("succeeded"), ["category_id"], [F.desc("request_id")], 1
    )
    upserts = _to_category_rows(latest_writes.filter("method != 'delete'"))
    deletes = latest_writes.filter("method = 'delete'")
    by_id_outcomes = anti_join(
        outcomes, tx.read("added_categories", _ADDED_CATEGORIES_SCHEMA), "request_id"
    )
    run_concurrently(
        tx.spark,
        lambda: tx.upsert(TABLE, upserts, ["category_id"], delete=deletes),
        lambda: tx.upsert("category_outcomes", by_id_outcomes, ["request_id"]),
    )


def add_categories(tx: Transaction, requests: DataFrame) -> None:
    """Apply the unprocessed creates that have no id, assigning sequential ids after the highest stored id.

    The id assigned to each request is recorded in ``added_categories``.
    """
    pending_requests = filter_unprocessed(
        requests.filter("category_id IS NULL AND method = 'create'"),
        tx,
        "added_categories",
        "request_id",
    )
    if pending_requests is None:
        return
    # Clients can also supply ids, so invalidate the cached maximum to force a new lookup.
    tx.last_ids.pop(TABLE, None)
    new_categories = allocate_ids(
        tx, TABLE, "category_id", pending_requests, ["request_id"]
    )
    run_concurrently(
        tx.spark,
        lambda: tx.upsert(TABLE, _to_category_rows(new_categories), ["category_id"]),
        lambda: tx.append(
            "added_categories",
            new_categories.select("request_id", "category_id", "name", "description"),
        ),
    )


def _rewind_for_late_requests(
    tx: Transaction, stored_categories: DataFrame, pending_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Exclude categories with late-arriving requests from the stored state and add their history to the batch."""
    processed_requests = tx.read("category_outcomes").drop("succeeded")
    later_requests = processed_requests.filter(
        F.col("request_id")
        > F.lit(pending_requests.agg(F.min("request_id")).first()[0])
    )
    min_pending_ids = pending_requests.groupBy("category_id").agg(
        F.min("request_id").alias("since")
    )
    out_of_order = join_skewed(later_requests, min_pending_ids, "category_id").filter(
        "request_id > since"
    )
    replay_ids, replay_count = materialize_with_count(
        out_of_order.select("category_id").distinct()
    )
    if not replay_count:
        return stored_categories, pending_requests
    history = union_all(
        [
            processed_requests,
            tx.read("added_categories", _ADDED_CATEGORIES_SCHEMA).withColumn(
                "method", F.lit("create")
            ),
        ]
    )
    return anti_join(
        stored_categories, replay_ids, "category_id"
    ), pending_requests.unionByName(semi_join(history, replay_ids, "category_id"))


def _to_category_rows(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "category_id", "name", "description", "request_id AS changed_by"
    )
