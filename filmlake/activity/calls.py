"""Call log helpers. Calls are applied in ``call_id`` order, and rows with the same ID are duplicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEARCH_FUNCS = ("simple_search", "name_search", "structured_string_search")
ACCOUNT_FUNCS = ("create_user", "update_user", "delete_user")
BOOKMARK_FUNCS = ("create_bookmark", "update_bookmark", "delete_bookmark")


def get_distinct_calls(
    calls: DataFrame, funcs: Iterable[str] | None, *columns: Column | str
) -> DataFrame:
    """Return ``call_id`` and ``columns`` for each distinct call to ``funcs``, or to any function if None."""
    if funcs is not None:
        calls = calls.filter(F.col("func").isin(*funcs))
    return calls.select("call_id", *columns).distinct()


def add_change_columns(calls: DataFrame) -> DataFrame:
    """Add the change-log columns ``seq`` and ``action`` to calls such as ``create_user``."""
    return calls.withColumns(
        {"seq": F.col("call_id"), "action": F.substring_index("func", "_", 1)}
    )
