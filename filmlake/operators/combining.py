"""Shared join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.sources.schemas import is_known_empty

# A DataFrame of keys, a sequence of keys, a single key, or None for no filter.
Keys = DataFrame | Sequence[str | int] | str | int | None

MAX_BROADCAST_KEYS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``df``.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle and
    nothing downstream relies on its partitioning. A join adjacent to an aggregate or another join on
    the same key shares that shuffle instead, leaving the hot key in one task. Null-safe equality
    prevents this, except between two consecutive ``join_skewed`` calls. Null keys still never match,
    and a small side is still broadcast. Supports inner, left, semi and anti joins.
    """
    key_aliases = {key: f"_lookup_{key}" for key in _as_list(on)}
    right = lookup_df.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in key_aliases)
    ).withColumnsRenamed(key_aliases)
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(right, join_condition, how).drop(*key_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``. Both sides may be skewed."""
    return join_skewed(left, right.select(_as_list(on)).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key does not exist in ``right``. Both sides may be skewed."""
    return join_skewed(left, right.select(_as_list(on)).distinct(), on, "left_anti")


def filter_by_keys(df: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Return the rows whose ``column`` is in ``keys``. A DataFrame of keys must contain that column."""
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        return semi_join(df, keys, column)
    return df.filter(F.col(column).isin(_as_list(keys)))


def filter_to_batch_range(
    batch_df: DataFrame, stored_df: DataFrame, *columns: str
) -> DataFrame:
    """Filter ``stored_df`` to the min/max range that each of ``columns`` has in ``batch_df``.

    The predicates are pushed down to the scan. Tables are appended in arrival order, so filtering on
    IDs or timestamps skips all but the recent files.
    """
    if is_known_empty(stored_df):
        return stored_df
    bounds = batch_df.agg(
        *(
            F.array(F.min(column), F.max(column)).cast("array<string>")
            for column in columns
        )
    ).first()
    for column, column_bounds in zip(columns, bounds):
        lower, upper = (
            F.lit(bound).cast(stored_df.schema[column].dataType)
            for bound in column_bounds
        )
        stored_df = stored_df.filter(F.col(column).between(lower, upper))
    return stored_df


def flag_key_exists(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether ``key`` exists in ``parent_df``, where it must be unique."""
    parent_keys = parent_df.select(key, F.lit(True).alias(flag_col))
    return join_skewed(df, parent_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow key table if ``row_count`` is small enough; otherwise the join shuffles."""
    return F.broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else keys_df


def _as_list(value: str | int | Sequence) -> list:
    return [value] if isinstance(value, str | int) else list(value)
