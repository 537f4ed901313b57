"""Nest child rows into paginated array columns of bounded length."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import join_skewed, union_all
from filmlake.operators.parallel import repartition_by_keys
from filmlake.operators.ranking import rank_within_groups
from filmlake.sources.scratch import materialize, materialize_with_count

PAGE_SIZE = 10_000


def nest_children(
    parents: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add one non-null array column per child table to each parent, sorted by the child's columns.

    A parent normally produces one row with ``page`` 0. A parent with more than ``page_size`` children
    in total overflows into pages 1, 2 and so on, which repeat the parent's columns and continue its
    arrays in order. No child is dropped, and no array or task has to hold all children of a hot key.
    Every row has the parent's ``page_count`` and each array's length across all pages as ``<name>_total``.
    """
    entries = union_all(pack_struct(df, key, name) for name, df in children.items())
    array_aggs = [F.sort_array(F.collect_list(name)).alias(name) for name in children]
    count_aggs = [F.count(name).alias(f"{name}_total") for name in children]
    page_count = F.ceil(F.count("*") / page_size).cast("int").alias("page_count")
    child_keys = union_all(
        df.select(key, F.lit(1).alias(name)) for name, df in children.items()
    )
    oversized_keys, oversized_count = materialize_with_count(
        child_keys.groupBy(key).agg(page_count, *count_aggs).filter("page_count > 1")
    )
    multi_page_dfs = []
    if oversized_count:
        pages = (
            rank_within_groups(
                materialize(entries.join(oversized_keys, key, "left_semi")),
                [key],
                list(children),
            )
            .groupBy(key, F.expr(f"int((place - 1) div {page_size})").alias("page"))
            .agg(*array_aggs)
        )
        multi_page_dfs.append(
            join_skewed(pages, parents.join(oversized_keys, key), key)
        )
        parents, entries = (
            join_skewed(df, oversized_keys, key, "left_anti")
            for df in (parents, entries)
        )
    # Map-side aggregation into arrays would not reduce the shuffle size, so repartition first.
    single_page_df = (
        parents.withColumns({"page": F.lit(0), "page_count": F.lit(1)})
        .join(
            repartition_by_keys(entries, key).groupBy(key).agg(*array_aggs), key, "left"
        )
        .withColumns({name: F.coalesce(name, F.array()) for name in children})
        .withColumns(
            {f"{name}_total": F.size(name).cast("bigint") for name in children}
        )
    )
    return union_all([single_page_df, *multi_page_dfs])


def explode_paged_list(documents: DataFrame, key: str, array_col: str) -> DataFrame:
    """Explode a ``nest_children`` array across all pages, with the ``key`` and a 1-based ``place`` per element."""
    entries = documents.select(
        key, "page", F.posexplode(array_col).alias("on_page", "entry")
    )
    return rank_within_groups(entries, [key], ["page", "on_page"]).select(
        key, "place", "entry.*"
    )


def pack_struct(df: DataFrame, key: str, struct_col: str) -> DataFrame:
    """Keep ``key`` and pack all other columns into a struct named ``struct_col``."""
    return df.select(
        key,
        F.struct(*(column for column in df.columns if column != key)).alias(struct_col),
    )
