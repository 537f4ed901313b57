"""Tracking of processed log rows and allocated ids, so that reruns on the same store are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import filter_to_batch_range
from filmlake.operators.scans import Order, number_rows
from filmlake.sources.scratch import materialize, materialize_with_count
from filmlake.sources.store import Snapshot, Transaction


def filter_unprocessed(
    df: DataFrame, snapshot: Snapshot, ledger_table: str, id_column: str
) -> DataFrame | None:
    """Materialize and return the rows whose id is not in ``ledger_table``, or None if a rerun finds none.

    The caller must add them to the ledger in the same transaction that applies them. Unlike a
    watermark, this drops duplicates no matter how late they arrive.
    """
    df = materialize(df)
    if ledger_table not in snapshot:
        return df
    processed_df = filter_to_batch_range(df, snapshot.read(ledger_table), id_column)
    df, row_count = materialize_with_count(
        df.join(processed_df, id_column, "left_anti")
    )
    return df if row_count else None


def allocate_ids(
    tx: Transaction, table: str, id_column: str, df: DataFrame, order: Order = ()
) -> DataFrame:
    """Assign the next sequential ids of ``table`` to new rows. Ids of deleted rows are never reused."""
    if table not in tx.last_ids:
        max_id = (
            tx.read(table).agg(F.max(id_column)).first()[0] if table in tx else None
        )
        tx.last_ids[table] = max(max_id or 0, 0)
    numbered_df = number_rows(
        df.drop(id_column), order, id_column, after=tx.last_ids[table]
    )
    tx.last_ids[table] += numbered_df.count()
    return numbered_df
