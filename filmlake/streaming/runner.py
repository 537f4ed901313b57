"""Write a stream to a store, with one transaction per micro-batch.

Late rows must never be dropped, so state cannot be expired with a watermark. State is therefore
kept in the store's Parquet tables rather than in executor memory. Each batch reads only the state it
affects and writes only the changes. Updates are idempotent: each tracks the IDs it has processed, so
a batch that Spark replays after a failure is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmlake.sources.scratch import scratch_scope
from filmlake.sources.store import Store, Transaction

Update = Callable[[Transaction, DataFrame], None]


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    update: Update,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``update`` to each micro-batch, resuming from the checkpoint for ``name``.

    If ``trigger_interval`` is set (e.g. ``"1 minute"``), the query runs indefinitely. Otherwise it
    stops after processing all currently available data.
    """

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as tx:
            update(tx, batch)

    writer = stream.writeStream.foreachBatch(apply_batch)
    writer = writer.option("checkpointLocation", f"{store.folder}/_streams/{name}")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
