"""Helpers for applying Python functions to Arrow batches in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def iter_slices(
    batch: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield consecutive slices of at most ``SLICE_BYTES``. A row over that limit is yielded as its own slice."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from iter_slices(batch.slice(0, len(batch) // 2))
        yield from iter_slices(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch
        # Python workers are reused across tasks, so Arrow's memory pool would otherwise stay at its peak size.
        pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each slice, replacing ``input_cols`` with the columns defined in ``output_ddl``.

    ``func`` receives one list of values per input column and returns one tuple per row.
    """
    passthrough_schema = df.drop(*input_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = passthrough_schema.names
    output_fields = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch):
                results = zip(*func(*(chunk[name].to_pylist() for name in input_cols)))
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(results, output_fields, strict=True)
                ]
                yield pa.record_batch(
                    chunk.select(passthrough_cols).columns + columns,
                    passthrough_cols + output_fields.names,
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + output_schema.fields)
    )


def map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., tuple],
    output_ddl: str,
) -> DataFrame:
    """Like ``map_slices``, but call ``func`` once per row with that row's input values."""
    return map_slices(df, input_cols, lambda *columns: map(func, *columns), output_ddl)
