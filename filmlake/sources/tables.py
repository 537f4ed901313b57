"""Batch and streaming readers for the Parquet source tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources.schemas import RAW_CATALOG_SCHEMAS, SOURCE_SCHEMAS
from filmlake.sources.store import Snapshot, Store


class SourceTables:
    """A directory that holds each source table as ``<name>.parquet``, either a file or a subdirectory.

    If text dumps have been imported into the directory, the raw catalog tables are read from that import.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        if name in RAW_CATALOG_SCHEMAS and name in self._imported:
            return self._imported.read(name, SOURCE_SCHEMAS[name])
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")

    @cached_property
    def _imported(self) -> Snapshot:
        return Store(self.spark, self._folder).snapshot()
