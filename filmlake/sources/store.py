"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory. A versioned manifest lists the directories and files of each
table, and changes become visible to readers only when the next manifest is written. An interrupted
job therefore leaves the previous version intact, and files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmlake.operators.combining import (
    semi_join,
    filter_to_batch_range,
    anti_join,
    union_all,
)
from filmlake.operators.parallel import run_concurrently
from filmlake.sources.files import MetadataFolder, exists
from filmlake.sources.schemas import empty_table
from filmlake.sources.scratch import new_scratch_path


class Snapshot:
    """A read-only view of a store's tables at one version."""

    def __init__(self, spark: SparkSession, store_dir: str, manifest: dict):
        self.spark = spark
        self.version: int = manifest.get("version", 0)
        self.last_ids: dict[str, int] = manifest.get("last_ids", {})
        self._folder = store_dir
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table using ``schema``, defaulting to the schema it was written with.

        If ``schema`` is given and the table does not exist yet, return an empty DataFrame.
        """
        if name not in self and schema is not None:
            return empty_table(self.spark, schema)
        metadata = self._tables[name]
        read_schema = (
            StructType.fromJson(metadata["schema"])
            if schema is None
            else StructType.fromDDL(schema)
        )
        return self._scan(metadata["parts"], read_schema)

    def get(self, name: str, default: DataFrame) -> DataFrame:
        """Read a table, or return ``default`` if it does not exist."""
        return self.read(name) if name in self else default

    def paths(self) -> list[str]:
        """Return the data directories and files referenced by this version. All others can be expired."""
        return [
            f"{self._folder}/{part}"
            for table in self._tables.values()
            for part in table["parts"]
        ]

    def _scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self._folder}/{part}" for part in parts)
        )


class Transaction(Snapshot):
    """Uncommitted changes on top of a snapshot. Reads see the transaction's own writes."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written table."""
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": [self._write(name, df)],
        }
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def replace_without(self, name: str, df: DataFrame, flag_col: str) -> DataFrame:
        """Overwrite the table with rows where ``flag_col`` is false and return the flagged rows, in one pass."""
        output_dir = self._write(name, df, flag_col)
        schema = df.drop(flag_col).schema
        retained_parts, flagged_parts = (
            [part] if exists(self.spark, f"{self._folder}/{part}") else []
            for part in (
                f"{output_dir}/{flag_col}=false",
                f"{output_dir}/{flag_col}=true",
            )
        )
        self._tables[name] = {"schema": schema.jsonValue(), "parts": retained_parts}
        return self._scan(flagged_parts, schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""
        if name in self:
            self._tables[name]["parts"].append(
                self._write(name, self._conform(name, df))
            )
        else:
            self.replace(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        delete: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``delete``, then upsert ``df``, which must be unique on ``key_cols``.

        Only the files that contain an affected key are rewritten (copy-on-write).
        """
        if name not in self:
            self.replace(name, df)
            return
        target_df = self.read(name)
        new_parts = [self._write(name, self._conform(name, df))]
        keys_df = union_all(
            changes_df.select(*key_cols)
            for changes_df in (self._scan(new_parts, target_df.schema), delete)
            if changes_df is not None
        )
        key_locations_df = filter_to_batch_range(keys_df, target_df, *key_cols).select(
            *key_cols, "_metadata.file_path"
        )
        affected_files_df = (
            semi_join(key_locations_df, keys_df, key_cols)
            .select("file_path")
            .distinct()
        )
        affected_files = {
            _relative_file_path(name, path) for (path,) in affected_files_df.collect()
        }
        if affected_files:
            new_parts.append(
                self._write(
                    name,
                    anti_join(
                        self._scan(sorted(affected_files), target_df.schema),
                        keys_df,
                        key_cols,
                    ),
                )
            )
            self._tables[name]["parts"] = sorted(
                {_relative_file_path(name, path) for path in target_df.inputFiles()}
                - affected_files
            )
        self._tables[name]["parts"] += new_parts

    def clear(self) -> None:
        """Drop all tables and id counters from the next version."""
        self._tables.clear()
        self.last_ids.clear()

    def manifest(self) -> str:
        """Return the JSON manifest to write when this transaction commits."""
        return json.dumps(
            {
                "version": self.version + 1,
                "tables": self._tables,
                "last_ids": self.last_ids,
            }
        )

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        table_schema = StructType.fromJson(self._tables[name]["schema"]).toNullable()
        if sorted(df.columns) != sorted(table_schema.names):
            raise ValueError(
                f"{name} has the columns {table_schema.names}, not {df.columns}"
            )
        return df.to(table_schema)

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        part = f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(
            f"{self._folder}/{part}", partitionBy=list(partition_by) or None
        )
        return part


class Store:
    """A single-writer table store. Uses a new scratch directory if ``store_dir`` is not given."""

    def __init__(self, spark: SparkSession, store_dir: str | None = None):
        self.spark = spark
        self.folder = (
            new_scratch_path(spark) if store_dir is None else str(store_dir).rstrip("/")
        )
        self._manifests = MetadataFolder(spark, f"{self.folder}/_versions")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        return Snapshot(self.spark, self.folder, self._latest_manifest())

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.snapshot().read(name, schema)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit unless the block raises.

        Raises ``FileExistsError`` if another writer has committed in the meantime. This is
        best-effort conflict detection, not a lock: see ``MetadataFolder.create``.
        """
        transaction = Transaction(self.spark, self.folder, self._latest_manifest())
        initial_manifest = transaction.manifest()
        yield transaction
        if transaction.manifest() != initial_manifest:
            self._manifests.create(
                f"{transaction.version + 1:08d}.json", transaction.manifest()
            )

    def _latest_manifest(self) -> dict:
        name = self._manifests.last_name("*.json")
        return json.loads(self._manifests.read(name)) if name else {}


def _relative_file_path(table: str, file_path: str) -> str:
    """Return the path of a table's data file relative to the store directory."""
    return f"{table}/{file_path.rpartition(f'/{table}/')[2]}"
