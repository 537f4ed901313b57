"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage, protects it from executor loss and gives the optimizer accurate
size statistics for choosing broadcast joins. Each table is written to a new directory, which is
deleted when the application or the enclosing ``scratch_scope`` exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmlake.sources.files import delete_on_exit, temporary_folder

_FOLDER_LOCK = threading.Lock()
# A SparkContext local property, inherited by the threads that ``run_concurrently`` starts.
_SCOPE_PROPERTY = "filmlake.scratch.scope"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="filmlake-")
        delete_on_exit(spark, checkpoint_dir)
        sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_get_app_scratch_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. They must not be read afterwards."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    with temporary_folder(spark, _get_app_scratch_dir(spark)) as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to the scratch directory and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = f"{scope_dir}/{uuid.uuid4().hex}" if scope_dir else new_scratch_path(spark)
    rows.write.parquet(path)
    if not scope_dir:
        delete_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the named aggregates over them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]


def _get_app_scratch_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/filmlake-{spark.sparkContext.applicationId}"
