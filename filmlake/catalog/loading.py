"""Load the raw catalog tables from text dumps."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from filmlake.operators.combining import union_all
from filmlake.operators.parallel import run_concurrently
from filmlake.sources.dumps import read_dump
from filmlake.sources.schemas import RAW_CATALOG_SCHEMAS
from filmlake.sources.store import Transaction

# These columns are fixed-width in the source database, so dumps pad them with trailing spaces.
ID_COLUMNS = ("tconst", "titleid", "parenttconst", "nconst")


def load_dumps(tx: Transaction, dump_dir: str) -> None:
    """Load typed raw tables from ``<dump_dir>/<table>``, quarantining bad lines in ``malformed_lines``."""
    malformed_dfs = run_concurrently(
        tx.spark,
        *(partial(_load_table, tx, dump_dir, name) for name in RAW_CATALOG_SCHEMAS),
    )
    tx.replace("malformed_lines", union_all(malformed_dfs))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and total text length per column for source reconciliation.

    All columns are unpivoted into a single aggregation, which groups by value to get distinct counts.
    """
    unpivoted_dfs, column_metadata = [], []
    for table_name, df in tables.items():
        string_values = F.array(
            *(F.col(column).cast("string") for column in df.columns)
        )
        unpivoted_dfs.append(
            df.select(F.posexplode(string_values)).selectExpr(
                f"pos + {len(column_metadata)} AS id", "col"
            )
        )
        for column, dtype in df.dtypes:
            column_metadata.append(
                (len(column_metadata), table_name, column, dtype == "string")
            )
    column_stats = (
        union_all(unpivoted_dfs)
        .groupBy("id", "col")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE col IS NULL)").alias("null_count"),
            F.count("col").alias("distinct_count"),
            F.expr("sum(count * length(col))").alias("total_length"),
        )
    )
    schema = "id int, table_name string, column_name string, is_text boolean"
    return (
        column_stats.sparkSession.createDataFrame(column_metadata, schema)
        .join(column_stats, "id", "left")
        .fillna(0)
        .withColumn("total_length", F.when(F.col("is_text"), F.col("total_length")))
        .drop("id", "is_text")
    )


def _load_table(tx: Transaction, dump_dir: str, name: str) -> DataFrame:
    """Load one table and return its malformed lines. The dump is rescanned only if it contains any."""
    dump = read_dump(tx.spark, f"{dump_dir}/{name}", RAW_CATALOG_SCHEMAS[name])
    malformed_metrics = Observation()
    valid_df = dump.observe(
        malformed_metrics, F.count("malformed_line").alias("lines")
    ).filter("malformed_line IS NULL")
    trimmed_ids = {
        column: F.rtrim(column) for column in dump.columns if column in ID_COLUMNS
    }
    tx.replace(name, valid_df.drop("malformed_line").withColumns(trimmed_ids))
    malformed_df = dump.select(
        F.lit(name).alias("table_name"), F.col("malformed_line").alias("line")
    ).dropna()
    return malformed_df if malformed_metrics.get["lines"] else malformed_df.limit(0)
