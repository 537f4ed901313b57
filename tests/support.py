"""Test helpers for writing small source tables and comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.plain_sql import load_plain_sql
from filmlake.sources.schemas import SOURCE_SCHEMAS

# Jobs may assign these surrogate keys in any order, so the reference SQL cannot reproduce them.
SURROGATE_KEY_COLUMNS = {
    "build_credits": "participation_id",
    "upsert_rating_history": "rating_id",
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of a source table."""
    schema = SOURCE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_file(data_dir, table: str, rows) -> None:
    """Append a Parquet file to a source table atomically, so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SOURCE_SCHEMAS[table]), table_dir / "_hidden")
    (table_dir / "_hidden").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, tables: dict) -> str:
    """Write all source tables to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for table in SOURCE_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_plain_sql(df: DataFrame, name: str, data_dir: str) -> None:
    if name in SURROGATE_KEY_COLUMNS:
        ids = [row[0] for row in df.select(SURROGATE_KEY_COLUMNS[name]).collect()]
        assert len(set(ids)) == len(ids) and min(ids) > 0
        df = df.drop(SURROGATE_KEY_COLUMNS[name])
    cursor = run_sql(data_dir, load_plain_sql(name))
    assert df.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert expected, f"{name} has nothing to compare on this data"
    assert_same_rows(df, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 4) if isinstance(value, float) else value for value in row]
    )
