"""Column expressions for document corpora."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching the behavior of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text, with nulls replaced by an empty string."""
    return F.coalesce(column, F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def words(column: str = "text") -> Column:
    """Split the text into an array of words."""
    return F.regexp_extract_all(text_or_empty(column), F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Return a struct key for joining results to documents. Unlike ``doc_id``, only duplicate rows share it."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name = f"_{name}"
    return name
