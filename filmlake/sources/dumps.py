"""Tab-separated text dumps in PostgreSQL's ``COPY`` text format.

Each row is exactly one line regardless of its values, so dumps are splittable and can be read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARKER = "\\N"

# Control characters and their escape sequences. A backslash is escaped by doubling it.
ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\v": "\\v"}


def write_dump(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a text dump to a new directory."""
    fields = [
        F.coalesce(_escape(F.col(name).cast("string")), F.lit(NULL_MARKER))
        for name in df.columns
    ]
    df.select(F.concat_ws("\t", *fields)).write.text(path)


def read_dump(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a dump with the given schema, adding a ``malformed_line`` column that is null for valid rows.

    A line is malformed if it has the wrong number of fields or a field cannot be cast to its column's type.
    """
    schema_fields = StructType.fromDDL(schema).fields
    is_malformed = F.size("fields") != len(schema_fields)
    parsed_cols = []
    for index, field in enumerate(schema_fields):
        raw_value = F.nullif(F.get("fields", index), F.lit(NULL_MARKER))
        if isinstance(field.dataType, StringType):
            value = _unescape(raw_value)
        else:
            value = raw_value.try_cast(field.dataType)
            is_malformed |= raw_value.isNotNull() & value.isNull()
        parsed_cols.append(value.alias(field.name))
    lines_df = spark.read.text(path).withColumn("fields", F.split("value", "\t"))
    return lines_df.select(
        *parsed_cols, F.when(is_malformed, F.col("value")).alias("malformed_line")
    )


def _escape(text: Column) -> Column:
    for character, escape_sequence in {"\\": "\\\\", **ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return text


def _unescape(field: Column) -> Column:
    # Temporarily replace each escaped backslash with a placeholder so that its second backslash
    # is not read as the start of another escape sequence.
    for escape_sequence, replacement in [
        ("\\\\", "\\-"),
        *zip(ESCAPES.values(), ESCAPES),
        ("\\-", "\\"),
    ]:
        field = F.replace(field, F.lit(escape_sequence), F.lit(replacement))
    return field
