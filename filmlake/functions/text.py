"""String expressions for comma-separated lists, tokenization and whitespace handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_WORD = r"[\p{L}\p{N}]+"


def list_items(text: Column | str) -> Column:
    """Split a comma-separated list without trimming its items. Null or empty input returns null."""
    return F.split(F.nullif(text, F.lit("")), ",")


def distinct_items(text: Column | str) -> Column:
    """Return the sorted, distinct items of a comma-separated list, or an empty array if there are none."""
    return F.coalesce(F.sort_array(F.array_distinct(list_items(text))), F.array())


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of letters and numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{_SPACE}*+\z")
