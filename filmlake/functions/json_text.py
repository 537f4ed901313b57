"""Strict validation and field extraction for JSON strings.

Spark's JSON functions are lenient: they accept trailing characters, coerce numbers to strings and
have no nesting limit. These expressions provide strict semantics without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 tokens. A malformed string matches without its closing quote.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+("?)'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_WHITESPACE = r"[ \t\n\r]*+"

# Grammar for normalized JSON, in which every string is "" and every other complete value is 0.
_VALUE = rf'{_WHITESPACE}(?:""|0){_WHITESPACE}'
_MEMBER = rf'{_WHITESPACE}""{_WHITESPACE}:{_VALUE}'
_INNERMOST_CONTAINER = rf"\[(?:{_VALUE}(?:,{_VALUE})*+|{_WHITESPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}}"


def is_strict_json(text: Column, max_depth: int) -> Column:
    """Check whether the text is exactly one JSON value with at most ``max_depth`` nesting levels.

    Strings and scalars are first normalized to placeholders. Each pass then replaces the innermost
    arrays and objects with a placeholder, removing one level. Valid JSON reduces to a single value.
    """
    normalized = F.regexp_replace(F.regexp_replace(text, _STRING, '"$1'), _SCALAR, "0")
    num_passes = F.least(F.regexp_count(text, F.lit(r"[\[{]")), F.lit(max_depth))
    reduced = F.aggregate(
        F.array_repeat(F.lit(0), num_passes),
        normalized,
        lambda acc, _: F.regexp_replace(acc, _INNERMOST_CONTAINER, "0"),
    )
    return reduced.rlike(rf"\A{_VALUE}\z")


def get_string_field(text: Column, name: str) -> Column:
    """Extract a top-level field from valid JSON, or null if it is not a string. Duplicate keys use the last value.

    Every string is prefixed with ``s`` before parsing. No other JSON value starts with that letter,
    so the prefix distinguishes actual strings from the numbers and objects that ``from_json`` stringifies.
    """
    prefixed_json = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    value = F.from_json(prefixed_json, f"`s{name}` string")[f"s{name}"]
    return F.get(F.regexp_extract_all(value, F.lit(r"(?s)\As(.*)"), 1), 0)
