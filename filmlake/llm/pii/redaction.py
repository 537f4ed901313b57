"""Detect and redact PII with the base patterns and the candidate model, in a single scan without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.llm.pii.patterns import (
    BASE_PATTERNS,
    KINDS,
    PREFILTER_PATTERN,
    base_spans_sql,
    candidate_spans_sql,
    sql_let,
    prefix_scan_sql,
)
from filmlake.llm.pii.training import CandidateModel


def detect_pii_spans(model: CandidateModel, column: str = "text") -> Column:
    """Return an array of ``(kind, start, end, probability)``, sorted by start and then by ``patterns.KINDS`` order.

    Offsets are zero-based code point positions, with an exclusive end. Base spans have probability 1 and
    are always kept, even if they overlap. An accepted candidate is dropped if another span contains it.
    Null or empty text has no spans.
    """
    sorted_entries = f"sort_array(transform({_sorted_spans_sql(model, column)}, span -> struct(span.start, span.rank, span AS span)))"
    fields = ", ".join(
        f"'{name}', entry.span.{name}"
        for name in ("kind", "start", "end", "probability")
    )
    return F.expr(f"transform({sorted_entries}, entry -> named_struct({fields}))")


def redact_pii(model: CandidateModel, column: str = "text") -> Column:
    """Replace each span found by ``detect_pii_spans`` with a label such as ``[EMAIL]``.

    Overlapping spans are merged and replaced with the first span's label. Text without spans,
    including null, is returned unchanged.
    """

    def slice_sql(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so slicing needs no scan from the start. The prepended space preserves a leading BOM as text.
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"substring(decode(concat(encode(' ', 'UTF-32'), {byte_slice}), 'UTF-32'), 2)"

    prev_max_end = "if(i = 0, 0, reach[i - 1])"
    segment = f"if(span.start < {prev_max_end}, '', concat({slice_sql(prev_max_end, 'span.start')}, '[', upper(span.kind), ']'))"
    trailing_text = slice_sql("array_max(reach)", "int(length(wide) / 4)")
    concatenated = f"concat(array_join(transform(spans, (span, i) -> {segment}), ''), {trailing_text})"
    redacted = sql_let(
        "wide",
        "encode(original, 'UTF-32')",
        sql_let("reach", prefix_scan_sql("spans.end", "greatest"), concatenated),
    )
    result = sql_let(
        "spans",
        _sorted_spans_sql(model, "original"),
        f"if(size(spans) = 0, original, {redacted})",
    )
    return F.expr(sql_let("original", f"`{column}`", result))


def _sorted_spans_sql(model: CandidateModel, column: str) -> str:
    """Return SQL for the spans sorted by start, longest first, so each span precedes any span it contains."""

    def sortable_spans_sql(matches: str, probability: str) -> str:
        rank = f"array_position(array({', '.join(map(repr, KINDS))}), found.kind)"
        return (
            f"transform({matches}, found -> named_struct('start', found.start, 'shortness', -found.end, "
            f"'rank', {rank}, 'kind', found.kind, 'end', found.end, 'probability', {probability}))"
        )

    scored = sortable_spans_sql(
        candidate_spans_sql("whole"), model.probability("found")
    )
    accepted = (
        f"filter({scored}, span -> span.probability >= {model.threshold('span.kind')})"
    )
    keep_condition = (
        f"span.rank <= {len(BASE_PATTERNS)} OR if(i = 0, true, span.end > reach[i - 1])"
    )
    filtered = sql_let(
        "reach",
        prefix_scan_sql("proposed.end", "greatest"),
        f"filter(proposed, (span, i) -> {keep_condition})",
    )
    spans = sql_let(
        "proposed",
        f"sort_array(concat({sortable_spans_sql(base_spans_sql('whole'), '1D')}, {accepted}))",
        filtered,
    )
    return sql_let(
        "whole",
        f"`{column}`",
        f"if(whole RLIKE r'{PREFILTER_PATTERN}', {spans}, array())",
    )
