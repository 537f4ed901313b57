"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes that share their first ``min_bytes`` bytes are routed to the same block (see ``stretches``).
Each block is sorted with a most-significant-digit (MSD) radix sort that stops at that depth. The
suffixes that remain tied are exactly the duplicate windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from filmlake.llm.arrays import start_offsets, concat_ranges
from filmlake.llm.batches import map_rows
from filmlake.llm.stretches import MAX_SEGMENTS_PER_ANCHOR, WindowSpec, with_unique_runs

_DIGIT_BYTES = 8


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 400,
    max_stretches: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Returns ``(doc_id, n_bytes, spans, kept)`` per input row. ``spans`` are the maximal removed ranges,
    with exclusive ends. ``kept`` is binary because a span may end inside a multi-byte character. All
    occurrences are removed, including overlapping ones within a document and those in duplicate rows.
    Null text is treated as empty, and text shorter than ``min_bytes`` is left unchanged.
    ``max_stretches`` limits the work per block and never affects the result.
    """
    windows = WindowSpec(
        min_bytes, bytes, bytes, partial(np.frombuffer, dtype=np.uint8)
    )
    return map_rows(
        with_unique_runs(documents, windows, windows_in_equal_groups, max_stretches),
        ["data", "unique_runs"],
        partial(_remove_duplicate_spans, windows),
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def sort_suffixes(
    data: bytes, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``depth`` bytes, and a mask of those tied with another suffix.

    Each pass reads the next digit of the suffixes that are still tied and sorts only the groups that digit splits.
    """
    all_digits = np.ndarray(
        len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=(1,)
    ).astype(np.uint64)
    order = suffixes.copy()
    tied = np.arange(len(order))
    is_group_start = tied == 0
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = all_digits[offset:][order[tied]] >> (
            8 * max(offset + _DIGIT_BYTES - depth, 0)
        )
        splits = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        boundaries = np.append(np.flatnonzero(is_group_start), len(tied))
        groups = np.unique(np.searchsorted(boundaries, splits, "right")) - 1
        sizes = boundaries[groups + 1] - boundaries[groups]
        indices = concat_ranges(boundaries[groups], sizes)
        sorted_indices = indices[
            np.lexsort((digits[indices], np.repeat(groups, sizes)))
        ]
        order[tied[indices]], digits[indices] = (
            order[tied[sorted_indices]],
            digits[sorted_indices],
        )

        is_group_start[1:] |= digits[1:] != digits[:-1]
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        tied = tied[~is_singleton]
        is_group_start = is_group_start[~is_singleton]
    return order, np.bincount(tied, minlength=len(order)) > 0


def windows_in_equal_groups(
    stretches: Sequence[bytes], copies: np.ndarray, width: int
) -> np.ndarray:
    """Flag each window that equals another window or belongs to a segment with multiple copies."""
    lengths = np.array([len(segment) for segment in stretches])
    suffixes = concat_ranges(start_offsets(lengths), lengths - width + 1)
    order, is_tied = sort_suffixes(b"".join(stretches), suffixes, width)
    is_duplicate = np.repeat(copies > 1, lengths)
    is_duplicate[order[is_tied]] = True
    return is_duplicate[suffixes]


def _remove_duplicate_spans(
    windows: WindowSpec, data: bytes, unique_runs: list[int] | None
) -> tuple[int, list, bytes]:
    spans = windows.repeated_spans(len(data), unique_runs)
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return (
        len(data),
        spans,
        b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    )
