"""Passage-level deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, SPIRE 2010).

The corpus serves as its own reference and is partitioned into blocks by content (see ``stretches``).
A document segment can have a long match in only one block, so factorizing it against that block finds
the same long factors as factorizing it against every block.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filmlake.llm.arrays import hash_each, start_offsets, concat_ranges
from filmlake.llm.batches import map_rows
from filmlake.llm.stretches import MAX_SEGMENTS_PER_ANCHOR, WindowSpec, with_unique_runs

_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    max_stretches: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs at another position in the corpus.

    Returns ``(doc_id, n_words, spans, kept_text)`` per row. ``spans`` are the removed word ranges
    (end-exclusive); the remaining words retain their whitespace. All occurrences are removed, including
    overlapping ones within a document and those in duplicate rows. Words must match exactly. A null
    or empty text has zero words, and a text with fewer than ``min_words`` words is unchanged.
    ``max_stretches`` bounds the work per block and does not affect the result.
    """
    windows = WindowSpec(min_words, bytes.split, b" ".join, hash_each)
    return map_rows(
        with_unique_runs(documents, windows, windows_in_long_factors, max_stretches),
        ["data", "unique_runs"],
        partial(_remove_duplicate_passages, windows),
        "n_words long, spans array<struct<start: long, end: long>>, kept_text string",
    )


class ReferenceBlock:
    """A suffix array over token ids, sorted deeply enough to measure matches of up to ``depth`` tokens.

    The last token must be a unique sentinel.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self._ranks = [tokens.astype(np.int64)]
        for level in range(depth.bit_length()):
            ranks = self._ranks[-1]
            self._ranks.append(
                np.unique(
                    ranks << 32 | np.roll(ranks, -(1 << level)), return_inverse=True
                )[1]
            )
        self._suffixes = np.argsort(self._ranks.pop())
        self._places = np.empty_like(self._suffixes)
        self._places[self._suffixes] = np.arange(len(tokens))

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix between the suffix at each position and any other suffix."""
        predecessors, successors = (
            self._suffixes.take(self._places[positions] + offset, mode="wrap")
            for offset in (-1, 1)
        )
        return np.maximum(
            self._common_length(positions, predecessors),
            self._common_length(positions, successors),
        )

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length


def factorize_greedily(
    reference: ReferenceBlock, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Parse all token ranges at once, taking the longest match at each step. Return the factor starts and ends.

    Tokens that occur only once are skipped as literals.
    """
    factor_starts, factor_ends = [], []
    while len(starts):
        lengths = reference.longest_match(starts)
        factor_starts.append(starts[lengths > 0])
        factor_ends.append((starts + lengths)[lengths > 0])
        starts = starts + np.maximum(lengths, 1)
        starts, ends = starts[starts < ends], ends[starts < ends]
    return np.concatenate(factor_starts), np.concatenate(factor_ends)


def windows_in_long_factors(
    stretches: Sequence[bytes], copies: np.ndarray, width: int
) -> np.ndarray:
    """Return a boolean mask over all windows in the segments, marking those that occur more than once in the block."""
    duplicate_segments = [
        segment for segment, count in zip(stretches, copies) if count > 1
    ]
    tokens, starts, lengths = _encode_segments([*stretches, *duplicate_segments])
    starts = starts[: len(stretches)]
    lengths = lengths[: len(stretches)]
    reference = ReferenceBlock(tokens, int(lengths.max()))
    factor_starts, factor_ends = factorize_greedily(reference, starts, starts + lengths)

    is_duplicate = np.zeros(len(tokens), bool)
    first_crossing = np.maximum(factor_starts, factor_ends - width + 1)
    is_duplicate[concat_ranges(factor_starts, first_crossing - factor_starts)] = True

    # A factor boundary can split a duplicate window. If so, a match also extends past the factor's last token.
    needs_recheck = reference.longest_match(factor_ends - 1) > 1
    crossing_starts = concat_ranges(
        first_crossing[needs_recheck], (factor_ends - first_crossing)[needs_recheck]
    )
    is_duplicate[crossing_starts] = reference.longest_match(crossing_starts) >= width
    return is_duplicate[concat_ranges(starts, lengths - width + 1)]


def _encode_segments(
    stretches: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids with a unique separator after each segment, plus the segment offsets and lengths."""
    word_lists = pc.split_pattern(pa.array(stretches, pa.binary()), b" ")
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().to_numpy().astype(np.int64)
    separators = len(encoded.dictionary) + np.arange(len(lengths))
    return (
        np.insert(encoded.indices.to_numpy(), np.cumsum(lengths), separators),
        start_offsets(lengths + 1),
        lengths,
    )


def _remove_duplicate_passages(
    windows: WindowSpec, data: bytes, unique_runs: list[int] | None
) -> tuple[int, list, str]:
    n_words = len(data.split())
    spans = windows.repeated_spans(n_words, unique_runs)
    if spans:
        words_with_whitespace = _WORD_WITH_TRAILING_SPACE.findall(data)
        for start, end in spans:
            words_with_whitespace[start:end] = [b""] * (end - start)
        data = data[: len(data) - len(data.lstrip())] + b"".join(words_with_whitespace)
    return n_words, spans, data.decode(errors="replace")
