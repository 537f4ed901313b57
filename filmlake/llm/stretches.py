"""Co-locate identical windows of a corpus without shuffling each window individually.

A window is ``width`` consecutive tokens. Its *anchor* (minimizer) is the minimum hash over its shorter
n-grams, so identical windows have the same anchor. Adjacent windows usually share an anchor and are
shuffled together as one *segment* of text, also called a stretch. The steps are:

1. A segment with a globally unique anchor cannot be a duplicate, so only its anchor is shuffled.
2. Identical segments are pre-aggregated with a count before the shuffle, avoiding skew from frequent passages.
3. An anchor that is still skewed, with more distinct segments than a block should hold or than the
   average task receives, is split using anchors over longer n-grams.
4. Segments are partitioned into blocks by anchor, and a *matcher* compares the text within each block.

Hashes are used only for partitioning, so the result is exact. Only the *unique* windows are reported:
each belongs to one document, so results never need joining back to every occurrence of a frequent passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.arrays import concat_ranges, rolling_hashes, rolling_argmin
from filmlake.llm.batches import map_rows
from filmlake.llm.documents import row_key, text_bytes
from filmlake.operators.combining import broadcast_if_small, join_skewed, union_all
from filmlake.operators.parallel import get_shuffle_partitions, repartition_by_keys
from filmlake.sources.scratch import materialize, materialize_with_count

# Takes a block's segments, their occurrence counts and the window width. Returns a duplicate flag per window.
Matcher = Callable[[Sequence[bytes], np.ndarray, int], np.ndarray]

MAX_SEGMENTS_PER_ANCHOR = 2048

# Groups this small are cheap to process, even if they exceed the average load per task.
_SMALL_GROUP_SEGMENTS = 128
_BLOCK_BYTES = 1 << 19
_WINDOW_BATCH_SIZE = 1 << 16
_SPLIT_FACTOR = 8
_SEGMENTS_SCHEMA = (
    "stretches array<struct<anchor: long, content: binary, start: long, copies: long>>"
)


@dataclass(frozen=True)
class WindowSpec:
    """Sliding windows of ``width`` tokens.

    ``split`` tokenizes a text, ``join`` is its inverse, and ``codes`` maps tokens to integers.
    A run of consecutive windows is packed into one integer as ``first << 32 | count``.
    """

    width: int
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("A window needs at least one token.")

    def anchored_runs(
        self, tokens: Sequence, max_run_len: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors and, for each, the run of at most ``max_run_len`` windows that share it."""
        anchors = [np.empty(0, np.int64)]
        runs = [np.empty(0, np.int64)]
        for offset in range(0, len(tokens) - self.width + 1, _WINDOW_BATCH_SIZE):
            codes = self.codes(
                tokens[offset : offset + _WINDOW_BATCH_SIZE + self.width - 1]
            )
            hashes = rolling_hashes(codes, self.width - max_run_len + 1)
            argmins = rolling_argmin(hashes >> 32, max_run_len)
            boundaries = np.concatenate(
                [[0], np.flatnonzero(argmins[1:] != argmins[:-1]) + 1, [len(argmins)]]
            )
            anchors.append(hashes[argmins[boundaries[:-1]]].view(np.int64))
            runs.append(
                (boundaries[:-1] + offset) << 32 | (boundaries[1:] - boundaries[:-1])
            )
        return np.concatenate(anchors), np.concatenate(runs)

    def stretches(
        self,
        data: bytes,
        max_run_len: int,
        start: int = 0,
        copies: int = 1,
        skip: Sequence[int] = (),
    ) -> list:
        """Return a text's distinct ``(anchor, content, start, copies)`` segments, excluding the runs in ``skip``."""
        tokens = self.split(data)
        skipped_runs = set(skip)
        segments = {}
        if sum(run & 0xFFFFFFFF for run in skipped_runs) > len(tokens) - self.width:
            return []
        anchors, runs = self.anchored_runs(tokens, max_run_len)
        for anchor, run in zip(anchors.data, runs.data):
            if run not in skipped_runs:
                first, count = divmod(run, 1 << 32)
                content = self.join(tokens[first : first + count + self.width - 1])
                segments.setdefault(content, [anchor, content, start + first, 0])[
                    -1
                ] += copies
        return [tuple(segment) for segment in segments.values()]

    def repeated_spans(
        self, n_tokens: int, unique_runs: Sequence[int] | None
    ) -> list[tuple[int, int]]:
        """Return the maximal token ranges covered by windows that are not in ``unique_runs``."""
        spans, position = [], 0
        for run in [
            *sorted(unique_runs or ()),
            max(n_tokens - self.width + 1, 0) << 32,
        ]:
            first, count = divmod(run, 1 << 32)
            if position < first:
                start = (
                    spans.pop()[0] if spans and position <= spans[-1][1] else position
                )
                spans.append((start, first + self.width - 1))
            position = first + count
        return spans


def with_unique_runs(
    documents: DataFrame, windows: WindowSpec, matcher: Matcher, max_stretches: int
) -> DataFrame:
    """Return ``(doc_id, data, unique_runs)`` per input row.

    ``data`` is the text as bytes. ``unique_runs`` lists the runs of windows that occur only once in
    the corpus, and is null if there are none.
    """
    texts = documents.select(row_key().alias("key"), text_bytes().alias("data"))
    max_run_len = max(windows.width * 3 // 4, 1)
    unique_anchor_runs = materialize(
        _find_runs_with_unique_anchor(texts, windows, max_run_len)
    )
    candidates = map_rows(
        texts.join(unique_anchor_runs, "key", "left"),
        ["data", "unique_runs"],
        lambda data, unique_runs: (
            windows.stretches(data, max_run_len, skip=unique_runs or ()),
        ),
        _SEGMENTS_SCHEMA,
    )
    segments, n_segments = materialize_with_count(_merged(candidates))
    max_per_anchor = min(
        max_stretches,
        max(
            n_segments // get_shuffle_partitions(documents.sparkSession),
            _SMALL_GROUP_SEGMENTS,
        ),
    )
    unmatched = _find_unmatched_runs(
        _split_skewed_groups(segments, windows, max_run_len, max_per_anchor),
        windows,
        matcher,
    )
    all_unique_runs = (
        unique_anchor_runs.unionByName(_collect_runs_by_document(unmatched))
        .groupBy("key")
        .agg(F.flatten(F.collect_list("unique_runs")).alias("unique_runs"))
    )
    return join_skewed(texts, all_unique_runs, "key", "left").select(
        "key.doc_id", "data", "unique_runs"
    )


def _find_runs_with_unique_anchor(
    texts: DataFrame, windows: WindowSpec, max_run_len: int
) -> DataFrame:
    def count_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchors, runs = windows.anchored_runs(windows.split(data), max_run_len)
        anchors, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        return anchors, runs[first_indices], counts

    return _collect_runs_by_document(
        map_rows(
            texts,
            ["data"],
            count_anchors,
            "anchor array<long>, run array<long>, copies array<long>",
        )
        .select("key.*", F.inline(F.arrays_zip("anchor", "run", "copies")))
        .groupBy("anchor")
        .agg(
            F.sum("copies").alias("copies"),
            *_single_row_aggregates("doc_id", "text_hash", "run"),
        )
        .filter("copies = 1")
    )


def _merged(segmented: DataFrame) -> DataFrame:
    """Explode the ``stretches`` arrays and return one row per distinct segment with its total ``copies``."""
    return (
        segmented.select("key.*", F.inline("stretches"))
        .groupBy("anchor", "content")
        .agg(
            F.sum("copies").alias("copies"),
            *_single_row_aggregates("doc_id", "text_hash", "start"),
        )
    )


def _split_skewed_groups(
    segments: DataFrame, windows: WindowSpec, max_run_len: int, max_stretches: int
) -> DataFrame:
    """Recursively split ``segments`` until no anchor has more than ``max_stretches`` of them.

    ``segments`` must be distinct and materialized. The recursion stops at the latest when a segment
    is a single window, whose anchor is the hash of the entire window.
    """
    hot_anchors, n_hot = materialize_with_count(
        segments.groupBy("anchor").count().filter(F.col("count") > max_stretches)
    )
    if not n_hot or max_run_len == 1:
        return segments
    hot_anchors = broadcast_if_small(hot_anchors, n_hot)
    next_run_len = max(max_run_len // _SPLIT_FACTOR, 1)
    subsegments = map_rows(
        repartition_by_keys(
            segments.join(hot_anchors, "anchor", "left_semi"), "content"
        ).select(
            F.struct("doc_id", "text_hash").alias("key"), "content", "start", "copies"
        ),
        ["content", "start", "copies"],
        lambda content, start, copies: (
            windows.stretches(content, next_run_len, start, copies),
        ),
        _SEGMENTS_SCHEMA,
    )
    non_skewed = segments.join(hot_anchors, "anchor", "left_anti")
    return union_all(
        [
            non_skewed,
            _split_skewed_groups(
                materialize(_merged(subsegments)), windows, next_run_len, max_stretches
            ),
        ]
    )


def _find_unmatched_runs(
    segments: DataFrame, windows: WindowSpec, matcher: Matcher
) -> DataFrame:
    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_anchor_blocks(batches):
            _, contents, copies, starts, doc_ids, text_hashes = zip(*block)
            window_counts = (
                np.array([len(windows.split(content)) for content in contents])
                - windows.width
                + 1
            )
            is_unique = ~matcher(contents, np.array(copies), windows.width)
            segment_ids = np.repeat(np.arange(len(block)), window_counts)[is_unique]
            positions = concat_ranges(np.array(starts), window_counts)[is_unique]
            run_starts = np.flatnonzero(
                (np.diff(segment_ids, prepend=-1) != 0)
                | (np.diff(positions, prepend=-1) != 1)
            )
            runs = positions[run_starts] << 32 | np.diff(
                run_starts, append=len(positions)
            )
            keys = [
                pa.array(column, pa.int64()).take(segment_ids[run_starts])
                for column in (doc_ids, text_hashes)
            ]
            yield pa.record_batch([*keys, runs], ["doc_id", "text_hash", "run"])

    return (
        repartition_by_keys(segments, "anchor")
        .sortWithinPartitions("anchor")
        .select("anchor", "content", "copies", "start", "doc_id", "text_hash")
        .mapInArrow(match_blocks, "doc_id long, text_hash long, run long")
    )


def _iter_anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group ``(anchor, content, ...)`` rows, sorted by anchor, into blocks without splitting any anchor's rows."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    block, n_bytes = [], 0
    for _, segments in groupby(rows, itemgetter(0)):
        for segment in segments:
            block.append(segment)
            n_bytes += len(segment[1])
        if n_bytes >= _BLOCK_BYTES:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _single_row_aggregates(*columns: str) -> list:
    """Return aggregates that preserve ``columns`` for single-row groups. Their values are unused for larger groups."""
    return [F.max(column).alias(column) for column in columns]


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    # A document's unique runs come from a single input row, so the collected list is bounded by its text length.
    return (
        runs.repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list("run").alias("unique_runs"))
        .select(F.struct("doc_id", "text_hash").alias("key"), "unique_runs")
    )
