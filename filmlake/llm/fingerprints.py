"""Similarity digests built from statistically improbable features (Roussev, Advances in Digital Forensics VI, 2010).

Each byte window is ranked by the rarity of its entropy level. Each run of consecutive windows votes for
its rarest window, and windows with enough votes become features. Selection depends only on nearby bytes,
so texts that share a passage share its features. Features are inserted into a sequence of small Bloom
filters, and two digests are compared by their bit overlap beyond what is expected by chance.

Texts of one or two lines have so few features that a single edit can change all of them, so their
features are supplemented with the rarest narrow windows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.arrays import hash_each, rolling_hashes, rolling_argmin
from filmlake.llm.batches import map_slices, iter_slices
from filmlake.llm.documents import text_bytes

WINDOW_BYTES = 32
NARROW_WINDOW_BYTES = 8
ENTROPY_LEVELS = 1000
MIN_VOTES = 8
MIN_FEATURES = 12
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# On a scale of 0 to ENTROPY_LEVELS: the typical entropy of prose, and the threshold below which a window is padding.
_TYPICAL_ENTROPY = 730
_PADDING_ENTROPY = 100
_EXCLUDED_RANK = ENTROPY_LEVELS + 1

_WINDOW_BATCH_SIZE = 1 << 15
_FIXED_POINT_SCALE = 1 << 16
_NOISE_DEVIATIONS = 2


def rank_by_rarity(frequencies: np.ndarray) -> np.ndarray:
    """Rank entropy levels by frequency, with 0 for the rarest. Padding levels are excluded from selection."""
    precedence = np.argsort(np.argsort(frequencies, kind="stable"))
    precedence[:_PADDING_ENTROPY] = _EXCLUDED_RANK
    return precedence


PROSE_PRECEDENCE = rank_by_rarity(
    -np.abs(np.arange(ENTROPY_LEVELS + 1) - _TYPICAL_ENTROPY)
)


def _compute_entropy_deltas(width: int) -> np.ndarray:
    """Return the change in window entropy from adding a byte, indexed by that byte's current count in the window."""
    probabilities = np.arange(1, width + 1) / width
    terms = np.rint(
        -probabilities
        * np.log2(probabilities)
        / np.log2(width)
        * ENTROPY_LEVELS
        * _FIXED_POINT_SCALE
    )
    return np.diff(terms, prepend=0).astype(np.int64)


_ENTROPY_DELTAS = {
    width: _compute_entropy_deltas(width)
    for width in (WINDOW_BYTES, NARROW_WINDOW_BYTES)
}


def compute_precedence(documents: DataFrame) -> np.ndarray:
    """Rank entropy levels by their rarity across all windows in a corpus. Use this for non-prose text."""

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_LEVELS + 1, np.int64)
        for batch in batches:
            for data in batch.column(0):
                counts += np.bincount(
                    compute_window_entropies(data.as_py()), minlength=len(counts)
                )
        yield pa.record_batch([np.arange(len(counts)), counts], ["level", "windows"])

    counts_df = documents.select(text_bytes().alias("data")).mapInArrow(
        count_levels, "level long, windows long"
    )
    totals = dict(counts_df.groupBy("level").sum("windows").collect())
    return rank_by_rarity(
        np.array([totals.get(level, 0) for level in range(ENTROPY_LEVELS + 1)])
    )


def fingerprint(
    column: str = "text", precedence: np.ndarray = PROSE_PRECEDENCE
) -> Column:
    """Return the text's Base64 digest. Digests are comparable only if built with the same ``precedence``.

    Identical texts have identical digests, and a null or empty text has an empty digest. A text that is
    too short or too repetitive to yield features is hashed whole as a single feature.
    """

    @F.arrow_udf("string")
    def text_digest(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                digest(data, precedence)
                for chunk in iter_slices(texts)
                for data in chunk.to_pylist()
            ],
            pa.string(),
        )

    return text_digest(text_bytes(column))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score the similarity of two fingerprints from 0 to 1. Null counts as empty and scores 0 against non-empty ones."""

    @F.arrow_udf("double")
    def digest_likeness(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(
            left_digests.fill_null("").to_pylist(),
            right_digests.fill_null("").to_pylist(),
        )
        return pa.array([compare_digests(*pair) for pair in pairs], pa.float64())

    return digest_likeness(left, right)


def compare_versions(
    df: DataFrame, original_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Replace each text column with ``<name>_fingerprint`` and add ``<name>_likeness`` for each version.

    Equivalent to applying ``fingerprint`` and then ``fingerprint_similarity`` against ``original_col``,
    but runs in a single pass and computes each distinct text's digest only once per slice.
    """

    def compare_slice(*columns: list[bytes]) -> Iterator[tuple]:
        digests = {data: digest(data) for data in set().union(*columns)}
        for texts in zip(*columns):
            original, *versions = (digests[data] for data in texts)
            yield original, *versions, *(
                compare_digests(original, version) for version in versions
            )

    text_cols = [original_col, *version_cols]
    output_types = {f"{name}_fingerprint": "string" for name in text_cols} | {
        f"{name}_likeness": "double" for name in version_cols
    }
    binary_df = df.drop(*output_types).withColumns(
        {name: text_bytes(name) for name in text_cols}
    )
    return map_slices(
        binary_df,
        text_cols,
        compare_slice,
        ", ".join(f"`{name}` {dtype}" for name, dtype in output_types.items()),
    )


def compute_window_entropies(data: bytes, width: int = WINDOW_BYTES) -> np.ndarray:
    """Return the entropy level of each sliding window. ``width`` must be ``WINDOW_BYTES`` or ``NARROW_WINDOW_BYTES``."""
    levels = [np.empty(0, np.int64)]
    deltas = _ENTROPY_DELTAS[width]
    for start in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        # Left-pad with zeros so the window starts at entropy 0, then update it incrementally for each byte.
        padded = np.frombuffer(
            bytes(width) + data[start : start + _WINDOW_BATCH_SIZE + width - 1],
            np.uint8,
        )
        shifted = sliding_window_view(padded, len(padded) - width)
        outgoing_counts, incoming_counts = (
            (shifted[1:-1] == shifted[end]).view(np.uint8).sum(0, np.uint8)
            for end in (0, -1)
        )
        levels.append(
            np.cumsum(deltas.take(incoming_counts) - deltas.take(outgoing_counts))[
                width - 1 :
            ]
            // _FIXED_POINT_SCALE
        )
    return np.concatenate(levels)


def select_features(
    data: bytes, precedence: np.ndarray = PROSE_PRECEDENCE
) -> list[bytes]:
    """Return the distinct windows that receive enough votes, in text order."""
    ranks = precedence.take(compute_window_entropies(data))
    min_positions = rolling_argmin(ranks, min(WINDOW_BYTES, len(ranks)))
    votes = np.bincount(min_positions, minlength=len(ranks))
    feature_starts = np.flatnonzero(
        (votes >= min(MIN_VOTES, votes.max(initial=1))) & (ranks != _EXCLUDED_RANK)
    )
    return list(
        dict.fromkeys(
            [data[start : start + WINDOW_BYTES] for start in feature_starts.tolist()]
        )
    )


def select_narrow_features(data: bytes, count: int) -> list[bytes]:
    """Return the ``count`` distinct narrow windows with the lowest entropy, excluding padding. Ties are broken by hash.

    Narrow windows rarely contain a repeated byte, so lower entropy means a rarer window.
    """
    levels = compute_window_entropies(data, NARROW_WINDOW_BYTES)
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), NARROW_WINDOW_BYTES)
    starts = np.unique(hashes, return_index=True)[1]
    starts = starts[levels[starts] >= _PADDING_ENTROPY]
    feature_starts = starts[np.argsort(levels[starts], kind="stable")[:count]]
    return [
        data[start : start + NARROW_WINDOW_BYTES] for start in feature_starts.tolist()
    ]


def digest(data: bytes, precedence: np.ndarray = PROSE_PRECEDENCE) -> str:
    """Build the sequence of Bloom filters for one text and return it Base64-encoded."""
    if not data:
        return ""
    features = select_features(data, precedence)
    if len(features) < MIN_FEATURES:
        features += select_narrow_features(data, MIN_FEATURES - len(features))
    hashes = hash_each(features or [data])
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * (
        FILTER_BITS.bit_length() - 1
    )
    filter_indices = np.arange(len(hashes)) // FEATURES_PER_FILTER
    filters = np.zeros((filter_indices[-1] + 1, FILTER_BITS), bool)
    filters[
        filter_indices[:, None], (hashes[:, None] >> shifts) & (FILTER_BITS - 1)
    ] = True
    return base64.b64encode(np.packbits(filters)).decode()


def compare_digests(left: str, right: str) -> float:
    """Return each filter's best above-chance overlap with the other digest, averaged over both and weighted by set bits."""
    if left == right or not left or not right:
        return float(left == right)
    shorter, longer = (
        np.frombuffer(base64.b64decode(encoded), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for encoded in sorted((left, right), key=len)
    )
    longer_bits = np.bitwise_count(longer).sum(axis=1, dtype=np.int64)
    density = longer_bits / FILTER_BITS
    longer_scores = np.zeros(len(longer))
    matched_bits = 0.0
    total_bits = int(longer_bits.sum())
    for bloom_filter in shorter:
        set_bits = int(np.bitwise_count(bloom_filter).sum())
        stddev = np.sqrt(
            set_bits * density * (1 - density) * (1 - set_bits / FILTER_BITS)
        )
        noise_floor = set_bits * density + _NOISE_DEVIATIONS * stddev
        excess_overlap = np.maximum(
            np.bitwise_count(longer & bloom_filter).sum(axis=1) - noise_floor, 0
        )
        longer_scores = np.maximum(
            longer_scores, excess_overlap / np.maximum(longer_bits - noise_floor, 1)
        )
        matched_bits += (
            set_bits * (excess_overlap / np.maximum(set_bits - noise_floor, 1)).max()
        )
        total_bits += set_bits
    return round(float(matched_bits + longer_scores @ longer_bits) / total_bits, 6)
