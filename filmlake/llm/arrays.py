"""NumPy utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

# Odd multipliers from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def hash_each(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def rolling_hashes(codes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` codes."""
    hashes = codes.astype(np.uint64)
    for step in _doubling_steps(window_size):
        mixed = hashes[:-step] * _HASH_MULTIPLIERS[0]
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
    return hashes * _HASH_MULTIPLIERS[1]


def rolling_argmin(ranks: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index in ``ranks`` of each sliding window's leftmost minimum. Ranks must fit in 32 bits."""
    packed = ranks.astype(np.uint64) << 32 | np.arange(len(ranks), dtype=np.uint64)
    for step in _doubling_steps(window_size):
        packed = np.minimum(packed[:-step], packed[step:])
    return (packed & 0xFFFFFFFF).view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _doubling_steps(window_size: int) -> Iterator[int]:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        yield step
        current_size += step
