"""HyperMinHash sketches of sets (Yu and Weber, IEEE TKDE 2020).

Element hashes are partitioned into buckets. A 16-bit register stores each bucket's minimum as its
leading-zero count and the bits after the first set bit. Empty buckets are filled from other buckets by
densification (Shrivastava, ICML 2017), so LSH banding works for small sets as well as large ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.llm.arrays import hash_each

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_REGISTER = np.dtype("<u2")
_FRACTION_BITS = 53
# Register collision probability for two disjoint sets of equal size, multiplied by 2 ** MANTISSA_BITS.
_COLLISION_CONSTANT = 0.169919487159739


def _build_densification_order() -> np.ndarray:
    """Return a separate pseudorandom permutation of all buckets for each bucket."""
    sort_keys = hash_each(
        [pair.to_bytes(4, "little") for pair in range(BUCKETS * BUCKETS)]
    )
    return np.argsort(sort_keys.reshape(BUCKETS, BUCKETS), axis=1).astype(np.uint8)


_DENSIFICATION_ORDER = _build_densification_order()


def sketch(hashes: np.ndarray) -> bytes:
    """Compute the sketch registers for a non-empty set of sorted 64-bit hashes."""
    buckets, first_indices = np.unique(hashes >> (64 - BUCKET_BITS), return_index=True)
    minima = (hashes[first_indices] << BUCKET_BITS) >> (64 - _FRACTION_BITS) | 1
    fractions, bit_lengths = np.frexp(minima.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)

    registers = np.zeros(BUCKETS, _REGISTER)
    filled = np.zeros(BUCKETS, bool)
    registers[buckets] = (_FRACTION_BITS - bit_lengths) << MANTISSA_BITS | mantissas
    filled[buckets] = True
    probe_order = _DENSIFICATION_ORDER[~filled]
    registers[~filled] = registers[
        probe_order[
            np.arange(len(probe_order)), filled.take(probe_order).argmax(axis=1)
        ]
    ]
    return registers.tobytes()


def estimate_jaccard(
    sketch_a: bytes, size_a: int, sketch_b: bytes, size_b: int
) -> float:
    """Estimate Jaccard similarity as the fraction of matching registers, corrected for random register collisions."""
    match_rate = (
        np.count_nonzero(
            np.frombuffer(sketch_a, _REGISTER) == np.frombuffer(sketch_b, _REGISTER)
        )
        / BUCKETS
    )
    load_a = max(size_a, BUCKETS)
    load_b = max(size_b, BUCKETS)
    collision_rate = (
        _COLLISION_CONSTANT
        * 4
        * load_a
        * load_b
        / (load_a + load_b) ** 2
        / (1 << MANTISSA_BITS)
    )
    return max(match_rate - collision_rate, 0.0) / (1 - collision_rate)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest band, in registers, whose false-negative rate at ``similarity`` is at most ``miss_rate``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def band_keys(sketch_col: str, width: int) -> Column:
    """Return an array with one hash per LSH band of ``width`` registers."""
    band_bytes = width * _REGISTER.itemsize
    bands = range(BUCKETS // width)
    return F.array(
        *(
            F.expr(
                f"xxhash64({band}, substring({sketch_col}, {band * band_bytes + 1}, {band_bytes}))"
            )
            for band in bands
        )
    )
