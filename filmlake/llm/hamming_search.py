"""Exact nearest-neighbour search over binary codes by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into ``m`` segments, with one hash table per segment. Codes within ``m * r + j`` bits of a
query differ from it by at most ``r`` bits in one of the first ``j + 1`` segments, or by fewer in a later one.
The search therefore expands one segment at a time and stops once its radius covers the query's k-th distance.

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches
one shard for one block, and the per-shard results are merged. Shards are searched in waves of increasing
size. A query's k-th distance after one wave is its maximum search radius (``reach``) in the next, so most
shards are probed only to the small radius needed for the full table, and most return no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from filmlake.llm.arrays import start_offsets, concat_ranges
from filmlake.operators.combining import join_skewed
from filmlake.operators.parallel import repartition_by_keys
from filmlake.sources.scratch import materialize, materialize_with_metrics

CODES_PER_SHARD = 1 << 18
# Sentinel position for a missing neighbour.
NO_MATCH = 0xFFFFFFFF

_SEGMENT_BITS = 16
_BATCH_SIZE = 1 << 19
_WAVE_GROWTH = 8


def sign_code(vector_col: str) -> Column:
    """Encode a vector as one bit per dimension, set for positive values. Return null for a null or empty vector."""
    values = F.col(vector_col)

    def encode_nibble(index: Column) -> Column:
        signs = [
            F.nanvl(F.get(values, index * 4 + offset), F.lit(0.0)) > 0
            for offset in range(4)
        ]
        return F.hex(
            sum(
                F.when(is_positive, 8 >> offset).otherwise(0)
                for offset, is_positive in enumerate(signs)
            )
        )

    nibbles = F.transform(
        F.sequence(F.lit(0), (F.ceil(F.size(values) / 8) * 2 - 1).cast("int")),
        encode_nibble,
    )
    return F.when(F.size(values) > 0, F.unhex(F.array_join(nibbles, "")))


def find_nearest_codes(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    codes_per_shard: int = CODES_PER_SHARD,
) -> DataFrame:
    """Return ``(query_id, rank, id, distance)`` for the ``k`` rows nearest to each query by Hamming distance.

    ``df`` has columns ``(id, code)`` and ``queries`` has ``(query_id, code)``, with integer ids and binary
    codes. Ties are broken by lowest id, self-matches are included, and short codes are zero-padded. Rows
    with a null id or code are not indexed, and duplicate rows count once. Queries with a null code return
    no results. ``codes_per_shard`` bounds per-task memory and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    metrics = {
        "count": F.count("*"),
        "bytes": F.coalesce(F.max(F.length("code")), F.lit(0)),
    }
    # Among rows with the same code, only the k lowest ids can appear in a result.
    index_df = _top_k_per_key(
        df.select(F.col("id").cast("long"), "code").dropna().distinct(), k, "code", "id"
    ).drop("rank")
    index_df, index_stats = materialize_with_metrics(index_df, **metrics)
    query_codes, query_stats = materialize_with_metrics(
        queries.select("code").dropna().distinct(), **metrics
    )

    n_segments = max(
        ceil(max(index_stats["bytes"], query_stats["bytes"]) * 8 / _SEGMENT_BITS), 1
    )
    n_shards = max(ceil(index_stats["count"] / codes_per_shard), 1)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    index_df = index_df.withColumn("shard", _hash_partition_id(n_shards, "id", "code"))
    max_distance = F.lit(n_segments * _SEGMENT_BITS)

    def search_wave(wave: range, bounded_queries: DataFrame) -> DataFrame:
        n_blocks = max(
            ceil(query_stats["count"] / codes_per_shard), ceil(parallelism / len(wave))
        )
        shard_groups = _replicate_to_cells(
            index_df.filter(F.col("shard").between(wave[0], wave[-1])),
            "block",
            range(n_blocks),
        )
        query_groups = _replicate_to_cells(
            bounded_queries.withColumn("block", _hash_partition_id(n_blocks, "code")),
            "shard",
            wave,
        )
        return shard_groups.cogroup(query_groups).applyInArrow(
            lambda shard, block: _search_cell(shard, block, n_segments, k),
            "code binary, id long, distance long",
        )

    wave = range(1)
    nearest = _top_k_per_key(
        search_wave(wave, query_codes.withColumn("reach", max_distance)),
        k,
        "code",
        "distance",
        "id",
    )
    while wave := range(wave.stop, min(wave.stop * _WAVE_GROWTH, n_shards)):
        nearest = materialize(nearest)
        bounded_queries = query_codes.join(
            nearest.filter(F.col("rank") == k), "code", "left"
        ).select("code", F.coalesce("distance", max_distance).alias("reach"))
        nearest = _top_k_per_key(
            nearest.drop("rank").unionByName(search_wave(wave, bounded_queries)),
            k,
            "code",
            "distance",
            "id",
        )
    return join_skewed(queries.select("query_id", "code"), nearest, "code").select(
        "query_id", "rank", "id", "distance"
    )


class MultiIndex:
    """An index with one hash table per segment of ``codes``, a matrix of 16-bit segments."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._members = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._sizes = [
            np.bincount(segment, minlength=1 << _SEGMENT_BITS) for segment in codes.T
        ]
        self._starts = [start_offsets(sizes) for sizes in self._sizes]

    def search(
        self, queries: np.ndarray, k: int, reach: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and distances of each query's ``k`` nearest codes within distance ``reach``.

        If fewer than ``k`` codes match, the remaining positions are ``NO_MATCH``.
        """
        n_segments = self._codes.shape[1]
        all_masks = np.arange(1 << _SEGMENT_BITS, dtype=np.uint16)
        reach = (
            np.full(len(queries), n_segments * _SEGMENT_BITS)
            if reach is None
            else reach.astype(np.int64)
        )
        top_k = np.repeat(reach[:, None] << 32 | NO_MATCH, k, axis=1)
        active_queries = np.arange(len(queries) if k else 0)
        search_radius = 0
        while len(active_queries):
            segment_radius, segment = divmod(search_radius, n_segments)
            masks = all_masks[np.bitwise_count(all_masks) == segment_radius]
            for query_indices, candidates in self._probe(
                queries, active_queries, segment, masks
            ):
                segment_distances = np.bitwise_count(
                    queries[query_indices] ^ self._codes[candidates]
                ).astype(np.int64)
                is_new = (segment_distances * n_segments + np.arange(n_segments)).min(
                    axis=1
                ) == search_radius
                scores = segment_distances.sum(axis=1) << 32 | candidates
                is_better = is_new & (scores < top_k[query_indices, -1])
                _merge_top_k(top_k, query_indices[is_better], scores[is_better])
            active_queries = active_queries[
                top_k[active_queries, -1] >> 32 > search_radius
            ]
            search_radius += 1
        return top_k & 0xFFFFFFFF, top_k >> 32

    def _probe(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        segment: int,
        masks: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, code) index pairs whose ``segment`` differs by one of the XOR ``masks``."""
        for query_batch in np.array_split(
            query_indices, ceil(len(query_indices) * len(masks) / _BATCH_SIZE)
        ):
            buckets = (queries[query_batch, segment, None] ^ masks).ravel()
            bucket_queries = np.repeat(query_batch, len(masks))
            sizes = self._sizes[segment][buckets]
            split_points = np.searchsorted(
                np.cumsum(sizes), np.arange(_BATCH_SIZE, sizes.sum(), _BATCH_SIZE)
            )
            for chunk in map(slice, [0, *split_points], [*split_points, len(sizes)]):
                offsets = concat_ranges(
                    self._starts[segment][buckets[chunk]], sizes[chunk]
                )
                yield np.repeat(bucket_queries[chunk], sizes[chunk]), self._members[
                    segment
                ][offsets]


def _search_cell(shard: pa.Table, block: pa.Table, n_segments: int, k: int) -> pa.Table:
    """Search one shard for a block of ``(code, reach)`` queries and return the nearest ``(code, id, distance)`` rows."""
    shard = shard.sort_by("id")
    index = MultiIndex(_split_into_segments(shard["code"], n_segments))
    positions, distances = index.search(
        _split_into_segments(block["code"], n_segments),
        min(k, len(shard)),
        block["reach"].to_numpy(),
    )
    hits = np.nonzero(positions != NO_MATCH)
    return pa.table(
        {
            "code": block["code"].take(hits[0]),
            "id": shard["id"].take(positions[hits]),
            "distance": distances[hits],
        }
    )


def _merge_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, scores: np.ndarray
) -> None:
    """Merge new scores into the sorted rows of ``top_k`` in place."""
    k = top_k.shape[1]
    updated_rows, counts = np.unique(query_indices, return_counts=True)
    scores = np.concatenate([top_k[updated_rows].ravel(), scores])
    order = np.lexsort(
        (scores, np.concatenate([np.repeat(updated_rows, k), query_indices]))
    )
    top_k[updated_rows] = scores[order][
        start_offsets(counts + k)[:, None] + np.arange(k)
    ]


def _split_into_segments(codes: pa.ChunkedArray, n_segments: int) -> np.ndarray:
    padded = b"".join(
        code.ljust(n_segments * _SEGMENT_BITS // 8, b"\0") for code in codes.to_pylist()
    )
    return np.frombuffer(padded, np.uint16).reshape(len(codes), n_segments)


def _hash_partition_id(n_partitions: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_partitions)).cast("int")


def _replicate_to_cells(
    df: DataFrame, partition_col: str, partition_ids: range
) -> GroupedData:
    """Replicate each row across ``partition_ids`` in ``partition_col``, then group by shard and block."""
    replicated_df = df.withColumn(
        partition_col,
        F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1]))),
    )
    return repartition_by_keys(replicated_df, "shard", "block").groupBy(
        "shard", "block"
    )


def _top_k_per_key(df: DataFrame, k: int, key: str, *order_by: str) -> DataFrame:
    """Keep the top ``k`` rows per key. Spark also limits before the shuffle, so a hot key sends only ``k`` rows per task."""
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= k)
