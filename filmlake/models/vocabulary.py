"""Distributional similarity of index words, by random indexing (Sahlgren, 2005).

Every word is hashed to a signed slot in a fixed-width vector. A word's context vector is the IDF-weighted
sum of the words it co-occurs with on titles. Words with similar context vectors are used in similar contexts.

Words get ids in alphabetical order and are partitioned into *blocks*, titles into *shards*. A task processes
a *tile* (one block and one shard), so co-occurring word pairs are never shuffled.
"""

from __future__ import annotations

from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from filmlake.operators.combining import semi_join, join_skewed, union_all
from filmlake.operators.parallel import repartition_by_keys
from filmlake.operators.ranking import top_k
from filmlake.operators.scans import number_rows
from filmlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_VECTOR_DIM = 512
_WORDS_PER_BLOCK = 16_384
_MIN_BLOCK_SIZE = 4096
_WORD_BATCH_SIZE = 512
_MAX_RESULTS_PER_TASK = 3_000_000
_USES_PER_SHARD = 4_000_000
_MIN_SHARD_SIZE = 100_000
_PAIRS_AT_ONCE = 500_000
_SEARCH_GROWTH_FACTOR = 8


class _Corpus(NamedTuple):
    """An encoded corpus. ``words`` is ``(name, word, titles, title_set, slot, weight)``, where ``word`` is the id.

    ``titles`` is ``(tconst, words, slots, weights)``, with each array sorted by word id.
    """

    words: DataFrame
    word_count: int
    titles: DataFrame
    use_count: int


def find_similar_words(
    title_words: DataFrame, limit: int = 10, max_cooccurrence: float = 0.25
) -> DataFrame:
    """Return ``(word, place, related_word, similarity, shared_titles)`` for every word that co-occurs with another.

    ``title_words`` is ``(tconst, word)``, distinct and materialized. ``similarity`` is the cosine similarity of
    the context vectors. A related word on more than ``max_cooccurrence`` (a fraction below 1) of the word's titles
    is excluded, as it would add little to query expansion. The ``limit`` nearest remaining words are returned:
    the search depth grows until a word has that many neighbours or the vocabulary is exhausted.
    """
    corpus = _encode_corpus(title_words)
    word_vectors, vocabulary_size = materialize_with_count(_build_word_vectors(corpus))
    pending = word_vectors
    pending_count = vocabulary_size
    depth = 2 * limit
    results = []
    while True:
        neighbors = materialize(
            _find_nearest_neighbors(
                pending, pending_count, word_vectors, vocabulary_size, depth
            )
        )
        eligible = _with_shared_titles(neighbors, pending_count, corpus).filter(
            f"shared_titles <= {max_cooccurrence} * titles"
        )
        top_neighbors = materialize(
            top_k(eligible, ["word"], [F.desc("similarity"), "related_word"], limit)
        )
        completed = top_neighbors.filter(F.col("place") == limit)
        pending, pending_count = materialize_with_count(
            pending.join(completed, "word", "left_anti")
        )
        if not pending_count or depth >= vocabulary_size:
            return _decode_word_ids(union_all([*results, top_neighbors]), corpus.words)
        results.append(semi_join(top_neighbors, completed, "word"))
        depth *= _SEARCH_GROWTH_FACTOR


def expand_keywords(
    queries: DataFrame,
    similar_words: DataFrame,
    per_keyword: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Expand each query's ``keywords`` with their top ``find_similar_words`` matches that reach ``min_similarity``."""
    query_words = (
        queries.select("keywords").distinct().withColumn("word", F.explode("keywords"))
    )
    matches = similar_words.filter(
        (F.col("place") <= per_keyword) & (F.col("similarity") >= min_similarity)
    )
    expansions = (
        query_words.join(matches, "word")
        .groupBy("keywords")
        .agg(F.sort_array(F.collect_set("related_word")).alias("_more"))
    )
    expanded_keywords = F.coalesce(F.array_union("keywords", "_more"), "keywords")
    return (
        join_skewed(queries, expansions, "keywords", "left")
        .withColumn("keywords", expanded_keywords)
        .drop("_more")
    )


def _encode_corpus(title_words: DataFrame) -> _Corpus:
    title_count = title_words.select("tconst").distinct().count()
    occurrences = title_words.withColumnRenamed("word", "name").filter(
        "name IS NOT NULL"
    )
    word_stats = occurrences.groupBy("name").agg(
        F.count("*").alias("titles"), F.bit_xor(F.xxhash64("tconst")).alias("title_set")
    )
    words, metrics = materialize_with_metrics(
        number_rows(materialize(word_stats), ["name"], "word")
        .withColumn("word", F.col("word").cast("int"))
        .withColumn("slot", F.expr(f"smallint(pmod(xxhash64(name), {_VECTOR_DIM}))"))
        .withColumn(
            "weight",
            F.expr(f"if(hash(name) < 0, -1, 1) * ln(({title_count} + 1) / titles)"),
        ),
        words=F.count("*"),
        uses=F.sum("titles"),
    )
    titles = materialize(
        repartition_by_keys(
            join_skewed(occurrences.filter("tconst IS NOT NULL"), words, "name"),
            "tconst",
        )
        .groupBy("tconst")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "slot", "weight"))).alias(
                "uses"
            )
        )
        .selectExpr(
            "tconst",
            "uses.word AS words",
            "uses.slot AS slots",
            "uses.weight AS weights",
        )
    )
    return _Corpus(words, metrics["words"], titles, metrics["uses"] or 0)


def _decode_word_ids(pairs: DataFrame, words: DataFrame) -> DataFrame:
    for column in ("word", "related_word"):
        names = words.selectExpr(f"word AS {column}", "name")
        pairs = (
            join_skewed(pairs, names, column)
            .drop(column)
            .withColumnRenamed("name", column)
        )
    return pairs.select("word", "place", "related_word", "similarity", "shared_titles")


def _tiles(corpus: _Corpus, word_count: int) -> tuple[DataFrame, int, int]:
    """Return the titles with a ``shard``, replicated to each ``block`` of their words, and the block and shard counts."""
    parallelism = corpus.titles.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(ceil(word_count / _WORDS_PER_BLOCK), 1)
    n_shards = _clamp_partition_count(
        corpus.use_count, _MIN_SHARD_SIZE, _USES_PER_SHARD, parallelism / n_blocks
    )
    sharded = corpus.titles.withColumn(
        "shard", F.expr(f"pmod(hash(tconst), {n_shards})")
    ).drop("tconst")
    title_blocks = F.array_distinct(F.transform("words", lambda word: word % n_blocks))
    return sharded.withColumn("block", F.explode(title_blocks)), n_blocks, n_shards


def _clamp_partition_count(
    size: int, smallest: int, largest: int, target_count: float
) -> int:
    """Return the partition count closest to ``target_count`` that keeps the partition size within the bounds."""
    return max(ceil(size / largest), ceil(min(size / smallest, target_count)), 1)


def _group_by_tile(rows: DataFrame, n_tiles: int) -> GroupedData:
    return rows.repartition(2 * n_tiles, "block", "shard").groupBy("block", "shard")


def _build_word_vectors(corpus: _Corpus) -> DataFrame:
    """Return context vectors as ``(word, titles, title_set, slots, values)``; ``title_set`` hashes the word's titles."""
    tiles, n_blocks, n_shards = _tiles(corpus, corpus.word_count)

    def flatten_lists(table: pa.Table, *column_names: str) -> list[np.ndarray]:
        columns = [table[name].combine_chunks() for name in column_names]
        return [
            columns[0].value_parent_indices().to_numpy(),
            *(column.flatten().to_numpy() for column in columns),
        ]

    def to_sparse_table(words: np.ndarray, vectors: np.ndarray) -> pa.Table:
        rows, slots = np.nonzero(vectors)
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        offsets = np.append(row_starts, len(rows)).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, array)
            for array in (slots.astype(np.int16), vectors[rows, slots])
        )
        return pa.table(
            [words[rows[row_starts]], *list_arrays], ["word", "slots", "values"]
        )

    def compute_partial_vectors(key: tuple, tile: pa.Table) -> pa.Table:
        titles, words, slots, weights = flatten_lists(tile, "words", "slots", "weights")
        cells, cell_indices = np.unique(
            titles * _VECTOR_DIM + slots, return_inverse=True
        )
        cell_slots = cells % _VECTOR_DIM
        cell_weights = np.bincount(cell_indices, weights)
        lengths = np.bincount(cells // _VECTOR_DIM)
        starts = np.cumsum(lengths) - lengths
        in_block = words % n_blocks == key[0].as_py()
        (word_ids, rows), titles = (
            np.unique(words[in_block], return_inverse=True),
            titles[in_block],
        )
        sums = np.zeros(len(word_ids) * _VECTOR_DIM)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths[titles]) // _PAIRS_AT_ONCE)) + 1
        )
        for chunk_rows, chunk_titles in zip(
            np.split(rows, split_points), np.split(titles, split_points)
        ):
            counts = lengths[chunk_titles]
            context_indices = np.repeat(
                starts[chunk_titles] - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            np.add.at(
                sums,
                np.repeat(chunk_rows * _VECTOR_DIM, counts)
                + cell_slots[context_indices],
                cell_weights[context_indices],
            )
        return to_sparse_table(word_ids, sums.reshape(-1, _VECTOR_DIM))

    def sum_partial_vectors(partials: pa.Table) -> pa.Table:
        parent_indices, slots, values = flatten_lists(partials, "slots", "values")
        word_ids, rows = np.unique(partials["word"].to_numpy(), return_inverse=True)
        sums = np.bincount(
            rows[parent_indices] * _VECTOR_DIM + slots,
            values,
            len(word_ids) * _VECTOR_DIM,
        )
        return to_sparse_table(
            word_ids, sums.round(6).astype(np.float32).reshape(-1, _VECTOR_DIM)
        )

    schema = "word int, slots array<smallint>, values array<{}>"
    partial_vectors = _group_by_tile(tiles, n_blocks * n_shards).applyInArrow(
        compute_partial_vectors, schema.format("double")
    )
    self_corrections = corpus.words.selectExpr(
        "word", "array(slot) AS slots", "array(-weight * titles) AS values"
    )
    n_batches = max(ceil(corpus.word_count * n_shards / _WORDS_PER_BLOCK), 1)
    return (
        union_all([partial_vectors, self_corrections])
        .withColumn("batch", F.col("word") % n_batches)
        .groupBy("batch")
        .applyInArrow(sum_partial_vectors, schema.format("float"))
        .join(corpus.words, "word")
        .select("word", "titles", "title_set", "slots", "values")
    )


def _find_nearest_neighbors(
    queries: DataFrame,
    query_count: int,
    word_vectors: DataFrame,
    count: int,
    depth: int,
) -> DataFrame:
    """Return ``(word, titles, related_word, similarity)`` for the ``depth`` nearest words with a different title set.

    Uses block matrix multiplication with bounded block sizes; each task emits only its top matches per word.
    """

    def to_unit_vectors(block: pa.Table) -> np.ndarray:
        slots = block["slots"].combine_chunks()
        values = block["values"].combine_chunks()
        vectors = np.zeros((len(block), _VECTOR_DIM), np.float32)
        vectors[slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()] = (
            values.flatten().to_numpy()
        )
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def search_batch(
        words: pa.Table, candidates: pa.Table, vectors: np.ndarray
    ) -> pa.Table:
        cosines = to_unit_vectors(words) @ vectors.T
        cosines[
            words["title_set"].to_numpy()[:, None] == candidates["title_set"].to_numpy()
        ] = -2
        thresholds = (
            np.partition(cosines, -depth, axis=1)[:, [-depth]]
            if len(candidates) > depth
            else -2
        )
        rows, columns = np.divmod(
            np.flatnonzero((cosines >= thresholds) & (cosines > -2)), len(candidates)
        )
        matches = (
            words.select(["word", "titles"])
            .take(rows)
            .append_column("related_word", candidates["word"].take(columns))
        )
        return matches.append_column(
            "similarity", pa.array(cosines[rows, columns].clip(-1, 1), pa.float64())
        )

    def search_block(words: pa.Table, candidates: pa.Table) -> pa.Table:
        words, candidates = words.sort_by("word"), candidates.sort_by("word")
        vectors = to_unit_vectors(candidates)
        batches = np.array_split(
            np.arange(len(words)), len(words) // _WORD_BATCH_SIZE + 1
        )
        return pa.concat_tables(
            search_batch(words.take(batch), candidates, vectors) for batch in batches
        )

    blocks_per_axis = sqrt(
        2 * word_vectors.sparkSession.sparkContext.defaultParallelism
    )
    max_queries_per_block = min(
        _WORDS_PER_BLOCK, max(_MAX_RESULTS_PER_TASK // max(depth, 1), _MIN_BLOCK_SIZE)
    )
    block_counts = {
        "row": _clamp_partition_count(
            query_count, _MIN_BLOCK_SIZE, max_queries_per_block, blocks_per_axis
        ),
        "column": _clamp_partition_count(
            count, _MIN_BLOCK_SIZE, _WORDS_PER_BLOCK, blocks_per_axis
        ),
    }

    def group_by_block_pair(
        rows: DataFrame, hash_axis: str, replication_axis: str
    ) -> GroupedData:
        bucketed = rows.withColumn(
            hash_axis, F.expr(f"pmod(hash(word), {block_counts[hash_axis]})")
        )
        replicated = bucketed.withColumn(
            replication_axis,
            F.expr(f"explode(sequence(0, {block_counts[replication_axis] - 1}))"),
        )
        return repartition_by_keys(replicated, *block_counts).groupBy(*block_counts)

    matches = (
        group_by_block_pair(queries.toDF(*queries.columns), "row", "column")
        .cogroup(group_by_block_pair(word_vectors, "column", "row"))
        .applyInArrow(
            search_block, "word int, titles bigint, related_word int, similarity double"
        )
    )
    return top_k(matches, ["word"], [F.desc("similarity"), "related_word"], depth).drop(
        "place"
    )


def _with_shared_titles(
    pairs: DataFrame, word_count: int, corpus: _Corpus
) -> DataFrame:
    """Add ``shared_titles``, the number of titles containing both words, counted per tile and then summed."""

    def count_cooccurrences(queries: pa.Table, tile: pa.Table) -> pa.Table:
        queries = queries.sort_by("word")
        word_ids = queries["word"].to_numpy()
        related_lists = queries["related"].combine_chunks()
        related_ids = related_lists.flatten().to_numpy()
        lengths = related_lists.value_lengths().to_numpy().astype(np.int64)
        word_lists = tile["words"].combine_chunks()
        words = word_lists.flatten().to_numpy()
        title_keys = word_lists.value_parent_indices().to_numpy().astype(np.int64) << 32
        occurrence_keys = title_keys + words
        is_query_word = np.isin(words, word_ids)
        rows = np.searchsorted(word_ids, words[is_query_word])
        starts = np.cumsum(lengths) - lengths
        shared_counts = np.zeros(len(related_ids), np.int64)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths[rows]) // _PAIRS_AT_ONCE)) + 1
        )
        for chunk_rows, chunk_title_keys in zip(
            np.split(rows, split_points),
            np.split(title_keys[is_query_word], split_points),
        ):
            counts = lengths[chunk_rows]
            pair_indices = np.repeat(
                starts[chunk_rows] - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            lookup_keys = (
                np.repeat(chunk_title_keys, counts) + related_ids[pair_indices]
            )
            np.add.at(
                shared_counts,
                pair_indices[
                    occurrence_keys.take(
                        np.searchsorted(occurrence_keys, lookup_keys), mode="clip"
                    )
                    == lookup_keys
                ],
                1,
            )
        pair_counts = pa.table(
            {
                "word": np.repeat(word_ids, lengths),
                "related_word": related_ids,
                "shared_titles": shared_counts,
            }
        )
        return pair_counts.filter(shared_counts > 0)

    tiles, n_blocks, n_shards = _tiles(corpus, word_count)
    queries = (
        pairs.groupBy("word")
        .agg(F.collect_list("related_word").alias("related"))
        .selectExpr(
            "*",
            f"word % {n_blocks} AS block",
            f"explode(sequence(0, {n_shards - 1})) AS shard",
        )
    )
    counts = (
        _group_by_tile(queries, n_blocks * n_shards)
        .cogroup(
            _group_by_tile(tiles.select("block", "shard", "words"), n_blocks * n_shards)
        )
        .applyInArrow(
            count_cooccurrences, "word int, related_word int, shared_titles bigint"
        )
        .groupBy("word", "related_word")
        .agg(F.sum("shared_titles").alias("shared_titles"))
    )
    return pairs.join(counts, ["word", "related_word"], "left").fillna(
        {"shared_titles": 0}
    )
