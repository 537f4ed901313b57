"""Near-duplicate document detection based on word shingle similarity.

Identical shingle sets are deduplicated first. The remaining sets become candidate pairs when they share
an LSH band of their HyperMinHash sketches. Candidates are filtered by estimated Jaccard similarity and
then verified on the full sets. Two passes avoid all-pairs comparisons within large clusters:

1. Each set is compared with a single candidate, the most central set in any of its buckets.
2. Only buckets that still span multiple components are searched for edges between them: small buckets
   with a self-join, large ones with an exact prefix filter.

The pairs of a high-degree set, such as the centre of a large cluster, are salted into tiles to spread
its comparisons across many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.arrays import hash_each, rolling_hashes
from filmlake.llm.batches import map_rows
from filmlake.llm.documents import row_key, text_bytes, unique_column_name
from filmlake.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    choose_band_width,
    estimate_jaccard,
    sketch,
)
from filmlake.operators.combining import (
    broadcast_if_small,
    flag_key_exists,
    join_skewed,
)
from filmlake.operators.components import connected_components
from filmlake.sources.scratch import materialize, materialize_with_count

# LSH false negative rate for a pair exactly at the threshold. It drops sharply at higher similarities.
MISS_RATE = 1e-5
SMALL_BUCKET_SIZE = 16

_ESTIMATE_DEVIATIONS = 6
_TILE_ROWS = 512


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    small_bucket: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each input row.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the lowest id in the connected component, and ``kept`` is true for the row with
    that id. Matching is case-insensitive for ASCII letters. A text shorter than ``shingle_words`` forms a
    single shingle; a text without words matches nothing. Duplicate rows get the same result, and
    ``component_id`` is null only if the component has no non-null id. ``small_bucket`` affects the query
    plan but not the result.
    """
    grouped = _assign_group_representatives(
        documents, shingle_words, threshold, small_bucket
    )
    return grouped.selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, from each group found by ``group_near_duplicates``."""
    key_col = unique_column_name(documents, "key")
    grouped = _assign_group_representatives(
        documents, shingle_words, threshold, SMALL_BUCKET_SIZE
    )
    representative_keys = (
        grouped.filter("key = first").select(F.col("key").alias(key_col)).distinct()
    )
    return (
        documents.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(representative_keys, key_col)
        .drop(key_col)
    )


def hash_shingles(data: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    word_hashes = hash_each(data.lower().split())
    hashes = np.sort(rolling_hashes(word_hashes, min(shingle_words, len(word_hashes))))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _assign_group_representatives(
    documents: DataFrame, shingle_words: int, threshold: float, small_bucket: int
) -> DataFrame:
    """Return ``(key, size, first)`` for each row, where ``first`` is the key of its group's representative."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )

    def compute_signature(data: bytes) -> tuple[int, bytes | None, bytes | None]:
        shingles = hash_shingles(data, shingle_words)
        if not len(shingles):
            return 0, None, None
        return len(shingles), xxhash.xxh3_128_digest(shingles), sketch(shingles)

    def compute_shingle_set(data: bytes) -> tuple[int, bytes, np.ndarray]:
        shingles = hash_shingles(data, shingle_words)
        return len(shingles), sketch(shingles), shingles.view(np.int64)

    texts = documents.select(row_key().alias("key"), text_bytes().alias("data"))
    signatures = materialize(
        map_rows(
            texts,
            ["data"],
            compute_signature,
            "size long, digest binary, registers binary",
        )
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("digest", F.coalesce("digest", F.to_json("key").cast("binary")))
        .withColumn(
            "buckets",
            F.when(
                F.col("size") > 0,
                band_keys("registers", choose_band_width(threshold, MISS_RATE)),
            ),
        )
        .drop("registers")
    )
    first_row = F.min(F.struct(F.isnull("key.doc_id"), "key", "node"))
    agg_exprs = [
        first_row["key"].alias("key"),
        first_row["node"].alias("node"),
        F.first("buckets").alias("buckets"),
    ]
    distinct_sets = materialize(signatures.groupBy("digest").agg(*agg_exprs))

    bucket_members = _find_shared_buckets(distinct_sets)
    candidate_nodes = bucket_members.select("node").distinct()
    candidates, candidate_count = materialize_with_count(
        distinct_sets.join(candidate_nodes, "node").select("key", "node")
    )
    candidate_texts = (
        texts.join(broadcast_if_small(candidates, candidate_count), "key")
        .select("node", "data")
        .distinct()
    )
    sets = materialize(
        map_rows(
            candidate_texts,
            ["data"],
            compute_shingle_set,
            "size long, registers binary, shingles array<long>",
        )
    )
    components = _SimilarityLinker(
        sets, Fraction(threshold).limit_denominator(10_000), small_bucket
    ).components(bucket_members)

    representatives = (
        candidates.join(components, "node")
        .groupBy("component")
        .agg(first_row["key"].alias("first"))
    )
    by_node = join_skewed(components, representatives, "component").select(
        "node", "first"
    )
    by_digest = distinct_sets.join(by_node, "node", "left").select(
        "digest", F.coalesce("first", "key").alias("first")
    )
    return signatures.join(by_digest, "digest").select("key", "size", "first")


def _find_shared_buckets(sets: DataFrame) -> DataFrame:
    """Return ``(bucket, node, crowd)`` for LSH buckets with more than one set; ``crowd`` is the bucket size."""
    bands = sets.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        bands.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return materialize(join_skewed(bands, shared_buckets, "bucket"))


@dataclass(frozen=True)
class _SimilarityLinker:
    """Clusters ``sets`` ``(node, size, registers, shingles)`` into connected components by Jaccard similarity."""

    sets: DataFrame
    threshold: Fraction
    small_bucket: int

    def components(self, bucket_members: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for every set, given the shared LSH buckets."""
        singletons = self.sets.select("node", F.col("node").alias("component"))
        star_components = self._merged(
            singletons, self._pairs_with_centres(bucket_members)
        )

        labelled_members = bucket_members.join(star_components, "node")
        mixed_buckets = (
            labelled_members.groupBy("bucket")
            .agg((F.min("component") != F.max("component")).alias("mixed"))
            .filter("mixed")
        )
        unresolved = materialize(
            join_skewed(labelled_members, mixed_buckets, "bucket", "left_semi")
        )
        large_bucket_nodes = (
            unresolved.filter(F.col("crowd") > self.small_bucket)
            .select("node", "component")
            .distinct()
        )
        # The prefix filter covers any two sets in large buckets, even if they are in different buckets.
        small_bucket_members = flag_key_exists(
            unresolved.filter(F.col("crowd") <= self.small_bucket),
            large_bucket_nodes,
            "node",
            "crowded",
        )
        small_bucket_pairs = (
            small_bucket_members.alias("a")
            .join(small_bucket_members.alias("b"), "bucket")
            .filter("a.component < b.component AND NOT (a.crowded AND b.crowded)")
            .selectExpr("a.node AS a", "b.node AS b")
        )
        return self._merged(
            star_components,
            small_bucket_pairs.union(
                self._pairs_by_prefix(self.sets.join(large_bucket_nodes, "node"))
            ),
        )

    def _merged(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        """Merge the ``components`` connected by candidate pairs ``(a, b)`` that meet the similarity threshold."""
        pairs, count = materialize_with_count(
            pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        if not count:
            return components
        verified_pairs = _join_pair_nodes(
            self._confirmed(self._plausible(_assign_tiles(pairs))), components
        )
        edges, count = materialize_with_count(
            verified_pairs.selectExpr("component_a AS a", "component_b AS b")
        )
        if not count:
            return components
        component_mapping = connected_components(edges).toDF("component", "merged")
        return materialize(
            join_skewed(components, component_mapping, "component", "left").selectExpr(
                "node", "coalesce(merged, component) AS component"
            )
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        std_error = math.sqrt((self.threshold * (1 - self.threshold) + 0.01) / BUCKETS)
        estimates = map_rows(
            _join_tiled_pair_sets(pairs, self.sets.select("node", "size", "registers")),
            ["registers_a", "size_a", "registers_b", "size_b"],
            lambda *sketches: (estimate_jaccard(*sketches),),
            "estimate double",
        )
        min_estimate = self.threshold - _ESTIMATE_DEVIATIONS * std_error
        return materialize(
            estimates.filter(F.col("estimate") >= min_estimate).select(pairs.columns)
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        numerator, denominator = self.threshold.as_integer_ratio()
        intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b")).cast(
            "long"
        )
        return (
            _join_tiled_pair_sets(pairs, self.sets.select("node", "size", "shingles"))
            .filter(
                intersection_size * (denominator + numerator)
                >= (F.col("size_a") + F.col("size_b")) * numerator
            )
            .select("a", "b")
        )

    @staticmethod
    def _pairs_with_centres(bucket_members: DataFrame) -> DataFrame:
        """Pair each set with the most central set in any of its buckets.

        Centrality is the sum of a set's bucket sizes: a cluster's original document matches the most
        copies, so its buckets are the largest.
        """
        centrality = F.struct(
            F.sum("crowd").over(Window.partitionBy("node")).alias("weight"), "node"
        )
        centres = (
            bucket_members.withColumn("centre", centrality)
            .groupBy("bucket")
            .agg(F.max("centre").alias("centre"))
        )
        return (
            join_skewed(bucket_members, centres, "bucket")
            .groupBy(F.col("node").alias("a"))
            .agg(F.max("centre")["node"].alias("b"))
            .filter("a != b")
        )

    def _pairs_by_prefix(self, sets: DataFrame) -> DataFrame:
        """Generate candidates covering every cross-component match by prefix filtering (Xiao et al., WWW 2008).

        With shingles sorted by ascending frequency, the overlap of two sets is bounded by the number of
        shingles from their first common one onwards. This gives each shingle a ``largest_partner``: the
        maximum size of a matching set for which it can be the first common shingle. A passage quoted by
        many documents sorts last in all of them and generates no candidates.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        postings = sets.select(
            "node", "component", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = postings.groupBy("shingle").agg(
            F.count("*").alias("frequency"),
            (F.min("component") != F.max("component")).alias("mixed"),
        )
        suffix_length = (
            F.col("size")
            + 1
            - F.row_number().over(
                Window.partitionBy("node").orderBy("frequency", "shingle")
            )
        )
        prefixes = materialize(
            join_skewed(postings, frequencies, "shingle")
            .withColumn("remaining", suffix_length)
            .filter(f"mixed AND remaining * {denominator} >= size * {numerator}")
            .withColumn(
                "largest_partner",
                F.expr(f"remaining * {denominator + numerator} div {numerator} - size"),
            )
            .select("shingle", "node", "component", "size", "largest_partner")
        )
        posting_stats = (
            prefixes.groupBy("shingle", "component")
            .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
            .groupBy("shingle")
            .agg(
                F.max(F.struct("members", "component"))["component"].alias(
                    "main_component"
                ),
                F.min("smallest").alias("smallest"),
                F.ceil(F.sum("members") / _TILE_ROWS).alias("tiles"),
            )
        )
        eligible_postings = materialize(
            join_skewed(prefixes, posting_stats, "shingle").filter(
                "largest_partner >= smallest"
            )
        )
        replicated_postings = eligible_postings.filter(
            "component != main_component"
        ).selectExpr("*", "explode(sequence(1, tiles)) AS tile")
        tiled_postings = eligible_postings.selectExpr(
            "*", "pmod(xxhash64(node), tiles) + 1 AS tile"
        )
        return (
            replicated_postings.alias("a")
            .join(tiled_postings.alias("b"), ["shingle", "tile"])
            .filter(
                "a.component != b.component AND a.size <= b.largest_partner AND b.size <= a.largest_partner"
            )
            .selectExpr("a.node AS a", "b.node AS b")
        )


def _assign_tiles(pairs: DataFrame) -> DataFrame:
    """Return distinct ``pairs`` as ``(a, b, tile)``, where ``b`` is the higher-degree endpoint and ``tile`` its salt.

    Of ``n`` pairs, at most ``sqrt(2 n)`` share an ``a``, because each of its neighbours has at least the same
    degree. Each tile of ``b`` holds about ``_TILE_ROWS`` pairs, or up to ``sqrt(n)`` if that is larger.
    """
    degrees = (
        pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    endpoints = [
        F.struct(
            F.col(f"count_{endpoint}").alias("partners"), F.col(endpoint).alias("node")
        )
        for endpoint in "ab"
    ]
    low_degree = F.least(*endpoints)
    high_degree = F.greatest(*endpoints)
    num_tiles = F.ceil(
        F.least(high_degree["partners"] / _TILE_ROWS, F.sqrt(high_degree["partners"]))
    )
    tile = F.pmod(F.xxhash64(low_degree["node"]), num_tiles)
    oriented_pairs = _join_pair_nodes(pairs, degrees).select(
        low_degree["node"], high_degree["node"], tile
    )
    return materialize(oriented_pairs.toDF("a", "b", "tile"))


def _join_tiled_pair_sets(tiled_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Like ``_join_pair_nodes``, but for joining large columns onto pairs from ``_assign_tiles``.

    Spark detects skew from a join's input size, and id-only pairs look small regardless of how large the joined sets are.
    """
    sets_per_tile = (
        tiled_pairs.select("b", "tile")
        .distinct()
        .join(_with_endpoint_suffix(sets, "b"), "b")
    )
    return tiled_pairs.join(_with_endpoint_suffix(sets, "a"), "a").join(
        sets_per_tile, ["b", "tile"]
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the non-key columns of ``nodes`` onto both endpoints of each pair, suffixed ``_a`` and ``_b``."""
    for endpoint in "ab":
        pairs = join_skewed(pairs, _with_endpoint_suffix(nodes, endpoint), endpoint)
    return pairs


def _with_endpoint_suffix(nodes: DataFrame, endpoint: str) -> DataFrame:
    return nodes.toDF(
        *(
            endpoint if name == "node" else f"{name}_{endpoint}"
            for name in nodes.columns
        )
    )
