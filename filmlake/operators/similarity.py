"""Exact top-k Jaccard set similarity join using prefix filtering (Bayardo et al., WWW 2007).

With elements sorted by ascending frequency, two sets can reach the threshold only if their prefixes
share an element. The suffixes starting at the first shared element (``tail``) and the two set sizes
determine the similarity, so sets with the same suffix and size share a signature (``shape``) and are
compared once. A suffix that starts at a frequent element contains only more frequent ones, so the
many sets containing a hot element collapse into a few signatures. Two signatures are compared only
if they share their first element and at least one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.keys import fingerprint
from filmlake.operators.combining import join_skewed
from filmlake.operators.pairing import join_tiled
from filmlake.operators.ranking import rank_within_groups, top_k
from filmlake.sources.scratch import materialize, materialize_with_metrics

# Sets up to this size are collected into arrays; larger ones keep one row per element.
MAX_ARRAY_SIZE = 200

_MIN_SHARED_ELEMENTS = 2
_TOLERANCE = 1e-9


def find_similar_sets(
    elements_df: DataFrame,
    k: int,
    threshold: float,
    max_array_size: int = MAX_ARRAY_SIZE,
) -> DataFrame:
    """Return the ``k`` most similar sets for each set as ``(id, other, overlap, place)``.

    A pair qualifies if it shares at least two elements and its Jaccard similarity (``overlap``) is
    at least ``threshold``. Matches are ranked by descending similarity, then by id.
    ``elements_df`` must have the columns ``(id, element)`` and be deduplicated and materialized.
    """
    sizes_df = (
        elements_df.groupBy("id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= _MIN_SHARED_ELEMENTS)
    )
    frequencies_df = elements_df.groupBy("element").count()
    enriched_df, metrics = materialize_with_metrics(
        join_skewed(
            join_skewed(elements_df, sizes_df, "id"), frequencies_df, "element"
        ),
        largest=F.max("size"),
    )
    min_shared = F.greatest(
        F.ceil(F.col("size") * threshold - _TOLERANCE), F.lit(_MIN_SHARED_ELEMENTS)
    )
    prefix_length = (F.col("size") - min_shared + 1).cast("int")

    pairs_df = _score_pairs_with_arrays(
        enriched_df.filter(F.col("size") <= max_array_size), prefix_length, k, threshold
    )
    if (metrics["largest"] or 0) > max_array_size:
        large_pairs_df = _score_pairs_with_joins(
            enriched_df.filter(F.col("size") >= max_array_size * threshold),
            prefix_length,
            threshold,
        )
        pairs_df = pairs_df.unionByName(large_pairs_df)
    scores_df = (
        pairs_df.filter("id != other")
        .groupBy("id", "other")
        .agg(F.max("overlap").alias("overlap"))
    )
    return top_k(scores_df, ["id"], [F.desc("overlap"), "other"], k)


def _jaccard_similarity(shared_count: Column) -> Column:
    return (shared_count / (F.col("size") + F.col("other_size") - shared_count)).alias(
        "overlap"
    )


def _can_reach_threshold(threshold: float) -> Column:
    """Check whether a pair would reach the threshold if every element of the shorter suffix matched."""
    return _jaccard_similarity(F.least("rest", "other_rest")) >= threshold


def _score_pairs_with_arrays(
    elements_df: DataFrame, prefix_length: Column, k: int, threshold: float
) -> DataFrame:
    """Score pairs by suffix overlap: a lower bound, exact for suffixes starting at the first shared element."""
    suffixes_df = materialize(
        elements_df.groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "element")))["element"].alias(
                "sorted"
            )
        )
        .withColumn("start", F.explode(F.sequence(F.lit(1), prefix_length)))
        .selectExpr("id", "size", "slice(sorted, start, int(size)) AS tail")
        .withColumn("shape", fingerprint("size", "tail"))
    )
    representatives_df = materialize(top_k(suffixes_df, ["shape"], ["id"], k + 1))
    join_keys_df = representatives_df.filter("place = 1").selectExpr(
        "shape",
        "size",
        "size(tail) AS rest",
        "tail[0] AS head",
        "explode(slice(tail, 2, int(size))) AS later",
    )
    matches_df = (
        join_tiled(
            join_keys_df,
            join_keys_df.toDF(
                "other_shape", "other_size", "other_rest", "head", "later"
            ),
            ["head", "later"],
        )
        .filter(_can_reach_threshold(threshold))
        .groupBy("shape", "size", "other_shape", "other_size")
        .agg(_jaccard_similarity(F.count("*") + 1))
        .filter(F.col("overlap") >= threshold)
        .join(
            representatives_df.selectExpr("shape AS other_shape", "id AS other"),
            "other_shape",
        )
    )
    top_matches_df = top_k(
        matches_df.select("shape", "other", "overlap"),
        ["shape"],
        [F.desc("overlap"), "other"],
        k + 1,
    )
    return join_skewed(suffixes_df, top_matches_df, "shape").select(
        "id", "other", "overlap"
    )


def _score_pairs_with_joins(
    elements_df: DataFrame, prefix_length: Column, threshold: float
) -> DataFrame:
    ranked_df = rank_within_groups(elements_df, ["id"], ["count", "element"]).filter(
        F.col("place") <= prefix_length
    )
    prefixes_df = materialize(
        ranked_df.selectExpr("id", "size", "size - place + 1 AS rest", "element")
    )
    candidates_df = (
        join_tiled(
            prefixes_df,
            prefixes_df.toDF("other", "other_size", "other_rest", "element"),
            ["element"],
        )
        .filter(F.col("id") != F.col("other"))
        .filter(_can_reach_threshold(threshold))
        .select("id", "other", "other_size")
        .distinct()
    )
    return (
        join_skewed(elements_df, candidates_df, "id")
        .join(
            elements_df.selectExpr("id AS other", "element"),
            ["other", "element"],
            "left_semi",
        )
        .groupBy("id", "other", "size", "other_size")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= _MIN_SHARED_ELEMENTS)
        .select("id", "other", _jaccard_similarity(F.col("shared")))
        .filter(F.col("overlap") >= threshold)
    )
