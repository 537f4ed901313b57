"""Fuzzy matching at edit distance 1, implemented as an equi-join on deletion variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import join_skewed


def join_within_one_edit(
    texts_df: DataFrame, text_col: str, words_df: DataFrame, word_col: str
) -> DataFrame:
    """Join rows where ``text_col`` and ``word_col`` have a Levenshtein distance of exactly 1.

    Two such strings become equal after deleting at most one character from each, so their deletion
    variants serve as the join key. Each string should occur only a few times in its table.
    """
    left_df = _explode_deletion_variants(
        _filter_by_length(texts_df, text_col, words_df, word_col), text_col
    )
    right_df = _explode_deletion_variants(
        _filter_by_length(words_df, word_col, texts_df, text_col), word_col
    )
    return (
        left_df.join(right_df, "_variant")
        .drop("_variant")
        .distinct()
        .filter(F.levenshtein(text_col, word_col) == 1)
    )


def _filter_by_length(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Drop strings too long or too short to match, since generating variants is quadratic in length."""
    length = F.length(other_column)
    candidate_lengths_df = other_df.select(
        F.explode(F.array(length - 1, length, length + 1)).alias("_length")
    ).distinct()
    with_length_df = df.withColumn("_length", F.length(column))
    return join_skewed(
        with_length_df, candidate_lengths_df, "_length", "left_semi"
    ).drop("_length")


def _explode_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    # Deleting one position past the end yields the original string.
    positions = F.sequence(F.lit(1), F.length(column) + 1)
    variants = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(column, F.lit(""), pos, 1))
    )
    return df.withColumn("_variant", F.explode(F.array_distinct(variants)))
