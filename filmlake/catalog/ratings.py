"""Person ratings derived from the ratings of their credited titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import join_skewed
from filmlake.sources.store import Transaction


def compute_person_ratings(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each person's vote-weighted mean rating as ``(nconst, rated_credits, weighted_rating)``.

    A title counts once per credit, and a title with a null average still adds its votes to the
    denominator. Rating totals are summed as decimals, so the result does not depend on row order.
    Ratings that include user votes provide their exact total in ``rating_sum``.
    """
    rating_sum_expr = (
        "rating_sum" if "rating_sum" in ratings.columns else "averagerating * numvotes"
    )
    return (
        join_skewed(
            credits,
            ratings.selectExpr("tconst", "numvotes", f"{rating_sum_expr} AS points"),
            "tconst",
        )
        .groupBy("nconst")
        .agg(
            F.count("*").alias("rated_credits"),
            F.try_divide(F.sum("points").cast("double"), F.sum("numvotes")).alias(
                "weighted_rating"
            ),
        )
    )


def build_person_ratings_table(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the ``person_ratings`` table, excluding persons with a null rating."""
    return (
        compute_person_ratings(credits, ratings)
        .filter("weighted_rating IS NOT NULL")
        .drop("rated_credits")
    )


def refresh_stored_ratings(
    tx: Transaction, credits: DataFrame, ratings: DataFrame
) -> None:
    """Recompute and upsert person ratings. A person who no longer has a rating keeps the stored value."""
    tx.upsert(
        "person_ratings", build_person_ratings_table(credits, ratings), ["nconst"]
    )
