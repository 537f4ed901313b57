"""Recommendation and prediction jobs over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.activity.known import ReferenceTables
from filmlake.activity.votes import current_votes
from filmlake.catalog.model import Catalog
from filmlake.catalog.normalize import explode_distinct_genres
from filmlake.models import ratings, recommendations
from filmlake.models.genres import propose_genres
from filmlake.models.topics import compute_topic_shares
from filmlake.models.vocabulary import find_similar_words
from filmlake.operators.combining import join_skewed
from filmlake.sources.scratch import materialize

# Train/test cutoffs: models train on votes before this date and on titles before this year.
HOLD_OUT_FROM = "2025-03-15"
NEW_TITLES_FROM = 2018


def recommend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the 20 titles they have not voted on that share the most genres with their liked titles."""
    catalog = Catalog(spark, data_dir)
    return recommendations.recommend_by_liked_genres(
        _load_current_votes(catalog), catalog.titles
    )


def titles_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, list the 20 titles most often liked by the same users."""
    return recommendations.find_co_liked_titles(
        _load_current_votes(Catalog(spark, data_dir))
    )


def recommend_titles(
    spark: SparkSession, data_dir: str, hold_out_from: str = HOLD_OUT_FROM
) -> DataFrame:
    """Train on votes before the cutoff date and recommend ten titles that each user is likely to vote on next."""
    catalog = Catalog(spark, data_dir)
    return recommendations.predict_next_votes(
        _load_current_votes(catalog).filter(_rated_before(hold_out_from)),
        catalog.titles,
    )


def predict_user_ratings(
    spark: SparkSession, data_dir: str, hold_out_from: str = HOLD_OUT_FROM
) -> DataFrame:
    """Train on votes before the cutoff date and return predicted and actual ratings for the holdout votes."""
    votes = materialize(_load_current_votes(Catalog(spark, data_dir)))
    holdout = votes.filter(~_rated_before(hold_out_from)).select(
        "user_id", "tconst", "rating"
    )
    return ratings.predict_votes(votes.filter(_rated_before(hold_out_from)), holdout)


def predict_title_ratings(
    spark: SparkSession, data_dir: str, cutoff_year: int = NEW_TITLES_FROM
) -> DataFrame:
    """Train on titles before the cutoff year and return predicted and actual average ratings for the newer titles."""
    catalog = Catalog(spark, data_dir)
    title_ratings = catalog.titles.join(catalog.ratings, "tconst", "left")
    predictions = ratings.predict_average_ratings(
        catalog.titles,
        catalog.credits,
        title_ratings.filter(F.col("startyear") < cutoff_year),
    )
    return (
        title_ratings.filter(F.col("startyear") >= cutoff_year)
        .select("tconst", "averagerating")
        .join(predictions, "tconst")
    )


def predict_genres(
    spark: SparkSession, data_dir: str, cutoff_year: int = NEW_TITLES_FROM
) -> DataFrame:
    """Train on the plots of titles before the cutoff year and predict a genre for every other title with a plot."""
    catalog = Catalog(spark, data_dir)
    labels = explode_distinct_genres(
        catalog.titles.filter(F.col("startyear") < cutoff_year)
    ).select("tconst", "genre")
    return propose_genres(_get_plot_words(catalog), labels)


def plot_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the plots and return the topic distribution of each title with a plot."""
    return compute_topic_shares(_get_plot_words(Catalog(spark, data_dir)))


def learned_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each informative index word, list up to ten words used in similar contexts but rarely in the same title."""
    return find_similar_words(
        materialize(
            Catalog(spark, data_dir).word_index.select("tconst", "word").distinct()
        )
    )


def _load_current_votes(catalog: Catalog) -> DataFrame:
    return current_votes(catalog.raw["user_calls"], ReferenceTables.of(catalog.raw))


def _rated_before(cutoff_date: str) -> Column:
    return F.col("rating_time") < F.lit(cutoff_date).cast("timestamp_ntz")


def _get_plot_words(catalog: Catalog) -> DataFrame:
    plot_index = join_skewed(
        catalog.word_index.filter("field = 'p'"), catalog.titles, "tconst", "left_semi"
    )
    return materialize(plot_index.select("tconst", "word").distinct())
