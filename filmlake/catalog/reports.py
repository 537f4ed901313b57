"""Aggregate reports on persons, series and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.catalog.normalize import explode_distinct_genres
from filmlake.operators.combining import join_skewed
from filmlake.operators.ranking import top_k


def summarize_careers(
    credits: DataFrame, persons: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each credited person's title count, active years, most frequent job category and most-voted title."""
    title_attrs = titles.select("tconst", "startyear").join(
        ratings.select("tconst", "numvotes"), "tconst", "left"
    )
    distinct_credits = (
        join_skewed(credits, title_attrs, "tconst")
        .select("nconst", "category", *title_attrs.columns)
        .distinct()
    )
    title_sort_key = F.when(
        F.col("numvotes").isNotNull(),
        F.struct(-F.col("numvotes").cast("bigint"), "tconst"),
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("count"), "category")
    )
    summaries = (
        distinct_credits.groupingSets(
            [["nconst", *title_attrs.columns], ["nconst", "category"]],
            *distinct_credits.columns,
        )
        .count()
        .groupBy("nconst")
        .agg(
            F.count("tconst").alias("title_count"),
            F.min("startyear").alias("first_year"),
            F.max("startyear").alias("last_year"),
            F.min(category_sort_key)["category"].alias("main_category"),
            F.min(title_sort_key)["tconst"].alias("top_tconst"),
        )
    )
    return persons.select("nconst", "primaryname").join(summaries, "nconst")


def summarize_series(
    episodes: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the episode and season counts, vote-weighted rating and highest-rated episode of each series."""
    episode_counts = episodes.groupBy("parenttconst").agg(
        F.count_distinct("tconst").alias("episode_count"),
        F.count_distinct("seasonnumber").alias("season_count"),
    )
    rating_stats = (
        episodes.select("parenttconst", "tconst")
        .distinct()
        .join(ratings.filter("averagerating IS NOT NULL AND numvotes > 0"), "tconst")
        .groupBy("parenttconst")
        .agg(
            F.count("*").alias("rated_episodes"),
            F.expr("double(sum(averagerating * numvotes)) / sum(numvotes)").alias(
                "weighted_rating"
            ),
            F.expr("min(struct(-averagerating, -numvotes, tconst)).tconst").alias(
                "best_episode"
            ),
        )
    )
    series_stats = episode_counts.join(
        rating_stats, "parenttconst", "left"
    ).withColumnRenamed("parenttconst", "tconst")
    title_names = titles.selectExpr("tconst", "primarytitle AS title")
    return title_names.join(series_stats, "tconst").fillna({"rated_episodes": 0})


def rank_titles_by_genre(
    titles: DataFrame, ratings: DataFrame, limit: int = 20, min_votes: int = 100
) -> DataFrame:
    """Return the ``limit`` highest-rated titles per genre among those with at least ``min_votes`` votes."""
    eligible_ratings = ratings.filter(
        F.col("averagerating").isNotNull() & (F.col("numvotes") >= min_votes)
    )
    order_by = [F.desc("averagerating"), F.desc("numvotes"), "tconst"]
    return top_k(
        explode_distinct_genres(titles.join(eligible_ratings, "tconst")),
        ["genre"],
        order_by,
        limit,
    ).selectExpr(
        "genre", "place", "tconst", "primarytitle AS title", "averagerating", "numvotes"
    )


def estimate_vote_quantiles(
    titles: DataFrame, ratings: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of vote counts per genre using a mergeable sketch."""
    quantiles = F.percentile_approx(
        "numvotes", [0.5, 0.9, 0.99], int(1 / relative_error)
    )
    return (
        explode_distinct_genres(
            titles.join(ratings.filter("numvotes IS NOT NULL"), "tconst")
        )
        .groupBy("genre")
        .agg(F.count("*").alias("title_count"), quantiles.alias("q"))
        .selectExpr("genre", "title_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
