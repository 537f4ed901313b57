"""Title recommendations from votes. ``votes`` is always ``(user_id, tconst, rating)``, one row per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.text import distinct_items
from filmlake.operators.combining import broadcast_if_small, join_skewed, union_all
from filmlake.operators.overlap import top_overlaps
from filmlake.operators.parallel import repartition_by_keys
from filmlake.operators.ranking import (
    bit_length,
    rank_within_groups,
    join_top_ranked,
    top_k,
)
from filmlake.operators.scans import number_rows
from filmlake.search.titles import by_genre_set
from filmlake.sources.scratch import materialize, materialize_with_count

MIN_LIKED_RATING = 7

# Smooth each user's genre preferences with this many pseudo-votes from the global distribution.
_TASTE_SHRINKAGE = 6
_ROUNDING_TOLERANCE = 1e-6


def find_co_liked_titles(
    votes: DataFrame, limit: int = 20, min_users: int = 2
) -> DataFrame:
    """Return each title's most co-liked titles as ``(tconst, place, other_tconst, both_count, confidence)``.

    ``confidence`` is the fraction of users who like the title that also like the other one.
    """
    likes = votes.filter(F.col("rating") >= MIN_LIKED_RATING).select(
        "user_id", "tconst"
    )
    like_counts = (
        likes.groupBy("tconst")
        .agg(F.count("*").alias("fans"))
        .filter(F.col("fans") >= min_users)
    )
    likes = materialize(join_skewed(likes, like_counts, "tconst"))
    ranked = top_overlaps(
        likes.selectExpr("tconst AS seed", "user_id AS `group`"),
        likes.selectExpr("user_id AS `group`", "tconst AS item", "1 AS weight"),
        limit,
        distinct_by=(F.col("seed"), F.col("item")),
    )
    return (
        ranked.filter(F.col("score") >= min_users)
        .join(likes.selectExpr("tconst AS seed", "fans").distinct(), "seed")
        .selectExpr("seed", "place", "item", "score", "score / fans")
        .toDF("tconst", "place", "other_tconst", "both_count", "confidence")
    )


def recommend_by_liked_genres(
    votes: DataFrame, titles: DataFrame, limit: int = 20
) -> DataFrame:
    """Rank each user's unvoted titles by genre overlap with their liked titles, as ``(user_id, place, tconst, score)``.

    Titles with the same genre set have the same score, so users are scored against the far fewer sets.
    A set in which a user has no vote yields at least its first title, so only the top ``limit`` such
    sets can contribute. A set with votes is instead read one title deeper per vote.
    """
    ranked_titles = materialize(
        rank_within_groups(by_genre_set(titles), ["genre_set"], ["item"])
    )
    voted = materialize(
        votes.join(ranked_titles, "tconst").select(
            "user_id", "tconst", "rating", "genre_set"
        )
    )
    candidate_sets = materialize(
        _trim_depth_to_limit(
            _select_candidate_genre_sets(
                voted, ranked_titles.filter("place = 1"), limit
            ),
            ranked_titles,
            limit,
        )
    )
    max_depths = candidate_sets.groupBy("genre_set").agg(
        F.max("depth").alias("deepest")
    )
    top_titles = materialize(
        join_skewed(ranked_titles, max_depths, "genre_set").filter("place <= deepest")
    )
    from_unvoted_sets, from_voted_sets = (
        join_top_ranked(
            candidate_sets.filter(condition), top_titles, ["genre_set"], "depth"
        )
        for condition in ("taken = 0", "taken > 0")
    )
    candidates = union_all(
        [
            from_unvoted_sets,
            from_voted_sets.join(voted, ["user_id", "tconst"], "left_anti"),
        ]
    )
    ranked = top_k(candidates, ["user_id"], [F.desc("score"), "item"], limit)
    return ranked.select("user_id", "place", "item.tconst", "score")


def predict_next_votes(
    votes: DataFrame, titles: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the titles each user is most likely to vote on next, as ``(user_id, place, tconst, score)``.

    Only titles with votes are considered. In this mixture model, a user picks a genre by preference and
    then a title by its popularity within that genre. ``score`` is the resulting probability, and the ranking
    is exact: the most popular titles give each user a score threshold, and since a title's affinity is bounded
    by that of its strongest genre, each genre is scanned down to the popularity that could still beat it.
    """
    # Titles without genres get the sentinel genre ",". No real genre can contain a comma.
    genres = distinct_items("genres")
    title_genres = titles.select(
        "tconst",
        F.when(F.size(genres) > 0, genres).otherwise(F.lit([","])).alias("genres"),
    )
    votes, vote_count = materialize_with_count(
        votes.select("user_id", "tconst").join(title_genres, "tconst")
    )
    fractional_votes = votes.selectExpr(
        "user_id", "explode(genres) AS genre", "1 / size(genres) AS part"
    )
    genre_totals = fractional_votes.groupBy("genre").agg(
        F.sum("part").alias("genre_votes")
    )
    user_genre_votes = fractional_votes.groupBy("user_id", "genre").agg(
        F.sum("part").alias("part"), F.count("*").alias("own")
    )
    preferences = materialize(join_skewed(user_genre_votes, genre_totals, "genre"))
    users = votes.groupBy("user_id").agg(F.count("*").alias("own"))

    popularity = materialize(
        votes.groupBy("tconst", "genres").agg(F.count("*").alias("voters"))
    )
    prior_affinity = f"{_TASTE_SHRINKAGE / max(vote_count, 1)}D"
    # The map has one entry per genre, so its size is bounded regardless of the user's vote count.
    genre_affinities = F.map_from_entries(
        F.collect_list(F.struct("genre", F.expr("part / genre_votes")))
    ).alias("pulls")
    profiles = materialize(
        preferences.groupBy("user_id").agg(genre_affinities).join(users, "user_id")
    )
    affinity_sum = "aggregate(genres, 0D, (total, genre) -> total + coalesce(try_element_at(pulls, genre), 0))"

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        """Return each user's top unvoted candidates. One shuffle by user serves all subsequent steps."""
        flagged = union_all(
            [
                candidates.select("user_id", *popularity.columns),
                votes.withColumn("voted", F.lit(True)),
            ]
        )
        scored = (
            repartition_by_keys(flagged, "user_id")
            .groupBy("user_id", "tconst", "genres")
            .agg(F.max("voters").alias("voters"), F.count("voted").alias("voted"))
            .filter("voted = 0")
            .join(profiles, "user_id")
            .withColumn(
                "appeal",
                F.expr(f"voters * ({affinity_sum} / size(genres) + {prior_affinity})"),
            )
            # Round to single precision so that summation order does not break ties between equal scores.
            .withColumn(
                "score", F.expr(f"double(float(appeal / (own + {_TASTE_SHRINKAGE})))")
            )
        )
        return top_k(
            scored.drop("pulls"), ["user_id"], [F.desc("score"), "tconst"], limit
        )

    initial_top = materialize(
        rank_candidates(_get_popular_candidates(popularity, users, preferences, limit))
    )
    thresholds = preferences.join(
        initial_top.filter(F.col("place") == limit).select("user_id", "appeal"),
        "user_id",
    ).selectExpr(
        "user_id",
        "genre",
        f"ceil(appeal / (part / genre_votes + {prior_affinity}) * {1 - _ROUNDING_TOLERANCE}) AS least_voters",
    )
    extra_candidates = _join_titles_by_min_voters(popularity, thresholds)
    return rank_candidates(union_all([initial_top, extra_candidates])).select(
        "user_id", "place", "tconst", "score"
    )


def _select_candidate_genre_sets(
    voted: DataFrame, first_titles: DataFrame, limit: int
) -> DataFrame:
    """Return ``(user_id, genre_set, score, taken, depth)``; ``depth`` is how many of the set's titles may be needed."""
    genre = F.explode(F.split("genre_set", ",")).alias("genre")
    genre_sets = number_rows(
        first_titles.select("genre_set", "item"), ["item"], "set_number"
    ).drop("item")
    preferences = (
        voted.filter(F.col("rating") >= MIN_LIKED_RATING)
        .select("user_id", genre)
        .groupBy("user_id", "genre")
        .count()
    )
    set_vote_counts = materialize(
        voted.groupBy("user_id", "genre_set")
        .agg(F.count("*").alias("taken"))
        .join(genre_sets, "genre_set")
    )
    top_unvoted_sets = (
        _rank_unvoted_genre_sets(preferences, genre_sets, set_vote_counts, limit)
        .join(genre_sets, "set_number")
        .withColumn("taken", F.lit(0))
    )
    voted_sets = (
        set_vote_counts.select("*", genre)
        .join(preferences, ["user_id", "genre"])
        .groupBy("user_id", "genre_set", "taken")
        .agg(F.sum("count").alias("score"))
    )
    return union_all(
        df.selectExpr("user_id", "genre_set", "score", "taken", f"{depth} AS depth")
        for df, depth in [
            (top_unvoted_sets, f"{limit + 1} - place"),
            (voted_sets, f"{limit} + taken"),
        ]
    )


def _trim_depth_to_limit(
    candidate_sets: DataFrame, ranked_titles: DataFrame, limit: int
) -> DataFrame:
    """Cap each ``depth`` by the number of results that the user's higher-scoring sets leave unfilled."""
    set_sizes = ranked_titles.groupBy("genre_set").agg(F.count("*").alias("size"))
    higher_score_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("score"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_skewed(
            candidate_sets,
            broadcast_if_small(*materialize_with_count(set_sizes)),
            "genre_set",
        )
        .withColumn(
            "open",
            limit
            - F.coalesce(
                F.sum(F.col("size") - F.col("taken")).over(higher_score_window),
                F.lit(0),
            ),
        )
        .filter("open > 0")
        .selectExpr(
            "user_id",
            "genre_set",
            "score",
            "taken",
            "least(depth, open + taken) AS depth",
        )
    )


def _rank_unvoted_genre_sets(
    preferences: DataFrame,
    genre_sets: DataFrame,
    set_vote_counts: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each user's top genre sets among those they have no vote in, as ``(user_id, set_number, score, place)``.

    A set is matched on the user's strongest genre in it, so only that and ``weaker`` genres add to its score.
    Sets containing the user's top genre give a score threshold. Sets of other genres are pruned unless they
    are large enough for the strongest remaining genres to reach that threshold.
    """
    set_genres = genre_sets.select(
        "set_number", F.split("genre_set", ",").alias("genres")
    ).selectExpr("*", "size(genres) AS size", "explode(genres) AS genre")
    set_genres, set_genre_count = materialize_with_count(set_genres)
    voted_sets = set_vote_counts.groupBy("user_id").agg(
        F.collect_list("set_number").alias("visited")
    )
    preference_window = Window.partitionBy("user_id").orderBy(F.desc("count"), "genre")
    # The list has one entry per genre, so its size is bounded regardless of the user's vote count.
    weaker_genres = F.collect_list(F.struct("genre", "count")).over(
        preference_window.rowsBetween(0, Window.unboundedFollowing)
    )
    ranked = preferences.withColumns(
        {
            "rank": F.row_number().over(preference_window),
            "weaker": F.map_from_entries(weaker_genres),
        }
    )
    ranked = ranked.join(voted_sets, "user_id")
    score = F.expr(
        "aggregate(genres, 0L, (total, name) -> total + coalesce(try_element_at(weaker, name), 0))"
    )

    def score_sets(user_genres: DataFrame, *join_keys: str) -> DataFrame:
        candidates = join_skewed(
            repartition_by_keys(user_genres, "user_id"),
            broadcast_if_small(set_genres, set_genre_count),
            join_keys,
        )
        unvoted = candidates.filter(
            "NOT array_contains(visited, set_number)"
        ).withColumn("score", score)
        return unvoted.filter("score >= to_beat").select(
            "user_id", "set_number", "score"
        )

    def select_top_sets(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, ["user_id"], [F.desc("score"), "set_number"], limit)

    initial_top = materialize(
        select_top_sets(
            score_sets(
                ranked.filter("rank = 1").withColumn("to_beat", F.lit(0)), "genre"
            )
        )
    )
    thresholds = initial_top.filter(F.col("place") == limit).selectExpr(
        "user_id", "score AS to_beat"
    )
    other_genres = (
        ranked.filter("rank > 1")
        .join(thresholds, "user_id", "left")
        .fillna({"to_beat": 0})
    )
    upper_bound = F.expr(
        "aggregate(slice(map_values(weaker), 1, size), 0L, (total, weight) -> total + weight)"
    )
    set_sizes = broadcast_if_small(
        set_genres.select("genre", "size").distinct(), set_genre_count
    )
    eligible = join_skewed(other_genres, set_sizes, "genre").filter(
        upper_bound >= F.col("to_beat")
    )
    candidates = union_all([initial_top, score_sets(eligible, "genre", "size")])
    return select_top_sets(
        candidates.groupBy("user_id", "set_number").agg(F.max("score").alias("score"))
    )


def _get_popular_candidates(
    popularity: DataFrame, users: DataFrame, preferences: DataFrame, limit: int
) -> DataFrame:
    """Join each user to the most popular titles overall and per genre, reading one extra title per ``own`` vote."""
    genre_titles = popularity.withColumn("genre", F.explode("genres"))
    order = [F.desc("voters"), "tconst"]
    rankings = [
        (users, number_rows(popularity, order, "place"), []),
        (
            preferences.select("user_id", "genre", "own"),
            rank_within_groups(genre_titles, ["genre"], order),
            ["genre"],
        ),
    ]
    return union_all(
        join_top_ranked(
            vote_counts.withColumn("depth", F.col("own") + limit),
            ranking,
            keys,
            "depth",
        )
        for vote_counts, ranking, keys in rankings
    )


def _join_titles_by_min_voters(
    popularity: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Range-join ``thresholds`` to same-genre titles with ``voters >= least_voters``, bucketed by bit length."""
    genre_titles = popularity.withColumn("genre", F.explode("genres")).withColumn(
        "digits", bit_length("voters")
    )
    buckets = join_skewed(
        thresholds, genre_titles.select("genre", "digits").distinct(), "genre"
    )
    eligible_buckets = buckets.filter(F.col("digits") >= bit_length("least_voters"))
    return join_skewed(eligible_buckets, genre_titles, ["genre", "digits"]).filter(
        "voters >= least_voters"
    )
