"""Test model accuracy on holdout data and model invariants on edge cases."""

from collections import Counter, defaultdict
from datetime import datetime
from math import sqrt
from random import Random
from statistics import fmean

import pytest

from filmlake.models import queries
from filmlake.models.recommendations import recommend_by_liked_genres
from filmlake.models.topics import compute_topic_shares
from filmlake.models.vocabulary import expand_keywords, find_similar_words
from filmlake.operators.parallel import run_concurrently
from filmlake.plain_sql import load_plain_sql
from filmlake.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, write_tables

HOLDOUT_START = datetime(2025, 3, 15)


def rmse(pairs):
    return sqrt(fmean((float(actual) - predicted) ** 2 for actual, predicted in pairs))


def split_votes(data_dir):
    votes = run_sql(
        data_dir,
        f"SELECT user_id, tconst, rating, call_time FROM ({load_plain_sql('current_votes')})",
    ).fetchall()
    return [v[:3] for v in votes if v[3] < HOLDOUT_START], [
        v[:3] for v in votes if v[3] >= HOLDOUT_START
    ]


@pytest.fixture(scope="module")
def themed_words():
    """Return (title, word) pairs for synthetic plots on eight themes.

    Each themed plot contains exactly one of its theme's two synonyms and a stop word shared by all themes.
    """
    rng = Random(6)
    plots = {}
    for i in range(480):
        theme = "abcdefgh"[i % 8]
        theme_words = [f"{theme}{word_id}" for word_id in rng.sample(range(10), 6)]
        plots[f"{theme}-{i}"] = [
            *theme_words,
            f"{theme}_{rng.choice(['film', 'movie'])}",
            "the",
        ]
    return [(title, word) for title, words in plots.items() for word in words] + [
        ("odd one out", "unheard")
    ]


def test_predicted_user_ratings_beat_mean_baseline(spark, sample_dir):
    train_votes, holdout_votes = split_votes(sample_dir)
    predictions = collect_rows(queries.predict_user_ratings(spark, sample_dir))
    assert_same_rows([row[:3] for row in predictions], holdout_votes)
    assert all(1 <= row[3] <= 10 for row in predictions)
    mean_rating = fmean(vote[2] for vote in train_votes)
    assert rmse(row[2:] for row in predictions) < 0.8 * rmse(
        (vote[2], mean_rating) for vote in holdout_votes
    )


def test_predicted_title_ratings_beat_mean_baseline(spark, sample_dir):
    sql = "SELECT avg(averagerating) FILTER (startyear < 2018), count(*) FILTER (startyear >= 2018)"
    mean_rating, new_title_count = run_sql(
        sample_dir, f"{sql} FROM title_basics LEFT JOIN title_ratings USING (tconst)"
    ).fetchone()
    predictions = collect_rows(queries.predict_title_ratings(spark, sample_dir))
    assert len(predictions) == new_title_count
    assert all(1 <= row[2] <= 10 for row in predictions)
    labeled_pairs = [row[1:] for row in predictions if row[1] is not None]
    assert rmse(labeled_pairs) < 0.92 * rmse(
        (actual, mean_rating) for actual, _ in labeled_pairs
    )


def test_predicted_genres_beat_most_frequent_genre_baseline(spark, sample_dir):
    sql = f"SELECT tconst, list(genre) FROM ({load_plain_sql('distinct_genres')}) GROUP BY 1"
    genres = dict(run_sql(sample_dir, sql).fetchall())
    expected_titles = run_sql(
        sample_dir,
        "SELECT DISTINCT tconst FROM wi JOIN title_basics USING (tconst) "
        "WHERE field = 'p' AND (startyear < 2018 AND genres <> '') IS NOT TRUE",
    ).fetchall()
    predictions = collect_rows(queries.predict_genres(spark, sample_dir))
    assert_same_rows([row[:1] for row in predictions], expected_titles)
    labeled_pairs = [
        (genres[title], genre) for title, genre in predictions if title in genres
    ]
    baseline_accuracy = max(
        Counter(genre for labels, _ in labeled_pairs for genre in labels).values()
    ) / len(labeled_pairs)
    assert (
        fmean(genre in labels for labels, genre in labeled_pairs)
        > baseline_accuracy + 0.3
    )


@pytest.mark.parametrize("limit", [1, 5, 200])
def test_pruned_genre_recommendations_match_brute_force(spark, side_by_side, limit):
    rng = Random(3)
    genres = {
        f"tt{i:03}": set(rng.sample("abcdefghi", rng.choice([1, 2, 2, 3, 6])))
        for i in range(300)
    }
    votes = {
        user: {title: rng.randint(4, 10) for title in rng.sample(list(genres), user)}
        for user in range(40)
    }
    expected = []
    for user, user_votes in votes.items():
        liked_genre_counts = Counter(
            genre
            for title, rating in user_votes.items()
            if rating >= 7
            for genre in genres[title]
        )
        scores = {
            title: sum(liked_genre_counts[genre] for genre in genres[title])
            for title in genres
            if title not in user_votes
        }
        top_titles = sorted(
            filter(scores.get, scores), key=lambda title: (-scores[title], title)
        )[:limit]
        expected += [
            (user, rank, title, scores[title])
            for rank, title in enumerate(top_titles, start=1)
        ]

    def run_case(limit):
        title_rows = [
            {"tconst": title, "primarytitle": title, "genres": ",".join(genres[title])}
            for title in genres
        ]
        vote_rows = [
            (user, *vote)
            for user, user_votes in votes.items()
            for vote in user_votes.items()
        ]
        votes_df = make_df(spark, vote_rows, "user_id long, tconst string, rating int")
        return collect_rows(
            recommend_by_liked_genres(
                votes_df, make_df(spark, title_rows, "title_basics"), limit
            )
        )

    assert_same_rows(side_by_side(run_case), expected)


def test_topic_model_recovers_synthetic_themes(spark, themed_words):
    shares = compute_topic_shares(
        make_df(spark, themed_words, "tconst string, word string"), topics=12
    ).collect()
    topic_distributions = defaultdict(dict)
    theme_counts_by_topic = defaultdict(Counter)
    for row in shares:
        topic_distributions[row.tconst][row.topic] = row.share
    for title, distribution in topic_distributions.items():
        assert len(distribution) == 12 and sum(distribution.values()) == pytest.approx(
            1
        )
        theme_counts_by_topic[max(distribution, key=distribution.get)][title[0]] += 1
    assert len(topic_distributions) == 481
    assert sum(
        max(counts.values()) for counts in theme_counts_by_topic.values()
    ) >= 0.7 * len(topic_distributions)


def test_plot_topics_cover_all_plots_and_correlate_with_genre(spark, sample_dir):
    sql = "SELECT DISTINCT tconst, genres FROM wi JOIN title_basics USING (tconst) WHERE field = 'p'"
    genres = dict(run_sql(sample_dir, sql).fetchall())
    dominant_topics = {
        row.tconst: row.topic
        for row in queries.plot_topics(spark, sample_dir).orderBy("share").collect()
    }
    assert dominant_topics.keys() == genres.keys()
    genre_counts_by_topic = defaultdict(Counter)
    for title, genre in genres.items():
        if genre and "," not in genre:
            genre_counts_by_topic[dominant_topics[title]][genre] += 1
    genre_totals = sum(genre_counts_by_topic.values(), Counter())
    assert sum(
        max(counts.values()) for counts in genre_counts_by_topic.values()
    ) > 1.5 * max(genre_totals.values())


def test_related_words_include_synonyms_that_never_cooccur(
    spark, themed_words, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        {"wi": [(*posting, field) for posting in themed_words for field in "pt"]},
    )
    related_df = queries.learned_related_words(spark, data_dir)
    rows = related_df.collect()
    assert all(row.word != row.related_word for row in rows)
    assert all(
        row.word[0] == row.related_word[0] for row in rows if row.similarity > 0.5
    )
    # The nearest neighbors of "a0" all co-occur with it, so its results come from more distant words.
    assert Counter(row.word for row in rows) == {
        word: 10 for _, word in themed_words if word != "unheard"
    }
    top_matches = {
        row.word: (row.related_word, row.shared_titles)
        for row in rows
        if row.place == 1
    }
    assert all(
        top_matches[f"{theme}_film"] == (f"{theme}_movie", 0) for theme in "abcdefgh"
    )

    keywords_df = make_df(
        spark,
        [(1, ["a_film", "the"]), (2, ["unheard"]), (3, None)],
        "id int, keywords array<string>",
    )
    expected = [(1, ["a_film", "the", "a_movie"]), (2, ["unheard"]), (3, None)]
    assert_same_rows(expand_keywords(keywords_df, related_df, per_keyword=1), expected)


def test_recommendation_scores_match_brute_force(spark, sample_dir):
    train_votes, _ = split_votes(sample_dir)
    raw_genres = dict(
        run_sql(sample_dir, "SELECT tconst, genres FROM title_basics").fetchall()
    )
    genres = {
        title: set(genre_csv.split(",")) if genre_csv else {","}
        for title, genre_csv in raw_genres.items()
    }
    vote_counts = Counter(vote[1] for vote in train_votes)
    rated_titles = defaultdict(set)
    user_profiles = defaultdict(Counter)
    for user, title, _ in train_votes:
        rated_titles[user].add(title)
        user_profiles[user].update(
            {genre: 1 / len(genres[title]) for genre in genres[title]}
        )
    genre_votes = sum(user_profiles.values(), Counter())
    actual_scores = defaultdict(list)
    for row in queries.recommend_titles(spark, sample_dir).orderBy("place").collect():
        actual_scores[row.user_id].append(row.score)
    for user, profile in user_profiles.items():
        affinities = {
            title: fmean(profile[g] / genre_votes[g] for g in genres[title])
            for title in vote_counts.keys() - rated_titles[user]
        }
        scores = [
            vote_counts[title]
            * (affinity + 6 / len(train_votes))
            / (len(rated_titles[user]) + 6)
            for title, affinity in affinities.items()
        ]
        assert actual_scores[user] == pytest.approx(
            sorted(scores, reverse=True)[:10], rel=1e-6
        )


def test_models_retain_rare_words_in_large_vocabulary(spark):
    rng = Random(8)
    common_postings = {
        (f"t{rng.randrange(2000)}", f"w{word_id}")
        for word_id in range(10_500)
        for _ in range(6)
    }
    synonyms = ["skiff", "dinghy"] * 2
    rare_postings = [
        (f"rare{n}", word)
        for n, synonym in enumerate(synonyms)
        for word in (synonym, "oar", "keel", "hull", "mast")
    ]
    words_df = materialize(
        make_df(
            spark,
            [*sorted(common_postings), *rare_postings],
            "tconst string, word string",
        )
    )
    related_df, shares_df = run_concurrently(
        spark,
        lambda: find_similar_words(words_df, limit=1),
        lambda: compute_topic_shares(words_df, 4),
    )
    assert_same_rows(
        related_df.filter("word = 'skiff'").select("related_word"), [("dinghy",)]
    )
    dominant_topics = shares_df.filter(
        "startswith(tconst, 'rare') AND share > 0.5"
    ).collect()
    assert (
        len(dominant_topics) == 4 and len({row.topic for row in dominant_topics}) == 1
    )
