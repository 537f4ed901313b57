import re

from filmlake.models import recommendations
from tests.support import assert_same_rows, get_executed_plan, make_df, collect_rows


def test_candidates_are_shuffled_by_user_only(wide_spark):
    votes = make_df(
        wide_spark,
        [(1, "a", 8), (2, "b", 8)],
        "user_id bigint, tconst string, rating int",
    )
    titles = make_df(
        wide_spark, [("a", "Drama"), ("b", "Drama,War")], "tconst string, genres string"
    )
    ranked = recommendations.predict_next_votes(votes, titles, limit=1).select(
        "user_id", "tconst"
    )
    assert not re.search(
        r"hashpartitioning\(user_id#\w+, tconst", get_executed_plan(ranked)
    )
    assert_same_rows(collect_rows(ranked), [(1, "b"), (2, "a")])


def test_genre_set_depth_is_trimmed_to_remaining_limit(spark):
    title_genre_sets = make_df(
        spark, [("A",)] * 3 + [("B",), ("C",), ("D",)] * 9, "genre_set string"
    )
    request_rows = [
        (1, "A", 9, 1, 6),
        (1, "B", 4, 0, 5),
        (1, "C", 4, 2, 7),
        (1, "D", 3, 0, 4),
    ]
    requests = make_df(
        spark,
        request_rows,
        "user_id bigint, genre_set string, score bigint, taken bigint, depth bigint",
    )
    trimmed = recommendations._trim_depth_to_limit(requests, title_genre_sets, limit=5)
    assert_same_rows(
        collect_rows(trimmed.select("genre_set", "depth")),
        [("A", 6), ("B", 3), ("C", 5)],
    )
