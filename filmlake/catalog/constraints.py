"""Integrity constraints for the stored tables and the corresponding checks on the raw input."""

from filmlake.operators.integrity import RowRule, foreign_key, primary_key, unique_key

# Maximum string lengths (in code points) and the valid rating range.
MAX_ID_LENGTH = 20
MAX_RATED_PERSON_ID_LENGTH = 10
MAX_LABEL_LENGTH = 50
MAX_POSTER_LENGTH = 200
MAX_USERNAME_LENGTH = 20
MAX_EMAIL_LENGTH = 50
MIN_RATING = 1
MAX_RATING = 10


def _max_length_rule(table: str, column: str, max_length: int) -> RowRule:
    return RowRule(table, column.rpartition(".")[2], f"length({column}) > {max_length}")


def _max_item_length_rule(
    table: str, rule_name: str, column: str, max_length: int
) -> RowRule:
    return RowRule(
        table,
        rule_name,
        f"exists(split({column}, ','), item -> length(item) > {max_length})",
    )


KEYS = (
    primary_key("titles", "tconst"),
    primary_key("versions", "tconst", "ordering"),
    primary_key("ratings", "tconst"),
    primary_key("persons", "nconst"),
    primary_key("episodes", "tconst"),
    primary_key("word_index", "tconst", "word", "field"),
    primary_key("known_for_title", "nconst", "tconst"),
    primary_key("professions", "profession_id"),
    unique_key("profession", "professions", "profession"),
    primary_key("participates_in_title", "participation_id"),
    unique_key(
        "credits",
        "participates_in_title",
        "tconst",
        "nconst",
        "profession_id",
        "ordering",
    ),
    primary_key("person_profession", "nconst", "profession_id"),
    primary_key("genres", "genre_id"),
    unique_key("genre", "genres", "genre"),
    primary_key("title_genre", "tconst", "genre_id"),
    primary_key("person_ratings", "nconst", "weighted_rating"),
    unique_key("rated_person", "person_ratings", "nconst"),
    primary_key("users", "user_id"),
    unique_key("username", "users", "username"),
    unique_key("email", "users", "email"),
    primary_key("user_search_history", "user_id", "search_time"),
    primary_key("user_rating_history", "rating_id"),
    primary_key("user_bookmarks", "bookmark_id"),
    unique_key("bookmarked_title", "user_bookmarks", "user_id", "tconst"),
    unique_key("bookmarked_person", "user_bookmarks", "user_id", "nconst"),
)

FOREIGN_KEYS = (
    foreign_key("versions", "tconst", parent="titles"),
    foreign_key("ratings", "tconst", parent="titles"),
    foreign_key("episodes", "parenttconst", parent="titles", to="tconst"),
    foreign_key("word_index", "tconst", parent="titles"),
    foreign_key("known_for_title", "nconst", parent="persons"),
    foreign_key("known_for_title", "tconst", parent="titles"),
    foreign_key("participates_in_title", "nconst", parent="persons"),
    foreign_key("participates_in_title", "tconst", parent="titles"),
    foreign_key(
        "participates_in_title", "nconst", "profession_id", parent="person_profession"
    ),
    foreign_key("person_profession", "nconst", parent="persons"),
    foreign_key("person_profession", "profession_id", parent="professions"),
    foreign_key("title_genre", "tconst", parent="titles", cascades=False),
    foreign_key("title_genre", "genre_id", parent="genres", cascades=False),
    foreign_key("title_extras", "tconst", parent="titles"),
    foreign_key("person_ratings", "nconst", parent="persons", cascades=False),
    foreign_key("user_search_history", "user_id", parent="users"),
    foreign_key("user_rating_history", "user_id", parent="users"),
    foreign_key("user_rating_history", "tconst", parent="titles"),
    foreign_key("user_bookmarks", "user_id", parent="users"),
    foreign_key("user_bookmarks", "tconst", parent="titles"),
    foreign_key("user_bookmarks", "nconst", parent="persons"),
)

ROW_RULES = (
    _max_length_rule("known_for_title", "nconst", MAX_ID_LENGTH),
    _max_length_rule("known_for_title", "tconst", MAX_ID_LENGTH),
    _max_length_rule("professions", "profession", MAX_LABEL_LENGTH),
    _max_length_rule("person_profession", "nconst", MAX_ID_LENGTH),
    _max_length_rule("genres", "genre", MAX_LABEL_LENGTH),
    _max_length_rule("title_genre", "tconst", MAX_LABEL_LENGTH),
    _max_length_rule("title_extras", "tconst", MAX_ID_LENGTH),
    _max_length_rule("title_extras", "poster", MAX_POSTER_LENGTH),
    _max_length_rule("person_ratings", "nconst", MAX_RATED_PERSON_ID_LENGTH),
    _max_length_rule("users", "username", MAX_USERNAME_LENGTH),
    _max_length_rule("users", "email", MAX_EMAIL_LENGTH),
    RowRule(
        "users",
        "required",
        "username IS NULL OR email IS NULL OR password_hash IS NULL",
    ),
    RowRule("user_search_history", "required", "search_term IS NULL"),
    RowRule(
        "user_rating_history",
        "rating",
        f"rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING}",
    ),
    RowRule("user_bookmarks", "target", "tconst IS NULL AND nconst IS NULL"),
)

# The last three keys apply to rows that the build derives from list columns and billed credits.
INPUT_KEYS = (
    primary_key("title_basics", "tconst"),
    primary_key("title_akas", "titleid", "ordering"),
    primary_key("title_ratings", "tconst"),
    primary_key("name_basics", "nconst"),
    primary_key("title_episode", "tconst"),
    primary_key("wi", "tconst", "word", "field"),
    primary_key("user_accounts", "user_id"),
    unique_key("username", "user_accounts", "username"),
    unique_key("email", "user_accounts", "email"),
    primary_key("known_for", "nconst", "tconst"),
    primary_key("title_genre", "tconst", "genre"),
    unique_key("credits", "credits", "tconst", "nconst", "category", "ordering"),
)

INPUT_FOREIGN_KEYS = (
    foreign_key("title_akas", "titleid", parent="title_basics", to="tconst"),
    foreign_key("title_ratings", "tconst", parent="title_basics"),
    foreign_key("title_crew", "tconst", parent="title_basics"),
    foreign_key("title_episode", "parenttconst", parent="title_basics", to="tconst"),
    foreign_key("title_principals", "tconst", parent="title_basics"),
    foreign_key("title_principals", "nconst", parent="name_basics"),
    foreign_key("wi", "tconst", parent="title_basics"),
    foreign_key("omdb_data", "tconst", parent="title_basics"),
    foreign_key("user_calls", "tconst", parent="title_basics"),
    foreign_key("user_calls", "nconst", parent="name_basics"),
    foreign_key("user_calls", "user_id", parent="user_accounts"),
)

INPUT_ROW_RULES = (
    _max_item_length_rule("title_basics", "genre", "genres", MAX_LABEL_LENGTH),
    _max_item_length_rule("name_basics", "known_for", "knownfortitles", MAX_ID_LENGTH),
    _max_item_length_rule(
        "name_basics", "profession", "primaryprofession", MAX_LABEL_LENGTH
    ),
    _max_item_length_rule(
        "title_crew", "person", "concat_ws(',', directors, writers)", MAX_ID_LENGTH
    ),
    _max_length_rule("omdb_data", "poster", MAX_POSTER_LENGTH),
    _max_length_rule("user_calls", "account.username", MAX_USERNAME_LENGTH),
    _max_length_rule("user_calls", "account.email", MAX_EMAIL_LENGTH),
    RowRule(
        "user_calls", "rating", f"rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING}"
    ),
    RowRule(
        "user_calls",
        "target",
        "func = 'create_bookmark' AND tconst IS NULL AND nconst IS NULL",
    ),
    RowRule(
        "user_calls",
        "required",
        "func = 'create_user' AND "
        "(account.username IS NULL OR account.email IS NULL OR account.password_hash IS NULL)",
    ),
)
