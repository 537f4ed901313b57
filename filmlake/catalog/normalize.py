"""Normalize raw tables with comma-separated list columns into lookup and bridge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.text import distinct_items, list_items
from filmlake.operators.combining import join_skewed, anti_join, union_all
from filmlake.operators.scans import number_rows

ACTING_CATEGORIES = ("actor", "actress")
CREDIT_COLUMNS = ["tconst", "ordering", "nconst", "category", "characters"]

# Maps each crew list column to its credit category.
CREW_LISTS = {"directors": "director", "writers": "writer"}


def build_known_for_links(name_basics: DataFrame, titles: DataFrame) -> DataFrame:
    """Explode each person's known-for list into ``(nconst, tconst)`` rows, dropping unknown titles."""
    links = name_basics.select(
        "nconst", F.explode(list_items("knownfortitles")).alias("tconst")
    )
    return links.join(titles, "tconst", "left_semi").select("nconst", "tconst")


def build_profession_lookup(name_basics: DataFrame, principals: DataFrame) -> DataFrame:
    """Build ``(profession, listed, profession_id)``, numbering listed professions before other credit categories."""
    listed = name_basics.select(F.explode(list_items("primaryprofession")), F.lit(True))
    credited = principals.filter("category IS NOT NULL").select(
        "category", F.lit(False)
    )
    combined = listed.union(credited).toDF("profession", "listed")
    professions = combined.groupBy("profession").agg(
        F.bool_or("listed").alias("listed")
    )
    return number_rows(professions, [F.desc("listed"), "profession"], "profession_id")


def get_billed_credits(principals: DataFrame, persons: DataFrame) -> DataFrame:
    """Return billed credits for known persons. Credits for unknown titles are kept for the audit to report."""
    return join_skewed(principals, persons, "nconst", "left_semi").select(
        CREDIT_COLUMNS
    )


def explode_crew_credits(crew: DataFrame) -> DataFrame:
    """Explode the director and writer lists into ``(tconst, nconst, category)`` rows."""
    return union_all(
        crew.select(
            "tconst",
            F.explode(list_items(column)).alias("nconst"),
            F.lit(category).alias("category"),
        )
        for column, category in CREW_LISTS.items()
    )


def merge_credits(
    principals: DataFrame, crew: DataFrame, persons: DataFrame
) -> DataFrame:
    """Union the billed and crew credits for known persons.

    Crew credits are deduplicated only against unbilled credits (null ``ordering``), so a billed
    director is credited twice.
    """
    unbilled = principals.filter(
        F.col("ordering").isNull() & F.col("category").isin(*CREW_LISTS.values())
    )
    new_crew_credits = anti_join(
        explode_crew_credits(crew), unbilled, ["tconst", "nconst", "category"]
    )
    return get_billed_credits(union_all([principals, new_crew_credits]), persons)


def filter_acting_credits(credits: DataFrame) -> DataFrame:
    """Return only actor and actress credits."""
    return credits.filter(F.col("category").isin(*ACTING_CATEGORIES))


def with_profession_id(credits: DataFrame, professions: DataFrame) -> DataFrame:
    """Add the ``profession_id`` matching each credit's category, or null if there is no match."""
    profession_lookup = professions.selectExpr(
        "profession AS category", "profession_id"
    )
    return credits.join(profession_lookup, "category", "left").select(
        *credits.columns, "profession_id"
    )


def with_participation_id(credits: DataFrame) -> DataFrame:
    """Add a unique, positive ``participation_id``. The IDs are stable only after they are written."""
    return credits.withColumn("participation_id", F.monotonically_increasing_id() + 1)


def get_person_professions(credits: DataFrame) -> DataFrame:
    """Return distinct ``(nconst, profession_id)`` pairs for each person's credited professions."""
    return (
        credits.filter("profession_id IS NOT NULL")
        .select("nconst", "profession_id")
        .distinct()
    )


def explode_title_genres(titles: DataFrame) -> DataFrame:
    """Explode each title's genre list into ``(tconst, genre)`` rows, keeping duplicates."""
    return titles.select("tconst", F.explode(list_items("genres")).alias("genre"))


def explode_distinct_genres(titles: DataFrame) -> DataFrame:
    """Explode each title into one row per distinct ``genre``, keeping all input columns."""
    return titles.withColumn("genre", F.explode(distinct_items("genres")))


def build_genre_lookup(titles: DataFrame) -> DataFrame:
    """Build the ``(genre, genre_id)`` lookup table, assigning IDs in alphabetical order."""
    return number_rows(
        explode_title_genres(titles).select("genre").distinct(), ["genre"], "genre_id"
    )


def build_genre_links(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Build the ``(tconst, genre_id)`` bridge table, with one row per item in each title's genre list."""
    return (
        explode_title_genres(titles).join(genres, "genre").select("tconst", "genre_id")
    )


def title_extras(extras: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the awards, poster and plot for titles that exist in ``titles``."""
    return join_skewed(extras, titles, "tconst", "left_semi").select(
        "tconst", "awards", "poster", "plot"
    )
