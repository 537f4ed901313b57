"""Catalogue jobs that read from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.catalog import normalize, reports
from filmlake.catalog.constraints import INPUT_FOREIGN_KEYS, INPUT_KEYS, INPUT_ROW_RULES
from filmlake.catalog.credits import add_credits
from filmlake.catalog.documents import (
    TITLE_DOCUMENT_SCHEMA,
    summarize_documents,
    build_title_documents,
)
from filmlake.catalog.loading import load_dumps, profile_columns
from filmlake.catalog.model import CATALOG_TABLES, Catalog
from filmlake.catalog.ratings import compute_person_ratings
from filmlake.operators.combining import semi_join, anti_join
from filmlake.sources.schemas import RAW_CATALOG_SCHEMAS
from filmlake.sources.store import Store
from filmlake.sources.tables import SourceTables


def import_text_dumps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a directory of text dumps into typed raw tables and return a profile of each column."""
    with Store(spark, store_dir).transaction() as tx:
        load_dumps(tx, data_dir)
    return profile_columns({name: tx.read(name) for name in RAW_CATALOG_SCHEMAS})


def build_known_for(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the bridge table between persons and their known-for titles, excluding unknown titles."""
    with Store(spark, store_dir).transaction() as tx:
        return tx.replace("known_for_title", Catalog(spark, data_dir).known_for_title)


def build_professions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the profession lookup table, assigning an id to each listed or credited profession."""
    with Store(spark, store_dir).transaction() as tx:
        return tx.replace("professions", Catalog(spark, data_dir).professions)


def build_credits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write principal credits, directors and writers to a single credits table with surrogate keys."""
    with Store(spark, store_dir).transaction() as tx:
        credits = tx.replace(
            "participates_in_title", Catalog(spark, data_dir).participates_in_title
        )
    profession_expr = "if(profession_id IS NULL, NULL, category) AS profession"
    return credits.selectExpr(
        *normalize.CREDIT_COLUMNS, profession_expr, "profession_id", "participation_id"
    )


def append_credits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    new_from: int = 2018,
) -> DataFrame:
    """Seed the credits of older titles, try to append all other principal credits, and return each row's outcome."""
    catalog = Catalog(spark, data_dir)
    older_titles = catalog.titles.filter(F.col("startyear") < new_from)
    with Store(spark, store_dir).transaction() as tx:
        if "participates_in_title" not in tx:
            seed_credits = normalize.with_profession_id(
                semi_join(catalog.credits, older_titles, "tconst"), catalog.professions
            )
            tx.replace(
                "participates_in_title", normalize.with_participation_id(seed_credits)
            )
        person_professions = normalize.get_person_professions(
            tx.read("participates_in_title")
        )
        required_tables = {
            "professions": catalog.professions,
            "person_profession": person_professions,
        }
        tx.replace_all(
            {name: df for name, df in required_tables.items() if name not in tx}
        )
        incoming_credits = anti_join(
            catalog.raw["title_principals"], older_titles, "tconst"
        )
        add_credits(
            tx,
            incoming_credits,
            tx.get("titles", catalog.titles),
            tx.get("persons", catalog.persons),
        )
    return tx.read("offered_credits").select(
        "tconst", "ordering", "nconst", "category", "outcome"
    )


def build_person_professions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the bridge table between persons and their credited professions."""
    catalog = Catalog(spark, data_dir)
    credits = normalize.with_profession_id(catalog.credits, catalog.professions)
    with Store(spark, store_dir).transaction() as tx:
        person_professions = tx.replace(
            "person_profession", normalize.get_person_professions(credits)
        )
    return person_professions.join(catalog.professions, "profession_id").select(
        "nconst", "profession", "profession_id"
    )


def build_title_genres(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the genre lookup table and the bridge table between titles and genres."""
    catalog = Catalog(spark, data_dir)
    with Store(spark, store_dir).transaction() as tx:
        tx.replace_all({"genres": catalog.genres, "title_genre": catalog.title_genre})
    return (
        tx.read("title_genre")
        .join(tx.read("genres"), "genre_id")
        .select("tconst", "genre", "genre_id")
    )


def build_title_extras(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the awards, posters and plots of titles that exist in the catalogue."""
    with Store(spark, store_dir).transaction() as tx:
        return tx.replace("title_extras", Catalog(spark, data_dir).title_extras)


def title_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export one nested document per title and return a summary of each stored document."""
    with Store(spark, store_dir).transaction() as tx:
        tx.replace("title_documents", build_title_documents(Catalog(spark, data_dir)))
    return summarize_documents(tx.read("title_documents", TITLE_DOCUMENT_SCHEMA))


def person_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote-weighted average rating of each person's credited titles."""
    catalog = Catalog(spark, data_dir)
    return compute_person_ratings(catalog.credits, catalog.ratings)


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's title count, active years, main job category and most-voted title."""
    catalog = Catalog(spark, data_dir)
    return reports.summarize_careers(
        catalog.credits, catalog.persons, catalog.titles, catalog.ratings
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize episode counts and ratings for each series."""
    catalog = Catalog(spark, data_dir)
    return reports.summarize_series(catalog.episodes, catalog.titles, catalog.ratings)


def top_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 highest-rated titles per genre among those with at least 100 votes."""
    catalog = Catalog(spark, data_dir)
    return reports.rank_titles_by_genre(catalog.titles, catalog.ratings)


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate vote count quantiles for each genre."""
    catalog = Catalog(spark, data_dir)
    return reports.estimate_vote_quantiles(catalog.titles, catalog.ratings)
