"""Catalog tables defined as lazy DataFrames over the raw tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmlake.catalog import normalize
from filmlake.catalog.ratings import build_person_ratings_table
from filmlake.sources.tables import SourceTables

CATALOG_TABLES = (
    "titles",
    "versions",
    "ratings",
    "crew",
    "persons",
    "episodes",
    "word_index",
    "known_for_title",
    "professions",
    "participates_in_title",
    "person_profession",
    "genres",
    "title_genre",
    "title_extras",
    "person_ratings",
)


class Catalog:
    """Lazily derived catalog tables, so a job computes only the tables it needs.

    Each name in ``CATALOG_TABLES`` is exposed as a property. Operators take plain DataFrames, so they
    work on both these tables and the published tables in a store.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = SourceTables(spark, data_dir)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: getattr(self, name) for name in names}

    @property
    def titles(self) -> DataFrame:
        """One row per title, with its raw comma-separated genre list."""
        return self.raw["title_basics"]

    @property
    def versions(self) -> DataFrame:
        """Regional versions of each title."""
        return self.raw["title_akas"].withColumnRenamed("titleid", "tconst")

    @property
    def ratings(self) -> DataFrame:
        """Baseline title ratings, before user votes are applied."""
        return self.raw["title_ratings"]

    @property
    def crew(self) -> DataFrame:
        """Raw comma-separated director and writer lists for each title."""
        return self.raw["title_crew"]

    @property
    def persons(self) -> DataFrame:
        """One row per person, excluding the list columns that are normalized into separate tables."""
        return self.raw["name_basics"].drop("primaryprofession", "knownfortitles")

    @property
    def episodes(self) -> DataFrame:
        """Mapping from each episode to its parent series."""
        return self.raw["title_episode"]

    @property
    def word_index(self) -> DataFrame:
        """Inverted index of the words in titles, plots and character names."""
        return self.raw["wi"]

    @property
    def known_for_title(self) -> DataFrame:
        """Bridge table between persons and their known-for titles, excluding unknown titles."""
        return normalize.build_known_for_links(self.raw["name_basics"], self.titles)

    @cached_property
    def professions(self) -> DataFrame:
        """Profession lookup table with surrogate keys."""
        return normalize.build_profession_lookup(
            self.raw["name_basics"], self.raw["title_principals"]
        )

    @property
    def credits(self) -> DataFrame:
        """The rows of ``participates_in_title`` without surrogate keys, which most jobs do not need."""
        return normalize.merge_credits(
            self.raw["title_principals"], self.crew, self.persons
        )

    @property
    def participates_in_title(self) -> DataFrame:
        """All credits, with ``participation_id`` and ``profession_id`` added."""
        return normalize.with_participation_id(
            normalize.with_profession_id(self.credits, self.professions)
        )

    @property
    def person_profession(self) -> DataFrame:
        """Bridge table between persons and their credited professions."""
        return normalize.get_person_professions(self.participates_in_title)

    @cached_property
    def genres(self) -> DataFrame:
        """Genre lookup table with surrogate keys."""
        return normalize.build_genre_lookup(self.titles)

    @property
    def title_genre(self) -> DataFrame:
        """Bridge table between titles and genres."""
        return normalize.build_genre_links(self.titles, self.genres)

    @property
    def title_extras(self) -> DataFrame:
        """Awards, posters and plots for titles in the catalog."""
        return normalize.title_extras(self.raw["omdb_data"], self.titles)

    @property
    def person_ratings(self) -> DataFrame:
        """Vote-weighted rating per person, excluding unrated persons."""
        return build_person_ratings_table(self.credits, self.ratings)
