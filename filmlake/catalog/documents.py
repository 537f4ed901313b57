"""Denormalize the catalog into nested title documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.catalog.model import Catalog
from filmlake.functions.text import distinct_items
from filmlake.operators.nesting import PAGE_SIZE, nest_children
from filmlake.sources.scratch import materialize

TITLE_DOCUMENT_SCHEMA = """
    tconst string, title string, titletype string, startyear int, runtimeminutes int,
    genres array<string>, averagerating decimal(5,1), numvotes int, page int, page_count int,
    versions_total bigint, credits_total bigint, extras_total bigint, episodes_total bigint,
    versions array<struct<ordering: int, title: string, region: string>>,
    credits array<struct<
        unbilled: boolean, ordering: int, nconst: string, primaryname: string, category: string,
        characters: string>>,
    extras array<struct<awards: string, poster: string, plot: string>>,
    episodes array<struct<seasonnumber: int, episodenumber: int, episode_tconst: string>>
"""


def build_title_documents(catalog: Catalog, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build paginated title documents with genres, rating, versions, extras, episodes and credits in billing order."""
    titles = catalog.titles.select(
        "tconst",
        F.col("primarytitle").alias("title"),
        "titletype",
        "startyear",
        "runtimeminutes",
        distinct_items("genres").alias("genres"),
    ).join(catalog.ratings, "tconst", "left")
    credits = catalog.credits.join(catalog.persons, "nconst").selectExpr(
        "tconst",
        "ordering IS NULL AS unbilled",
        "ordering",
        "nconst",
        "primaryname",
        "category",
        "characters",
    )
    episodes = (
        catalog.episodes.groupBy("parenttconst", "tconst")
        .agg(F.max(F.struct("seasonnumber", "episodenumber")).alias("numbers"))
        .selectExpr("parenttconst AS tconst", "numbers.*", "tconst AS episode_tconst")
    )
    children = {
        "versions": catalog.versions,
        "credits": materialize(credits),
        "extras": catalog.title_extras,
        "episodes": episodes,
    }
    return nest_children(titles, "tconst", children, page_size)


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one row per title with its array sizes across all pages and its first-billed name."""
    first_credit = F.get("credits", 0)
    return (
        documents.withColumn("genre_count", F.size("genres").cast("bigint"))
        .groupBy("tconst", "title", "genre_count", "averagerating", "numvotes")
        .agg(
            F.max("versions_total").alias("version_count"),
            F.max("credits_total").alias("credit_count"),
            F.max("extras_total").alias("extra_count"),
            F.max("episodes_total").alias("episode_count"),
            F.min(first_credit)["primaryname"].alias("first_billed"),
        )
    )
