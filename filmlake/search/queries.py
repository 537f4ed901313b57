"""Search jobs over a directory of source tables. Each runs all logged queries of one type as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.activity.calls import get_distinct_calls
from filmlake.catalog.model import Catalog
from filmlake.catalog.ratings import compute_person_ratings
from filmlake.sources.scratch import materialize


def _get_logged_calls(catalog: Catalog, func_name: str) -> DataFrame:
    return catalog.raw["user_calls"].filter(F.col("func") == func_name)


def _get_keyword_calls(catalog: Catalog, func_name: str) -> DataFrame:
    return get_distinct_calls(catalog.raw["user_calls"], [func_name], "keywords")
