"""Graph analytics jobs on the co-player network, built from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.catalog.model import Catalog
from filmlake.network import paths
from filmlake.network.communities import communities
from filmlake.network.core import core
from filmlake.network.graph import get_appearances
from filmlake.network.influence import influence


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's shortest-path distance from the most credited performer."""
    appearances = _load_appearances(spark, data_dir)
    return paths.distances(appearances, paths.find_most_credited_performer(appearances))


def co_player_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of performers linked by shared titles."""
    return paths.components(_load_appearances(spark, data_dir))


def co_player_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performer's centrality using weighted PageRank."""
    return influence(_load_appearances(spark, data_dir))


def co_player_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core in which every performer has acted with at least eight other members."""
    return core(_load_appearances(spark, data_dir))


def co_player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of performers who mostly work with each other."""
    return communities(_load_appearances(spark, data_dir))


def approx_co_player_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each performer's one-hop and two-hop neighborhoods."""
    return paths.estimate_neighborhood_sizes(_load_appearances(spark, data_dir))


def _load_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_appearances(Catalog(spark, data_dir).credits)
