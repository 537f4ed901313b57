"""Delete and full replay jobs over a directory of source tables.

A delete uses the tables already in the store and derives the missing ones from the sources. All
modified tables are committed atomically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.activity.known import ReferenceTables
from filmlake.activity.votes import apply_votes
from filmlake.catalog.model import Catalog
from filmlake.operators.combining import flag_key_exists, anti_join, union_all
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Store
