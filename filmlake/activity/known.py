"""Reference tables for validating the user, title and person IDs in calls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import flag_key_exists, join_skewed
from filmlake.sources.store import Snapshot
from filmlake.sources.tables import SourceTables


@dataclass(frozen=True)
class ReferenceTables:
    """Account, title and person lookup tables, each with a unique key.

    If ``accounts`` has ``created_by`` and ``deleted_by`` columns, an account is valid only between those call IDs.
    """

    accounts: DataFrame
    titles: DataFrame
    persons: DataFrame

    @classmethod
    def of(cls, raw: SourceTables, snapshot: Snapshot | None = None) -> ReferenceTables:
        """Load the reference tables from the snapshot where available, falling back to the source tables."""
        accounts = raw["user_accounts"]
        titles = raw["title_basics"]
        persons = raw["name_basics"]
        if snapshot is None:
            return cls(accounts, titles, persons)
        accounts = snapshot.read("users") if has_stored_accounts(snapshot) else accounts
        return cls(
            accounts, snapshot.get("titles", titles), snapshot.get("persons", persons)
        )

    def flag_users(self, calls: DataFrame) -> DataFrame:
        """Add a ``known_user`` flag indicating whether the account existed at the time of the call."""
        if "deleted_by" not in self.accounts.columns:
            return flag_key_exists(calls, self.accounts, "user_id", "known_user")
        validity_ranges = self.accounts.selectExpr(
            "user_id", "true AS known_user", "created_by", "deleted_by"
        )
        is_active = F.expr(
            "known_user IS TRUE AND (call_id < created_by OR call_id > deleted_by) IS NOT TRUE"
        )
        flagged = join_skewed(calls, validity_ranges, "user_id", "left").withColumn(
            "known_user", is_active
        )
        return flagged.drop("created_by", "deleted_by")

    def flag_titles(self, calls: DataFrame) -> DataFrame:
        """Add a ``known_title`` flag indicating whether ``tconst`` exists in ``titles``."""
        return flag_key_exists(calls, self.titles, "tconst", "known_title")

    def flag_persons(self, calls: DataFrame) -> DataFrame:
        """Add a ``known_person`` flag indicating whether ``nconst`` exists in ``persons``."""
        return flag_key_exists(calls, self.persons, "nconst", "known_person")


def has_stored_accounts(snapshot: Snapshot) -> bool:
    """Return whether the stored ``users`` table is authoritative, not an empty placeholder from a fresh build."""
    return "account_outcomes" in snapshot or (
        "users" in snapshot and not snapshot.read("users").isEmpty()
    )
