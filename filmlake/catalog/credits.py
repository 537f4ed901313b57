"""Insert credits into a stored catalog while enforcing its constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.catalog.normalize import CREDIT_COLUMNS, with_profession_id
from filmlake.functions.keys import fingerprint
from filmlake.operators.combining import flag_key_exists, join_skewed, anti_join
from filmlake.operators.parallel import run_concurrently
from filmlake.operators.ranking import rank_within_groups
from filmlake.sources.ledger import allocate_ids
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Transaction

ADDED = "added"

_UNIQUE_KEY = ["tconst", "nconst", "profession_id", "ordering"]


def add_credits(
    tx: Transaction, incoming: DataFrame, titles: DataFrame, persons: DataFrame
) -> None:
    """Validate ``incoming`` credits and append the valid ones to ``participates_in_title`` with new IDs.

    ``offered_credits`` records each row's first matching outcome: ``unknown_title``, ``unknown_person``,
    ``wrong_profession`` (no matching row in ``person_profession``), ``duplicate`` or ``added``. Rejected
    rows are also written to ``refused_credits``. Incoming credits have no ID, so the idempotency key is
    a fingerprint of the row's values and its occurrence number among identical rows in the batch.
    """
    ranked = rank_within_groups(
        incoming.select(CREDIT_COLUMNS), CREDIT_COLUMNS, ["tconst"]
    )
    unprocessed = ranked.select(
        *CREDIT_COLUMNS, fingerprint(*ranked.columns).alias("offer")
    )
    if "offered_credits" in tx:
        unprocessed = anti_join(unprocessed, tx.read("offered_credits"), "offer")
    validated = materialize(
        _validate_credits(
            tx, with_profession_id(unprocessed, tx.read("professions")), titles, persons
        )
    )
    accepted = validated.filter(F.col("outcome") == ADDED).select(
        *CREDIT_COLUMNS, "profession_id"
    )
    rejected = validated.filter(F.col("outcome") != ADDED).select(
        *CREDIT_COLUMNS, "outcome"
    )
    accepted_with_ids = allocate_ids(
        tx, "participates_in_title", "participation_id", accepted
    )
    run_concurrently(
        tx.spark,
        lambda: tx.append("participates_in_title", accepted_with_ids),
        lambda: tx.append("refused_credits", rejected),
        lambda: tx.append("offered_credits", validated.drop("profession_id")),
    )


def _validate_credits(
    tx: Transaction, incoming: DataFrame, titles: DataFrame, persons: DataFrame
) -> DataFrame:
    person_professions = tx.read("person_profession").withColumn("held", F.lit(True))
    first_per_key = incoming.groupBy(_UNIQUE_KEY).agg(
        F.min("offer").alias("first_offer")
    )
    new_keys = anti_join(first_per_key, tx.read("participates_in_title"), _UNIQUE_KEY)
    flagged = flag_key_exists(
        flag_key_exists(incoming, titles, "tconst", "known_title"),
        persons,
        "nconst",
        "known_person",
    )
    flagged = join_skewed(
        join_skewed(flagged, person_professions, ["nconst", "profession_id"], "left"),
        new_keys,
        _UNIQUE_KEY,
        "left",
    )
    outcome = (
        F.when(~F.col("known_title"), "unknown_title")
        .when(~F.col("known_person"), "unknown_person")
        .when(F.expr("category IS NOT NULL AND held IS NULL"), "wrong_profession")
        .when(
            F.expr(
                "category IS NOT NULL AND ordering IS NOT NULL AND NOT offer <=> first_offer"
            ),
            "duplicate",
        )
        .otherwise(ADDED)
    )
    return flagged.select(*incoming.columns, outcome.alias("outcome"))
