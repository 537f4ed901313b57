"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Each source is allocated a share of the budget proportional to its weight, up to a maximum number of epochs.
The excess from capped sources is redistributed to the others by weight until no source exceeds its cap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import unique_column_name, words
from filmlake.operators.combining import broadcast_if_small
from filmlake.operators.scans import number_rows, with_running_aggregates, running_sum
from filmlake.sources.scratch import materialize, materialize_with_count

# Either a mapping from source name to weight (unlisted sources get 0), or a sequence of weights
# assigned round-robin to the sources sorted by name, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def with_repetitions(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the document's number of ``copies``.

    Targets sum to ``budget`` times the corpus size, or less if every source reaches ``max_epochs``.
    ``size`` defaults to the word count, and null counts as 0. Each document gets one copy per full
    epoch of its source. The fractional epoch samples documents in a seeded random order and stops
    within half a document of the target.

    A null ``source`` is treated as a separate source, and sources of size 0 are not sampled. Rows with
    the same source, id and size are sampled together. The result is independent of partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "Give at least one weight. Weights, budget and epochs cannot be negative."
        )
    size = F.coalesce(F.size(words()) if size is None else size, F.lit(0)).cast("long")
    sized_df = documents.withColumn("size", size)
    source_key = F.struct(F.col("source").alias("source"))
    sample_key = F.xxhash64("doc_id", "size", F.lit(seed))

    sample_groups = materialize(
        sized_df.groupBy(source_key.alias("origin"), sample_key.alias("draw")).agg(
            F.sum("size").alias("size")
        )
    )
    sources, n_sources = materialize_with_count(
        _with_weight(
            sample_groups.groupBy("origin").agg(F.sum("size").alias("source_size")),
            weights,
        )
    )
    targets = allocate_targets(sources, budget, max_epochs).withColumn(
        "whole_epochs",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
    )
    sample_cutoffs = (
        with_running_aggregates(
            sample_groups, ["origin"], ["draw"], size_so_far=running_sum("size")
        )
        .join(broadcast_if_small(targets, n_sources), "origin")
        .filter("size_so_far - size / 2 < target - whole_epochs * source_size")
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )

    plan_col = unique_column_name(sized_df, "plan")
    plans_df = materialize(
        targets.join(sample_cutoffs, "origin", "left").select(
            F.struct("*").alias(plan_col)
        )
    )
    plan = F.col(plan_col)
    copies = plan["whole_epochs"] + F.when(
        sample_key <= plan["last_draw"], 1
    ).otherwise(0)
    return (
        sized_df.join(
            broadcast_if_small(plans_df, n_sources), source_key == plan["origin"]
        )
        .withColumns(
            {
                "source_size": plan["source_size"],
                "target": plan["target"],
                "copies": copies,
            }
        )
        .drop(plan_col)
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document by its ``copies`` count from ``with_repetitions``, preserving the input columns."""
    wrapped_df = documents.select(
        "doc_id", "source", "text", F.struct("*").alias("document")
    )
    repetitions_df = with_repetitions(
        wrapped_df, weights, budget, max_epochs, seed=seed
    )
    return repetitions_df.select(
        "document", F.expr("explode(array_repeat(0, int(copies)))")
    ).select("document.*")


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to ``sources``, which has columns ``(source_size, weight)``.

    ``level`` is the target per unit of weight. Each iteration clamps the sources that reach their cap and
    raises the level to redistribute the excess. The level never decreases, and the loop ends once it is feasible.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return (
        number_rows(sources, [source.asc_nulls_last()], "place")
        .withColumn("weight", round_robin_weight)
        .drop("place")
    )
