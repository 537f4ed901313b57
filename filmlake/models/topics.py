"""Topic modelling of plots by non-negative matrix factorisation with alternating least squares (Berry et al., 2007).

A topic is a vector of word weights, and a plot is approximated by a non-negative mixture of topics. Each
iteration fits all plot mixtures on the executors, which accumulate the sufficient statistics to refit the topics.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.combining import join_skewed
from filmlake.operators.parallel import repartition_by_keys
from filmlake.sources.schemas import empty_table
from filmlake.sources.scratch import materialize, materialize_with_count

TOPIC_SHARES_SCHEMA = "tconst string, topic int, share double, topic_words string"

_WORDS_PER_LABEL = 6
# Words that occur in fewer plots than this carry little signal and are down-weighted.
_FEW_PLOTS = 4
_SLOTS_PER_WORD = 8
_MAX_SLOTS = 1 << 18
_RIDGE_PENALTY = 1e-3


def compute_topic_shares(
    plot_words: DataFrame, topics: int = 16, n_iterations: int = 15, seed: int = 7
) -> DataFrame:
    """Return each title's ``share`` of every topic, summing to 1. Topics are labelled by their top words.

    ``plot_words`` is ``(tconst, word)``, distinct and materialized. Every iteration trains on all plots.
    Feature hashing maps words to a bounded number of slots, which caps the model size for any vocabulary.
    A plot that matches no topic gets a uniform distribution.
    """
    words, vocabulary_size = materialize_with_count(plot_words.groupBy("word").count())
    if not vocabulary_size:
        return empty_table(plot_words.sparkSession, TOPIC_SHARES_SCHEMA)
    n_slots = min(_SLOTS_PER_WORD * vocabulary_size, _MAX_SLOTS)
    words = words.withColumn("slot", F.pmod(F.xxhash64("word"), F.lit(n_slots)))
    plots = materialize(_vectorize_plots(plot_words, words))

    topic_matrix = np.random.default_rng(seed).random((n_slots, topics))
    for _ in range(n_iterations):
        topic_matrix = _refit_topics(plots, topic_matrix)
    share = F.coalesce(F.try_divide("weight", "total"), F.lit(1 / topics))
    return (
        _project_plots(plots, _broadcast_projection(plots, topic_matrix), sums=False)
        .selectExpr(
            "tconst",
            "aggregate(mix, 0D, (a, b) -> a + b) AS total",
            "posexplode(mix) AS (topic, weight)",
        )
        .select("tconst", "topic", share.alias("share"))
        .withColumn(
            "topic_words",
            F.get(F.lit(_label_topics(topic_matrix, words)), F.col("topic")),
        )
    )


def _vectorize_plots(plot_words: DataFrame, words: DataFrame) -> DataFrame:
    """Return sparse IDF-weighted vectors as ``(tconst, entries)``, with at most one ``(slot, weight)`` per slot."""
    plot_count = plot_words.select("tconst").distinct().count()
    weight = F.expr(f"ln({plot_count + 1} / count) * least(count / {_FEW_PLOTS}, 1)")
    return (
        repartition_by_keys(join_skewed(plot_words, words, "word"), "tconst")
        .groupBy("tconst", "slot")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("tconst")
        .agg(F.collect_list(F.struct("slot", "weight")).alias("entries"))
    )


def _broadcast_projection(plots: DataFrame, topic_matrix: np.ndarray) -> Broadcast:
    """Broadcast the matrix that projects a plot vector onto its least-squares topic mixture."""
    topic_matrix = topic_matrix / np.maximum(
        np.linalg.norm(topic_matrix, axis=0), 1e-12
    )
    projection = topic_matrix @ np.linalg.inv(
        topic_matrix.T @ topic_matrix + _RIDGE_PENALTY * np.eye(topic_matrix.shape[1])
    )
    return plots.sparkSession.sparkContext.broadcast(projection.astype(np.float32))


def _refit_topics(plots: DataFrame, topic_matrix: np.ndarray) -> np.ndarray:
    n_slots, topics = topic_matrix.shape
    projection = _broadcast_projection(plots, topic_matrix)
    aggregations = [
        F.sum(F.col("mix")[topic]).alias(str(topic)) for topic in range(topics)
    ]
    slot_sums = (
        _project_plots(plots, projection, sums=True)
        .groupBy("slot")
        .agg(*aggregations)
        .toArrow()
    )
    projection.destroy()
    sums = np.zeros((n_slots + topics, topics))
    sums[slot_sums["slot"].to_numpy()] = np.column_stack(slot_sums.columns[1:])
    return np.maximum(
        sums[:n_slots]
        @ np.linalg.inv(sums[n_slots:] + _RIDGE_PENALTY * np.eye(topics)),
        0,
    )


def _project_plots(plots: DataFrame, projection: Broadcast, sums: bool) -> DataFrame:
    """Return each plot's topic mixture as ``(tconst, mix)``, or with ``sums``, per-partition ``(slot, mix)`` totals.

    Totals are weighted by the slot's word weights. One extra slot per topic holds a row of the mixtures' Gram matrix.
    """

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_slots, topics = projection.value.shape
        totals = np.zeros((n_slots + topics, topics))
        for batch in batches:
            entries, plot_indices = (
                batch["entries"].flatten(),
                batch["entries"].value_parent_indices().to_numpy(),
            )
            slots, weights = (
                entries.field("slot").to_numpy(),
                entries.field("weight").to_numpy(),
            )
            weights = (
                weights / np.sqrt(np.bincount(plot_indices, weights**2))[plot_indices]
            )
            topic_scores = (
                np.bincount(plot_indices, weights * column[slots])
                for column in projection.value.T
            )
            mixtures = np.maximum(np.column_stack(list(topic_scores)), 0)
            if sums:
                for topic, topic_weights in enumerate(mixtures.T):
                    totals[:n_slots, topic] += np.bincount(
                        slots, weights * topic_weights[plot_indices], n_slots
                    )
                totals[n_slots:] += mixtures.T @ mixtures
            else:
                yield pa.record_batch(
                    {"tconst": batch["tconst"], "mix": list(mixtures)}
                )
        if len(nonzero_slots := np.flatnonzero(totals.any(axis=1))):
            yield pa.record_batch(
                {"slot": nonzero_slots, "mix": list(totals[nonzero_slots])}
            )

    return plots.mapInArrow(
        project_partition,
        f"{'slot bigint' if sums else 'tconst string'}, mix array<double>",
    )


def _label_topics(topic_matrix: np.ndarray, words: DataFrame) -> list[str]:
    """Label each topic with the most frequent word in each of its top slots."""
    top_slots = np.argsort(-topic_matrix, axis=0)[:_WORDS_PER_LABEL].T
    candidate_words = words.filter(F.col("slot").isin(top_slots.ravel().tolist()))
    word_by_slot = dict(
        candidate_words.groupBy("slot")
        .agg(F.max(F.struct("count", "word"))["word"])
        .collect()
    )
    return [
        " ".join(word_by_slot[slot] for slot in slots if slot in word_by_slot)
        for slots in top_slots
    ]
