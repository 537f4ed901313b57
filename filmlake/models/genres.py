"""Genre prediction from plot words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.ranking import top_k
from filmlake.sources.scratch import materialize, materialize_with_metrics

# A word predicts a genre if their co-occurrence count is more than this many standard deviations above chance.
_SIGNIFICANCE_THRESHOLD = 2
# Pseudo-count that shrinks a word's weight toward zero, as if it appeared in this many extra uninformative titles.
_SHRINKAGE = 3


def propose_genres(plot_words: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(tconst, predicted_genre)`` for the titles in ``plot_words`` that have no row in ``labels``.

    ``plot_words`` is ``(tconst, word)`` and must be distinct and materialized; ``labels`` holds the
    distinct ``(tconst, genre)`` training pairs. A genre's score is its prior (its share of the training
    titles) plus, for each predictive word in the plot, how much that word raises the share. Common words
    are not predictive, so they are filtered out before the scoring join. A plot with no predictive words
    falls back to the most common genre. If there are no training titles, the result is empty.
    """
    titles_with_plot = materialize(plot_words.select("tconst").distinct())
    labels = labels.join(titles_with_plot, "tconst", "left_semi")
    n_training_titles = titles_with_plot.join(labels, "tconst", "left_semi").count()
    priors, metrics = materialize_with_metrics(
        labels.groupBy("genre").agg(
            (F.count("*") / max(n_training_titles, 1)).alias("share")
        ),
        commonest=F.expr("min(struct(-share, genre)).genre"),
    )
    word_counts = (
        plot_words.join(labels, "tconst", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("uses"))
    )
    word_weights = (
        plot_words.join(labels, "tconst")
        .groupBy("word", "genre")
        .count()
        .join(word_counts, "word")
        .join(priors, "genre")
        .withColumn("excess", F.expr("count - uses * share"))
        .filter(
            f"count > 1 AND excess > {_SIGNIFICANCE_THRESHOLD} * sqrt(uses * share * (1 - share))"
        )
        .selectExpr(
            "word", "genre", "share", f"excess / (uses + {_SHRINKAGE}) AS weight"
        )
    )
    scores = (
        plot_words.join(labels, "tconst", "left_anti")
        .join(materialize(word_weights), "word")
        .groupBy("tconst", "genre")
        .agg(F.round(F.max("share") + F.sum("weight"), 9).alias("score"))
    )
    return (
        titles_with_plot.join(labels, "tconst", "left_anti")
        .join(
            top_k(scores, ["tconst"], [F.desc("score"), "genre"], 1), "tconst", "left"
        )
        .select(
            "tconst",
            F.coalesce("genre", F.lit(metrics["commonest"])).alias("predicted_genre"),
        )
        .filter("predicted_genre IS NOT NULL")
    )
