"""Baseline rating prediction: the global mean plus learned effects (bias terms).

An effect is the mean residual left by the earlier effects, shrunk towards zero where there are
few examples. Effects are tables keyed by user, title or person and are applied by joins,
so the model size scales with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.catalog.constraints import MAX_RATING, MIN_RATING
from filmlake.catalog.normalize import explode_distinct_genres
from filmlake.operators.combining import join_skewed
from filmlake.sources.scratch import materialize, materialize_with_metrics

# Regularization: each effect is fitted as if it had this many extra examples with zero residual.
_VOTE_SHRINKAGE = 1.5
_TITLE_SHRINKAGE = 10
_N_ITERATIONS = 2


def predict_votes(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a ``predicted`` rating to the ``(user_id, tconst)`` rows of ``pairs``, fitted on ``training`` votes.

    Title and user effects are fitted alternately. The effect of an unseen user or title
    is zero.
    """
    training, metrics = materialize_with_metrics(
        training.select("user_id", "tconst", "rating"), mean=F.avg("rating")
    )
    mean = _mean_or_midpoint(metrics["mean"])
    effects: dict[str, DataFrame] = {}

    def predict(df: DataFrame, keys: list[str]) -> DataFrame:
        df = df.withColumn("predicted", F.lit(mean))
        for key in keys:
            df = _apply_effect(join_skewed(df, effects[key], key, "left"))
        return df

    for key in ["tconst", "user_id"] * _N_ITERATIONS:
        partial_predictions = predict(
            training, [other for other in effects if other != key]
        )
        effects[key] = _fit_effects(
            partial_predictions, key, F.col("rating"), _VOTE_SHRINKAGE
        )
    return _clip_predictions(predict(pairs, list(effects)))


def predict_average_ratings(
    titles: DataFrame, credits: DataFrame, training: DataFrame
) -> DataFrame:
    """Return ``(tconst, predicted)`` for all titles, fitted on the ``averagerating`` of ``training`` titles.

    Effects are fitted for title type, genres, runtime and credited persons, in that order.
    A title with several genres or persons gets the mean of their effects.
    """
    title_ratings = titles.select("tconst").join(
        training.select("tconst", "averagerating"), "tconst", "left"
    )
    actual = F.col("averagerating").cast("double")
    examples, metrics = materialize_with_metrics(title_ratings, mean=F.avg(actual))
    examples = examples.withColumn(
        "predicted", F.lit(_mean_or_midpoint(metrics["mean"]))
    )
    features = [
        titles.selectExpr("tconst", "titletype AS feature"),
        explode_distinct_genres(titles).selectExpr("tconst", "genre AS feature"),
        titles.selectExpr("tconst", "floor(2 * log2(runtimeminutes)) AS feature"),
        materialize(credits.selectExpr("tconst", "nconst AS feature").distinct()),
    ]
    for feature in features:
        labeled = feature.join(examples.filter(actual.isNotNull()), "tconst")
        title_effects = (
            join_skewed(
                feature,
                _fit_effects(labeled, "feature", actual, _TITLE_SHRINKAGE),
                "feature",
                "left",
            )
            .groupBy("tconst")
            .agg(F.avg(F.coalesce("effect", F.lit(0.0))).alias("effect"))
        )
        examples = materialize(
            _apply_effect(examples.join(title_effects, "tconst", "left"))
        )
    return _clip_predictions(examples.select("tconst", "predicted"))


def _fit_effects(
    examples: DataFrame, key: str, actual: Column, shrinkage: float
) -> DataFrame:
    effect = F.sum(actual - F.col("predicted")) / (F.count("*") + shrinkage)
    return examples.groupBy(key).agg(effect.alias("effect"))


def _apply_effect(df: DataFrame) -> DataFrame:
    return df.withColumn("predicted", F.expr("predicted + coalesce(effect, 0)")).drop(
        "effect"
    )


def _clip_predictions(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "predicted", F.expr(f"least(greatest(predicted, {MIN_RATING}), {MAX_RATING})")
    )


def _mean_or_midpoint(mean: float | None) -> float:
    return (MIN_RATING + MAX_RATING) / 2 if mean is None else mean
