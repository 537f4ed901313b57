"""Train the classifier that separates PII from false positive pattern matches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from filmlake.llm.arrays import sigmoid
from filmlake.llm.pii import boosting, patterns

_MIN_CANDIDATES = 30


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees with their calibration parameters and a probability threshold for each candidate kind."""

    trees: list[boosting.Tree]
    slope: float
    shift: float
    thresholds: dict[str, float]

    def probability(self, candidate: str) -> str:
        """Return SQL for the calibrated probability that the named candidate is PII."""
        margin = patterns.sql_let(
            "features",
            patterns.features(candidate),
            boosting.trees_to_sql(self.trees, "features"),
        )
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.shift!r}D)))"

    def threshold(self, kind: str) -> str:
        """Return SQL that looks up the probability threshold for ``kind``."""
        cases = " ".join(
            f"WHEN '{name}' THEN {value!r}D" for name, value in self.thresholds.items()
        )
        return f"CASE {kind} {cases} END"


def train_candidate_model(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 20_000
) -> CandidateModel:
    """Train on ``examples`` ``(text, spans)``, where ``spans`` lists the ``(start, end)`` of every PII value.

    A candidate is positive if it matches a span exactly and negative if it overlaps none; partial overlaps
    are excluded. Training uses a sample of at most ``max_candidates``. Two thirds are used to fit the trees.
    The rest are held out for calibration and to select, for each kind, the lowest threshold of at least 0.5
    that achieves ``precision``.
    """
    sample = (
        examples.selectExpr(
            "text", "spans", f"explode({patterns.candidate_spans_sql('text')}) AS found"
        )
        .selectExpr(
            "xxhash64(text, found.kind, found.start) AS draw",
            "pmod(xxhash64(text), 3) = 0 AS held_out",
            "found.kind",
            f"{patterns.features('found')} AS features",
            "exists(spans, span -> span.start = found.start AND span.end = found.end) <=> true AS label",
            "exists(spans, span -> span.start < found.end AND found.start < span.end) <=> true AS touches",
        )
        .filter("label OR NOT touches")
        .orderBy("draw", "label")
        .limit(max_candidates)
        .select("held_out", "kind", "features", "label")
        .collect()
    )
    if len(sample) < _MIN_CANDIDATES or len({row.held_out for row in sample}) < 2:
        raise ValueError(
            f"The examples need at least {_MIN_CANDIDATES} candidates, spread over many texts."
        )
    held_out, kinds, features, labels = map(np.array, zip(*sample))

    trees = boosting.fit_trees(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        boosting.predict(trees, features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = boosting.fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: find_precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in patterns.CANDIDATE_PATTERNS
    }
    return CandidateModel(trees, slope, intercept, thresholds)


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold in 0.50, 0.51, ..., 0.99 that achieves ``precision``, or 1.0 if none does."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0
