"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A *bag* is a matrix with one row of features per instance, and labels exist only at the bag level.
Instances are encoded and pooled by an attention-weighted mean, which is then classified.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from filmlake.llm.arrays import start_offsets, sigmoid

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_STEPS = 600
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.02


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


class GatedAttention(NamedTuple):
    """Model weights. Methods take the stacked ``instances`` of all bags and the ``bag_sizes``, which must be nonzero."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> _Activations:
        """Return all layer activations, including per-instance ``attention`` and per-bag ``probabilities``."""
        offsets = start_offsets(bag_sizes)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.relevance
        attention = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        probabilities = sigmoid(pooled @ self.classifier + self.classifier_bias)
        return _Activations(encoded, content, gate, attention, pooled, probabilities)

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Return the gradient of the mean cross-entropy loss over bags with respect to each weight."""
        encoded, content, gate, attention, pooled, probabilities = self.forward(
            instances, bag_sizes
        )
        d_logit = (probabilities - labels) / len(labels)
        d_instance_logit = np.repeat(d_logit, bag_sizes) * attention
        d_scores = d_instance_logit * (
            (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ self.classifier
        )
        d_gated = np.outer(d_scores, self.relevance)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_instance_logit, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=instances.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            relevance=d_scores @ (content * gate),
            classifier=d_logit @ pooled,
            classifier_bias=d_logit.sum(keepdims=True),
        )


def fit_gated_attention(
    bags: Sequence[np.ndarray], labels: np.ndarray, n_features: int, seed: int
) -> GatedAttention:
    """Train the model with AdamW on random mini-batches of bags. If ``bags`` is empty, the model predicts 0.5.

    Batches are sampled without replacement, so a batch never exceeds the dataset size, even if one bag is very large.
    """
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    model = GatedAttention(
        encoder=init_weights(n_features, _ENCODING_SIZE),
        encoder_bias=np.zeros(_ENCODING_SIZE),
        content=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        gate=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        relevance=init_weights(_ATTENTION_SIZE),
        classifier=np.zeros(_ENCODING_SIZE),
        classifier_bias=np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if bags else 1):
        batch = rng.choice(len(bags), min(_BATCH_SIZE, len(bags)), replace=False)
        instances = np.concatenate([bags[index] for index in batch], dtype=np.float64)
        grads = model.gradient(
            instances, np.array([len(bags[index]) for index in batch]), labels[batch]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / _STEPS)
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return model
