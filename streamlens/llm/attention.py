"""Gated attention for multiple instance learning, following Ilse, Tomczak and Welling (ICML 2018).

Bags are passed as one matrix with a row per instance, plus the number of rows in each bag. Bags must be non-empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from streamlens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from streamlens.llm.training import Weights, minimise

_ENCODING_SIZE, _ATTENTION_SIZE = 16, 8
_LEAST_SPREAD, _MOST_DEVIATIONS = 0.02, 8.0


class Activations(NamedTuple):
    """Outputs of the forward pass. ``pooled`` and ``score`` are per bag; the other fields are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A small network of a few hundred weights, with the statistics used to standardise its inputs."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int
    ) -> "AttentionModel":
        """Train on one binary label per bag. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = instances.shape[1]
        weights = init_weights(n_features, rng)
        if not len(bag_sizes):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        mean = instances.mean(axis=0)
        std = np.maximum(instances.std(axis=0), _LEAST_SPREAD)
        scaled = _standardise(instances, mean, std)
        offsets = lengths_to_offsets(bag_sizes)

        def compute_batch_gradient(params: Weights, bag_ids: np.ndarray) -> Weights:
            return compute_gradient(
                params,
                scaled[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])],
                bag_sizes[bag_ids],
                labels[bag_ids],
            )

        fitted_weights = minimise(
            weights,
            compute_batch_gradient,
            len(bag_sizes),
            steps=600,
            rate=0.02,
            decay=1e-3,
            random=rng,
        )
        return cls(mean, std, fitted_weights)

    def apply(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Compute the attention weight of each instance and the score of each bag."""
        return forward(
            self.weights, _standardise(instances, self.centre, self.spread), bag_sizes
        )


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialise the hidden layers randomly, and the biases and output layer to zero."""
    shapes = {
        "encoder": (n_features, _ENCODING_SIZE),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
    }
    zeros = {
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    return {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    } | zeros


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Encode each instance, pool each bag by a softmax over gated scores, and classify the pooled encoding."""
    starts = lengths_to_offsets(bag_sizes)[:-1]
    bag_ids = lengths_to_segment_ids(bag_sizes)
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    energy = (content * gate) @ weights["attention"]
    attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(encoded * attention[:, None], starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, score)


def compute_gradient(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, instances, bag_sizes
    )
    bag_ids = lengths_to_segment_ids(bag_sizes)
    d_logit = (score - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["output"])[bag_ids]
    d_energy = attention * ((encoded - pooled[bag_ids]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_energy, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_input = d_encoded * (1 - encoded**2)
    return {
        "encoder": instances.T @ d_input,
        "encoder_bias": d_input.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_energy,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _standardise(
    instances: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    return np.clip((instances - mean) / std, -_MOST_DEVIATIONS, _MOST_DEVIATIONS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
