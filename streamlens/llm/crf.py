"""A linear-chain conditional random field (CRF) for BIO tagging.

Each token has one feature index per feature template, and each index selects a row of emission weights.
"""

import math
from dataclasses import dataclass

import numpy as np

from streamlens.llm.training import Weights, minimise

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_LOG_ZERO = -1e9
_FORCED_OUTSIDE_SCORES = np.array([0.0, _LOG_ZERO, _LOG_ZERO])


@dataclass(frozen=True)
class Crf:
    """A CRF model with weights ``emissions[feature, tag]`` and ``transitions[previous tag, tag]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, tags: np.ndarray, n_features: int, seed: int
    ) -> "Crf":
        """Maximise the likelihood of ``tags[sequence, token]`` given ``features[sequence, token, template]``."""
        fitted_weights = minimise(
            {
                "emissions": np.zeros((n_features, len(TAGS))),
                "transitions": np.zeros((len(TAGS), len(TAGS))),
            },
            lambda weights, indices: compute_gradient(
                weights, features[indices], tags[indices]
            ),
            len(tags),
            steps=400,
            rate=0.1,
            decay=2e-4,
            random=np.random.default_rng(seed),
        )
        return cls(**fitted_weights)

    def tag(
        self, template_features: list[np.ndarray], lengths: np.ndarray
    ) -> np.ndarray:
        """Predict the most likely tags for concatenated sequences of the given ``lengths``.

        ``template_features`` holds one feature array per template. The sequences are decoded as a single chain,
        with separator tokens between them that are forced to ``OUTSIDE``.
        """
        scores = np.zeros((int(lengths.sum()), len(TAGS)))
        for features in template_features:
            scores += self.emissions.take(features, axis=0)
        ends = np.cumsum(lengths)
        tags = viterbi(
            np.insert(scores, ends, _FORCED_OUTSIDE_SCORES, axis=0), self.transitions
        )
        return np.delete(tags, ends + np.arange(len(ends)))


def compute_gradient(
    weights: Weights, features: np.ndarray, tags: np.ndarray
) -> Weights:
    """Compute the gradient (expected minus observed counts, averaged over sequences) using forward-backward."""
    scores = weights["emissions"].take(features, axis=0).sum(axis=2)
    exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(weights["transitions"])
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for step in range(1, tags.shape[1]):
        forward[:, step] = _normalise(
            forward[:, step - 1] @ exp_transitions * exp_scores[:, step]
        )
        backward[:, -step - 1] = _normalise(
            (backward[:, -step] * exp_scores[:, -step]) @ exp_transitions.T
        )
    observed = np.eye(len(TAGS))[tags]
    errors = _normalise(forward * backward) - observed
    pair_errors = _normalise(
        forward[:, :-1, :, None]
        * exp_transitions
        * (exp_scores * backward)[:, 1:, None, :],
        axis=(2, 3),
    )
    pair_errors -= observed[:, :-1, :, None] * observed[:, 1:, None, :]

    n_features = len(weights["emissions"])
    feature_errors = np.repeat(errors.reshape(-1, len(TAGS)), features.shape[2], 0)
    emission_grad = np.column_stack(
        [
            np.bincount(features.ravel(), column, n_features)
            for column in feature_errors.T
        ]
    )
    return {
        "emissions": emission_grad / len(tags),
        "transitions": pair_errors.sum(axis=(0, 1)) / len(tags),
    }


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tags for ``scores[token, tag]``, assuming ``OUTSIDE`` before the first and after the last token.

    A Python loop over tokens would be slow, so the chain is split into about sqrt(n) blocks and vectorised across
    them. First, each block computes its best score for every pair of preceding tag and last tag. The best path over
    these scores fixes the tags at the block boundaries, and then each block decodes its own path. The result is the
    same as that of the standard Viterbi recursion.
    """
    block_size = math.isqrt(len(scores)) + 1
    padded = np.concatenate(
        [
            scores,
            np.tile(_FORCED_OUTSIDE_SCORES, (block_size * block_size - len(scores), 1)),
        ]
    )
    step_scores = np.ascontiguousarray(
        padded.reshape(block_size, block_size, len(TAGS)).transpose(1, 2, 0)
    )
    transition_scores = transitions[:, :, None]

    block_scores = transition_scores + step_scores[0]
    for emission_scores in step_scores[1:]:
        block_scores = (block_scores[:, :, None] + transition_scores).max(
            axis=1
        ) + emission_scores
    outside = np.array([OUTSIDE])
    last_tags = _decode_best_paths(
        block_scores.transpose(2, 0, 1)[..., None], outside, outside
    )[:, 0]
    paths = _decode_best_paths(
        transition_scores + step_scores[:, None],
        np.append(OUTSIDE, last_tags[:-1]),
        last_tags,
    )
    return paths.T.ravel()[: len(scores)]


def _decode_best_paths(
    scores: np.ndarray, preceding_tags: np.ndarray, last_tags: np.ndarray
) -> np.ndarray:
    """Decode ``tags[step, chain]`` from ``scores[step, previous tag, tag, chain]``, given each chain's boundary tags."""
    chains = np.arange(len(preceding_tags))
    best_scores = np.empty((len(scores), len(TAGS), len(chains)))
    best_scores[0] = scores[0][preceding_tags, :, chains].T
    for step in range(1, len(scores)):
        best_scores[step] = (best_scores[step - 1][:, None] + scores[step]).max(axis=0)
    tags = np.empty((len(scores), len(chains)), np.int8)
    tags[-1] = last_tags
    for step in range(len(scores) - 1, 0, -1):
        tags[step - 1] = (
            best_scores[step - 1] + scores[step][:, tags[step], chains]
        ).argmax(axis=0)
    return tags


def _normalise(values: np.ndarray, axis: int | tuple[int, ...] = -1) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
