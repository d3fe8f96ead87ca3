"""Binary linear support vector machines and one-versus-one multiclass prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tabkiln.llm.calibration import sigmoid

MAX_EPOCHS = 40
TOLERANCE = 0.01


class Example(NamedTuple):
    """A training example: a sparse feature vector and its label (`side`), either 1 or -1."""

    features: np.ndarray
    values: np.ndarray
    side: int


def train_svm(
    examples: Sequence[Example], num_features: int, cost: float, seed: int
) -> np.ndarray:
    """Train a linear SVM and return its weights, with the bias as the last element.

    Minimises `||w||^2 / 2` plus `cost` times the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(num_features + 1)
    alphas = [0.0] * len(examples)
    diagonal_term = 1 / (2 * cost)
    hessian_diagonal = [
        float(example.values @ example.values) + 1 + diagonal_term
        for example in examples
    ]
    rng = np.random.default_rng(seed)
    for _ in range(MAX_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, values, label = examples[i]
            gradient = (
                label * (weights.take(features) @ values + weights[-1])
                - 1
                + diagonal_term * alphas[i]
            )
            delta = max(-gradient / hessian_diagonal[i], -alphas[i])
            if delta:
                alphas[i] += delta
                weights[features] += delta * label * values
                weights[-1] += delta * label
                max_delta = max(max_delta, abs(delta))
        if max_delta < TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """A one-versus-one multiclass classifier.

    `machines` has one row per class pair, in order, holding the weights and bias for the first class's log-odds.
    """

    classes: int
    machines: np.ndarray

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict each vector's class and its probability by pairwise coupling (Price et al., 1994).

        Ties go to the lowest class index.
        """
        log_odds = vectors @ self.machines[:, :-1].T + self.machines[:, -1]
        odds_against = np.zeros((len(vectors), self.classes))
        for (class_a, class_b), margins in zip(
            combinations(range(self.classes), 2), log_odds.T
        ):
            odds_against[:, class_a] += sigmoid(-margins) / sigmoid(margins)
            odds_against[:, class_b] += sigmoid(margins) / sigmoid(-margins)
        scores = 1 / (1 + odds_against)
        return scores.argmax(axis=1), scores.max(axis=1) / scores.sum(axis=1)
