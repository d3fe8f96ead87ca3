"""Probability calibration of raw classifier scores using Platt scaling (Platt, 1999)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

RIDGE_PENALTY = 0.01
NEWTON_STEPS = 100
SHORTEST_STEP, LONGEST_STEP = 1e-9, 2.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-margins, -700, 700)))


@dataclass(frozen=True)
class Calibration:
    """Logistic regression over a few raw score columns. `loss` is the mean log loss on the calibration set."""

    slopes: np.ndarray
    intercept: float
    loss: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ) -> Calibration:
        """Fit on 0/1 labels smoothed by class counts. Small samples shrink towards 0.5; an empty one predicts 0.5."""
        weights = (
            np.ones(len(labels))
            if weights is None
            else weights * len(labels) / max(weights.sum(), 1e-300)
        )
        num_positives = labels.sum()
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        design = np.column_stack([scores, np.ones(len(labels))])
        coefs = np.zeros(design.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = sigmoid(design @ coefs)
            hessian = (
                design.T * weights * probs * (1 - probs)
            ) @ design + RIDGE_PENALTY * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian,
                design.T @ (weights * (probs - targets)) + RIDGE_PENALTY * coefs,
            )
            coefs -= step / max(np.abs(step).max() / LONGEST_STEP, 1)
            if np.abs(step).max() < SHORTEST_STEP:
                break
        margins = design @ coefs
        loss = (
            weights
            @ (np.logaddexp(0, margins) - labels * margins)
            / max(len(labels), 1)
        )
        return cls(coefs[:-1], float(coefs[-1]), float(loss))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(scores @ self.slopes + self.intercept)
