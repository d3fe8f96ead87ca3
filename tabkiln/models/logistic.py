"""Fit many L2-regularised logistic regressions in a few shared passes over a table.

Cross-validation, bagging, learning curves and feature elimination all need a batch of regressions on
overlapping rows. MLlib would take 25 to 80 passes for each. Newton's method needs about seven, and every pass
can aggregate the gradients and Hessians of the whole batch. The Hessian grows quadratically with the number of
features, so wide tables and L1 penalties are left to MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabkiln.functions import sql
from tabkiln.models.scorers import LinearScorer
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.primitives.batches import collect_batch_sum
from tabkiln.runtime import cached

MAX_FEATURES = 256
MAX_PASSES = 100

# Convergence threshold, in log-odds per feature standard deviation. The remaining error is about the step squared.
STEP_TOLERANCE = 1e-5

# The log-odds assigned to a class when it is the only class in the training data.
SATURATION_MARGIN = 40.0


def log_odds(positives: float, negatives: float) -> float:
    if positives and negatives:
        return math.log(positives / negatives)
    return SATURATION_MARGIN if positives else -SATURATION_MARGIN


@dataclass
class Regression:
    """Solver state for one regression, minimising `C * sum(log loss) + sum(weights ** 2) / 2`.

    `coefficients` apply to the features centred on `means`, with the intercept last. Only those marked `free` are
    updated. With `standardize`, the penalty applies to the weights on the standardised feature scale.
    """

    sample: int
    means: np.ndarray
    coefficients: np.ndarray
    free: np.ndarray
    C: float
    standardize: bool
    settled: bool
    deviations: np.ndarray
    curvature: np.ndarray
    objective: float = math.inf
    step: np.ndarray | None = None

    def sums(self, x: np.ndarray, y: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        """Return a batch's partial sums: the Hessian, then one row each for the gradient, squared features and loss."""
        design = np.ones((len(x), len(self.coefficients)))
        design[:, :-1] = np.where(np.isnan(x), 0.0, x - self.means)
        margin = design @ self.coefficients
        softplus = np.logaddexp(0, margin)
        p = np.exp(margin - softplus)
        hessian = design.T @ (design * (row_weights * p * (1 - p))[:, None])
        loss = np.full(len(self.coefficients), row_weights @ (softplus - y * margin))
        return np.vstack(
            [hessian, (row_weights * (p - y)) @ design, row_weights @ design**2, loss]
        )

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from the aggregated sums, or backtrack by half a step if the objective increased."""
        hessian = sums[:-3]
        gradient = sums[-3]
        sum_squares = sums[-2]
        loss = sums[-1, 0]
        self.deviations = np.sqrt(sum_squares[:-1] / sum_squares[-1])
        self.free[:-1] &= self.deviations > 1e-12 * np.abs(self.means)
        penalty = (
            np.append(
                self.deviations**2 if self.standardize else np.ones_like(self.means), 0
            )
            / self.C
        )

        objective = loss + penalty @ self.coefficients**2 / 2
        if objective > self.objective * (1 + 1e-12):
            self.step /= 2
            self.coefficients -= self.step
            return
        self.objective, self.curvature = objective, hessian + np.diag(penalty)
        self.step = -self._solve(gradient + penalty * self.coefficients)
        self.coefficients += self.step
        self.settled = (
            np.abs(self.step * np.append(self.deviations, 1)).max() < STEP_TOLERANCE
        )

    def _solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the Hessian system for the free coefficients, with diagonal scaling so feature units do not matter."""
        scale = 1 / np.sqrt(self.curvature.diagonal()[self.free])
        scaled_hessian = self.curvature[np.ix_(self.free, self.free)] * np.outer(
            scale, scale
        )
        solution = np.zeros(len(rhs))
        solution[self.free] = (
            scale
            * np.linalg.lstsq(scaled_hessian, scale * rhs[self.free], rcond=None)[0]
        )
        return solution

    def standardized_weights(self) -> np.ndarray:
        return self.coefficients[:-1] * self.deviations

    def without(self, feature: int) -> Regression:
        """Return a copy with one feature excluded, warm-started at the minimum estimated from the Hessian."""
        coefficients = self.coefficients.copy()
        free = self.free.copy()
        if free[feature]:
            direction = self._solve(np.eye(len(free))[feature])
            coefficients -= direction * coefficients[feature] / direction[feature]
        coefficients[feature], free[feature] = 0.0, False
        return Regression(
            self.sample,
            self.means,
            coefficients,
            free,
            self.C,
            self.standardize,
            settled=not free.any(),
            deviations=self.deviations,
            curvature=self.curvature,
        )


class LogisticBatch:
    """Fits any number of regressions on weighted samples of the same labelled rows."""

    def __init__(self, rows: DataFrame, features: Sequence[str], samples: int):
        self.rows = rows
        self.features = list(features)
        self.samples = samples

        def compute_counts_and_sums(
            x: np.ndarray, y: np.ndarray, row_weights: np.ndarray
        ) -> np.ndarray:
            label_masks = [y == 0, y == 1, (y != 0) & (y != 1)]
            return row_weights.T @ np.column_stack(
                [*label_masks, np.nan_to_num(x), ~np.isnan(x)]
            )

        self.label_counts, sums, non_null_counts = np.hsplit(
            self._total(compute_counts_and_sums), [3, 3 + len(features)]
        )
        self.means = sums / np.where(non_null_counts > 0, non_null_counts, 1)
        if self.label_counts[:, 2].any():
            raise ValueError("A logistic regression needs labels of 0 and 1")

    def _total(self, statistic_fn) -> np.ndarray:
        feature_offset = 1 + self.samples
        return collect_batch_sum(
            self.rows,
            col("row"),
            feature_offset + len(self.features),
            lambda batch: statistic_fn(
                batch[:, feature_offset:], batch[:, 0], batch[:, 1:feature_offset]
            ),
        )

    def regression(
        self, sample: int = 0, C: float = 1.0, standardize: bool = False
    ) -> Regression:
        """Initialise a regression on the given sample. Missing features are imputed with the sample mean."""
        negatives, positives, _ = self.label_counts[sample]
        num_coefficients = len(self.features) + 1
        has_both_classes = bool(negatives and positives)
        coefficients = np.zeros(num_coefficients)
        coefficients[-1] = log_odds(positives, negatives)
        return Regression(
            sample,
            self.means[sample],
            coefficients,
            np.full(num_coefficients, has_both_classes),
            C,
            standardize,
            settled=not has_both_classes,
            deviations=np.zeros(num_coefficients - 1),
            curvature=np.eye(num_coefficients),
        )

    def solve(self, regressions: Sequence[Regression]) -> None:
        """Fit all regressions in place. Those that have not yet converged share one pass per iteration."""
        for _ in range(MAX_PASSES):
            active = [
                regression for regression in regressions if not regression.settled
            ]
            if not active:
                return
            totals = self._total(
                lambda x, y, row_weights: np.stack(
                    [r.sums(x, y, row_weights[:, r.sample]) for r in active]
                )
            )
            for regression, sums in zip(active, totals):
                regression.advance(sums)
        raise ArithmeticError(
            f"The logistic regression has not converged after {MAX_PASSES} passes"
        )

    def scorer(self, regression: Regression) -> LinearScorer:
        weights = regression.coefficients[:-1]
        intercept = float(regression.coefficients[-1] - weights @ regression.means)
        return LinearScorer(
            self.features, regression.means.tolist(), weights.tolist(), intercept
        )


@contextmanager
def logistic_batch(
    df: DataFrame, features: Sequence[str], label: str, samples: Sequence[str] = ("1",)
) -> Iterator[LogisticBatch]:
    """Cache the labelled rows and yield a batch over them. Each of `samples` is a SQL predicate or row weight."""
    row_expr = sql.array(
        [
            sql.number(label),
            *(f"CAST({weight} AS DOUBLE)" for weight in samples),
            *map(sql.number, features),
        ]
    )
    with cached(
        drop_unlabelled(df, label).selectExpr(f"{row_expr} AS row")
    ) as cached_df:
        yield LogisticBatch(cached_df, features, len(samples))
