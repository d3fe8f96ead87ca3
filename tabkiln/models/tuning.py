"""Hyperparameter tuning with grid search and successive halving."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

from pyspark.sql import DataFrame

from tabkiln.models.scorers import Scorer
from tabkiln.models.training import FitRequest, ModelTrainer, train_many
from tabkiln.models.validation import FoldResults, accuracies, evaluate_on_folds
from tabkiln.operators.split import DEFAULT_NUM_FOLDS, assign_folds

Hyperparameters = dict[str, Any]

MAX_TRIALS = 100


def expand_param_grid(param_grid: Mapping[str, Sequence]) -> list[Hyperparameters]:
    return [dict(zip(param_grid, values)) for values in product(*param_grid.values())]


@dataclass
class GridSearchResult:
    """Cross-validation results for every candidate, and the best model refitted on all labelled rows."""

    candidates: list[tuple[Hyperparameters, FoldResults]]
    best_settings: Hyperparameters
    best_model: Scorer | None


def grid_search(
    trainer: ModelTrainer,
    df: DataFrame,
    keys: Sequence[str],
    param_grid: Mapping[str, Sequence],
    num_folds: int = DEFAULT_NUM_FOLDS,
    refit: bool = True,
) -> GridSearchResult:
    """Evaluate every hyperparameter combination on the same stratified folds. Ties go to the first in grid order."""
    candidates = expand_param_grid(param_grid)
    folds_df = assign_folds(df, trainer.label, keys, num_folds, trainer.seed)
    results = evaluate_on_folds(
        trainer, list(map(trainer.spec.with_settings, candidates)), folds_df, num_folds
    )
    best, _ = max(zip(candidates, results), key=lambda candidate: candidate[1].mean)
    return GridSearchResult(
        list(zip(candidates, results)),
        best,
        _refit(trainer, best, df) if refit else None,
    )


def _refit(trainer: ModelTrainer, settings: Hyperparameters, df: DataFrame) -> Scorer:
    return replace(trainer, spec=trainer.spec.with_settings(settings)).fit(df)


@dataclass
class Trial:
    candidate: int
    stage: int
    settings: Hyperparameters
    accuracy: float


@dataclass
class HalvingSearchResult:
    """All trials in execution order, the best trial, and its model refitted on all labelled rows."""

    trials: list[Trial]
    best: Trial
    best_model: Scorer


def successive_halving_search(
    trainer: ModelTrainer,
    df: DataFrame,
    keys: Sequence[str],
    search_space: Mapping[str, Sequence],
    stages: Sequence[Hyperparameters],
    max_trials: int = MAX_TRIALS,
    reduction_factor: int = 4,
) -> HalvingSearchResult:
    """Run successive halving (Jamieson and Talwalkar, 2016) within a budget of `max_trials` fits.

    `stages` lists increasingly expensive settings, such as more trees. The first stage fits random candidates from
    `search_space`. Candidates are evaluated on a stratified 20% holdout, and only the best advance to the next stage.
    """
    candidates = expand_param_grid(search_space)
    random.Random(trainer.seed).shuffle(candidates)
    remaining_ids = range(len(candidates))
    folds_df = assign_folds(df, trainer.label, keys, seed=trainer.seed)
    holdout_df = folds_df.filter("fold = 0")
    trials, shuffled_copies = [], {}
    for stage, size in enumerate(
        _candidates_per_stage(
            len(candidates), len(stages), max_trials, reduction_factor
        )
    ):
        settings_by_id = {
            i: candidates[i] | stages[stage] for i in remaining_ids[:size]
        }
        requests = [
            FitRequest(trainer.spec.with_settings(settings), "fold != 0")
            for settings in settings_by_id.values()
        ]
        models = train_many(
            folds_df,
            trainer.features,
            trainer.label,
            requests,
            trainer.seed,
            shuffled_copies,
        )
        scores = accuracies(
            holdout_df, trainer.label, [(model, "TRUE") for model in models]
        )
        results = [
            Trial(i, stage, settings_by_id[i], accuracy.share or 0.0)
            for i, accuracy in zip(settings_by_id, scores)
        ]
        trials += results
        ranked = sorted(results, key=lambda trial: (-trial.accuracy, trial.candidate))
        remaining_ids = [trial.candidate for trial in ranked]
    return HalvingSearchResult(
        trials, ranked[0], _refit(trainer, ranked[0].settings, df)
    )


def _candidates_per_stage(
    num_candidates: int, num_stages: int, max_trials: int, reduction_factor: int
) -> list[int]:
    """Return the number of candidates for each stage, starting with as many as the trial budget allows."""
    for initial_size in range(min(num_candidates, max_trials), 0, -1):
        sizes = [
            math.ceil(initial_size / reduction_factor**stage)
            for stage in range(num_stages)
        ]
        if sum(sizes) <= max_trials:
            return sizes
    raise ValueError(
        f"A budget of {max_trials} trials cannot take one candidate through {num_stages} stages"
    )
