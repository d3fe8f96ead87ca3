"""Out-of-sample classifier evaluation: cross-validation and learning curves."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from statistics import fmean, pstdev
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, lit, nanvl, struct, when

from tabkiln.functions import sql
from tabkiln.functions.numeric import uniform_draw
from tabkiln.models.metrics import weighted_metrics
from tabkiln.models.scorers import MllibScorer, Scorer, TreeScorer, predicted_class
from tabkiln.models.training import FitRequest, ModelTrainer, ModelSpec, train_many
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.operators.split import DEFAULT_NUM_FOLDS, assign_folds, mark_test_rows
from tabkiln.primitives.batches import local_table, map_vectors
from tabkiln.runtime import map_concurrently

TRAINING_PERCENTS = (10, 25, 50, 75, 100)


class Accuracy(NamedTuple):
    """The number of rows evaluated and the fraction classified correctly (None if there were no rows)."""

    rows: int
    share: float | None


def accuracies(
    labelled_df: DataFrame, label: str, model_conditions: Sequence[tuple[Scorer, str]]
) -> list[Accuracy]:
    """Compute each classifier's accuracy on the rows matching its SQL condition, in a single pass."""
    agg_exprs = []
    for i, (model, condition) in enumerate(model_conditions):
        labelled_df = model.score(labelled_df, f"_p{i}")
        is_correct = when(
            expr(condition),
            (predicted_class(f"_p{i}") == expr(sql.number(label))).cast("int"),
        )
        agg_exprs.append(struct(count(is_correct), avg(is_correct)))
    return [Accuracy(*stats) for stats in labelled_df.agg(*agg_exprs).first()]


@dataclass
class FoldResults:
    """For each fold, the model trained on the other folds and its holdout accuracy (None if the fold is empty)."""

    models: list[Scorer]
    accuracies: list[float | None]

    def _measured(self) -> list[float]:
        return [accuracy for accuracy in self.accuracies if accuracy is not None] or [
            0.0
        ]

    @property
    def mean(self) -> float:
        return fmean(self._measured())

    @property
    def std(self) -> float:
        return pstdev(self._measured())


def score_out_of_fold(
    folds_df: DataFrame, models: Sequence[Scorer], output_col: str
) -> DataFrame:
    """Score each row with the model indexed by its `fold`, in a single scan."""
    if all(
        _is_array_forest(model) and model.features == models[0].features
        for model in models
    ):
        return folds_df.withColumn(output_col, _score_with_fold_kernel(models))
    score_cols = [f"_fold{fold}" for fold in range(len(models))]
    for model, score_col in zip(models, score_cols):
        folds_df = model.score(folds_df, score_col)
    when_clauses = " ".join(
        f"WHEN {fold} THEN {score_col}" for fold, score_col in enumerate(score_cols)
    )
    return sql.with_columns(
        folds_df, {output_col: f"CASE fold {when_clauses} END"}
    ).drop(*score_cols)


def _is_array_forest(model: Scorer) -> bool:
    return isinstance(model, TreeScorer) or (
        isinstance(model, MllibScorer) and model.as_arrays
    )


def _score_with_fold_kernel(models: Sequence[Scorer]) -> Column:
    """Select and apply each row's model inside one UDF, since Spark evaluates Python UDFs in every CASE branch."""
    kernels = map_concurrently(lambda model: model.kernel(), models)
    fill_values = np.array([model.fills for model in models])

    def predict(batch: np.ndarray) -> np.ndarray:
        scores = np.full(len(batch), np.nan)
        for fold, kernel in enumerate(kernels):
            fold_mask = batch[:, 0] == fold
            x = batch[fold_mask, 1:]
            scores[fold_mask] = kernel.predict(
                np.where(np.isnan(x), fill_values[fold], x)
            )
        return scores

    input_cols = ["fold", *models[0].features]
    scores = map_vectors(
        expr(sql.array(map(sql.number, input_cols))), len(input_cols), predict, "double"
    )
    return nanvl(scores, lit(None))


def evaluate_on_folds(
    trainer: ModelTrainer,
    specs: Sequence[ModelSpec],
    folds_df: DataFrame,
    num_folds: int,
) -> list[FoldResults]:
    """Cross-validate each model spec on a DataFrame that already has a `fold` column."""
    requests = [
        FitRequest(spec, f"fold != {fold}")
        for spec in specs
        for fold in range(num_folds)
    ]
    models = train_many(
        folds_df, trainer.features, trainer.label, requests, trainer.seed
    )

    def evaluate(fold_models: Sequence[Scorer]) -> FoldResults:
        is_correct = (predicted_class("_p") == expr(sql.number(trainer.label))).cast(
            "int"
        )
        accuracy_by_fold = dict(
            score_out_of_fold(folds_df, fold_models, "_p")
            .groupBy("fold")
            .agg(avg(is_correct))
            .collect()
        )
        return FoldResults(
            list(fold_models), [accuracy_by_fold.get(fold) for fold in range(num_folds)]
        )

    return map_concurrently(evaluate, batched(models, num_folds))


@dataclass
class CrossValidationResult:
    """`scores` contains each labelled row with its `fold` and its out-of-fold `probability` and `prediction`."""

    scores: DataFrame
    fold_accuracies: list[float | None]
    metrics: dict[str, float]


def cross_validate(
    trainer: ModelTrainer,
    df: DataFrame,
    keys: Sequence[str],
    num_folds: int = DEFAULT_NUM_FOLDS,
    validation: DataFrame | None = None,
) -> CrossValidationResult:
    """Run stratified cross-validation and report accuracy as `cv_mean` and `cv_std`. Imputation is fitted per fold.

    If a `validation` set is provided, also report `val_accuracy` and `val_f1` on it for a model fitted on all of `df`.
    """
    folds_df = assign_folds(df, trainer.label, keys, num_folds, trainer.seed)
    (results,) = evaluate_on_folds(trainer, [trainer.spec], folds_df, num_folds)
    metrics = {"cv_mean": results.mean, "cv_std": results.std}
    if validation is not None:
        predictions_df = trainer.fit(df).transform(
            drop_unlabelled(validation, trainer.label)
        )
        val_metrics = weighted_metrics(
            predictions_df, trainer.label, "prediction"
        ).first()
        metrics |= {
            "val_accuracy": val_metrics.accuracy,
            "val_f1": val_metrics.weighted_f1,
        }
    scored_df = score_out_of_fold(folds_df, results.models, "probability")
    return CrossValidationResult(
        scored_df.withColumn("prediction", predicted_class("probability")),
        results.accuracies,
        metrics,
    )


def learning_curve(
    trainer: ModelTrainer,
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int] = TRAINING_PERCENTS,
) -> DataFrame:
    """Compute train and test accuracy for models fitted on nested random training samples of increasing size."""
    split_df = mark_test_rows(
        drop_unlabelled(df, trainer.label), keys, seed=trainer.seed
    )
    random_expr = uniform_draw(keys, trainer.seed, "learning curve")
    samples = [
        f"NOT is_test AND {random_expr} < {sql.literal(percent / 100)}"
        for percent in percents
    ]
    models = trainer.fit_on_samples(split_df, samples)
    model_conditions = [
        (model, condition)
        for model, sample in zip(models, samples)
        for condition in (sample, "is_test")
    ]
    points = [
        (percent, train_acc.rows, test_acc.rows, train_acc.share, test_acc.share)
        for percent, (train_acc, test_acc) in zip(
            percents, batched(accuracies(split_df, trainer.label, model_conditions), 2)
        )
    ]
    schema = "train_percent int, n_train bigint, n_test bigint, train_accuracy double, test_accuracy double"
    return local_table(df.sparkSession, points, schema)
