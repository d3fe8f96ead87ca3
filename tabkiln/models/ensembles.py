"""Classifier ensembles: soft voting, bagging and stacking."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabkiln.functions import sql
from tabkiln.functions.numeric import bootstrap_count
from tabkiln.models.metrics import binary_metrics
from tabkiln.models.scorers import Scorer, predicted_class
from tabkiln.models.training import (
    ALL_ROWS,
    LOGISTIC_REGRESSION,
    FitRequest,
    ModelTrainer,
    ModelSpec,
    train_many,
    try_train_many,
)
from tabkiln.models.validation import score_out_of_fold
from tabkiln.operators.base import TransformerStep, EstimatorStep, validate_choice
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.operators.split import DEFAULT_NUM_FOLDS, assign_folds
from tabkiln.primitives.batches import local_table
from tabkiln.runtime import DEFAULT_SEED, materialize

log = logging.getLogger(__name__)

ENSEMBLE = "ensemble"


def probability_column(model_name: str) -> str:
    return f"p_{model_name}"


def _mean_of(columns: Sequence[str]) -> str:
    return f"({' + '.join(map(sql.ident, columns))}) / {len(columns)}"


@dataclass
class ModelSet(TransformerStep):
    """A set of named classifiers, plus 'ensemble' for the mean of their probabilities.

    `best` names the default model. `failures` maps each model that failed to train to its error message.
    """

    models: dict[str, Scorer]
    best: str = ENSEMBLE
    failures: dict[str, str] = field(default_factory=dict)

    def score_each(self, df: DataFrame) -> DataFrame:
        """Append `p_{name}` for every model and `p_ensemble`, all in one pass over the rows."""
        for name, model in self.models.items():
            df = model.score(df, probability_column(name))
        ensemble_expr = _mean_of(list(map(probability_column, self.models)))
        return sql.with_columns(df, {probability_column(ENSEMBLE): ensemble_expr})

    def predict(self, df: DataFrame, model_name: str | None = None) -> DataFrame:
        """Append `probability` and `prediction` from the named model, defaulting to `best`."""
        name = model_name or self.best
        validate_choice("model", name, (*self.models, ENSEMBLE))
        if name in self.models:
            return self.models[name].transform(df)
        scored_df = self.score_each(df).drop(*map(probability_column, self.models))
        scored_df = scored_df.withColumnRenamed(
            probability_column(ENSEMBLE), "probability"
        )
        return scored_df.withColumn("prediction", predicted_class("probability"))

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.predict(df)


@dataclass
class Predictor(TransformerStep):
    """Bundles models with their fitted preprocessing, so that a later run can score raw rows."""

    preparation: Transformer
    models: ModelSet

    def predict(self, df: DataFrame, model_name: str | None = None) -> DataFrame:
        return self.models.predict(self.preparation.transform(df), model_name)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.predict(df)


@dataclass
class ModelSetLearner(EstimatorStep):
    """Trains several classifiers at once. Models that are unknown or fail to fit are logged and skipped."""

    specs: Sequence[ModelSpec]
    features: Sequence[str]
    label: str
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> ModelSet:
        models, failures = {}, {}
        results = try_train_many(
            df, self.features, self.label, list(map(FitRequest, self.specs)), self.seed
        )
        for spec, result in zip(self.specs, results):
            if isinstance(result, Exception):
                log.error("Skipping model %s: %s", spec.name, result)
                failures[spec.name] = str(result)
            else:
                models[spec.name] = result
        if not models:
            raise RuntimeError(f"No model could be trained: {failures}")
        return ModelSet(models, failures=failures)


def predictions_by_model(
    models: ModelSet,
    df: DataFrame,
    label: str,
    names: Collection[str],
    *extra_exprs: str,
) -> DataFrame:
    """Return `model_name`, `actual`, `probability`, `predicted` and `extra_exprs` per labelled row and named model."""
    stack_args = ", ".join(
        f"{sql.literal(name)}, {sql.ident(probability_column(name))}" for name in names
    )
    unpivoted_df = models.score_each(drop_unlabelled(df, label)).selectExpr(
        f"{sql.ident(label)} AS actual",
        f"stack({len(names)}, {stack_args}) AS (model_name, probability)",
        *extra_exprs,
    )
    return unpivoted_df.withColumn("predicted", predicted_class("probability"))


def compare(
    models: ModelSet, test_df: DataFrame, label: str, include_ensemble: bool = True
) -> tuple[ModelSet, DataFrame]:
    """Evaluate every model on the labelled test rows in one pass.

    Returns the model set with `best` set to the most accurate model (the first on ties), and one metrics row per model.
    """
    names = [*models.models, *([ENSEMBLE] if include_ensemble else [])]
    metrics_df = binary_metrics(
        predictions_by_model(models, test_df, label, names),
        "actual",
        "predicted",
        ["model_name"],
    )
    metrics_by_model = {row.model_name: tuple(row) for row in metrics_df.collect()}
    default_metrics = [0] * (len(metrics_df.columns) - 2) + [None]
    rows = [metrics_by_model.get(name, (name, *default_metrics)) for name in names]
    best = max(rows, key=lambda row: row[metrics_df.columns.index("accuracy")])[0]
    summary_df = local_table(test_df.sparkSession, rows, metrics_df.schema).withColumn(
        "is_best", col("model_name") == best
    )
    return replace(models, best=best), summary_df


@dataclass
class Bagging(EstimatorStep):
    """Trains copies of one classifier on bootstrap samples. The result's ensemble is the bagged model."""

    spec: ModelSpec
    features: Sequence[str]
    label: str
    keys: Sequence[str]
    members: int = 10
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> ModelSet:
        samples = (
            bootstrap_count(self.keys, self.seed, f"member {i}")
            for i in range(self.members)
        )
        models = train_many(
            df,
            self.features,
            self.label,
            [FitRequest(self.spec, sample) for sample in samples],
            self.seed,
        )
        return ModelSet({f"member_{i}": model for i, model in enumerate(models)})


@dataclass
class Stacking(EstimatorStep):
    """Trains a logistic regression meta-model on the base models' out-of-fold probabilities."""

    specs: Sequence[ModelSpec]
    features: Sequence[str]
    label: str
    keys: Sequence[str]
    folds: int = DEFAULT_NUM_FOLDS
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> StackingModel:
        return self.fit_with_scores(df)[0]

    def fit_with_scores(self, df: DataFrame) -> tuple[StackingModel, DataFrame]:
        """Return the fitted stacking model, and each training row's keys, label and out-of-fold probabilities."""
        folds_df = assign_folds(df, self.label, self.keys, self.folds, self.seed)
        samples = [ALL_ROWS, *(f"fold != {fold}" for fold in range(self.folds))]
        requests = [
            FitRequest(spec, sample) for spec in self.specs for sample in samples
        ]
        models_by_sample = {sample: {} for sample in samples}
        for request, model in zip(
            requests,
            train_many(folds_df, self.features, self.label, requests, self.seed),
        ):
            models_by_sample[request.sample][request.spec.name] = model
        base, *fold_models = map(ModelSet, models_by_sample.values())

        columns = list(map(probability_column, base.models))
        for name, column in zip(base.models, columns):
            folds_df = score_out_of_fold(
                folds_df, [model_set.models[name] for model_set in fold_models], column
            )
        scores_df = materialize(
            sql.select(folds_df, [*self.keys, self.label, *columns])
        )
        return (
            StackingModel(
                base,
                ModelTrainer(ModelSpec(LOGISTIC_REGRESSION), columns, self.label).fit(
                    scores_df
                ),
            ),
            scores_df,
        )


@dataclass
class StackingModel(TransformerStep):
    """Appends each base model's probability, and the combined `probability` and `prediction`."""

    base: ModelSet
    combiner: Scorer

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.combiner.transform(
            self.base.score_each(df).drop(probability_column(ENSEMBLE))
        )
