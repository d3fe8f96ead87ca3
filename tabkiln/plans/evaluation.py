"""Classifier training and evaluation, with test, cross-validation and validation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabkiln.models import metrics
from tabkiln.models.ensembles import ModelSet, ModelSetLearner, predictions_by_model
from tabkiln.models.training import ModelTrainer, ModelSpec
from tabkiln.models.validation import evaluate_on_folds
from tabkiln.operators.split import (
    DEFAULT_NUM_FOLDS,
    TEST_FRACTION,
    VALIDATION_FRACTION,
    assign_folds,
    stratified_split,
)
from tabkiln.plans.config import Config
from tabkiln.plans.settings import EVALUATION_SCHEMA
from tabkiln.plans.workflow import model_specs, two_class_coding
from tabkiln.primitives.batches import local_table
from tabkiln.runtime import DEFAULT_SEED, run_concurrently, materialize
from tabkiln.sources import filesystem
from tabkiln.sources.files import build_and_store, store_table
from tabkiln.sources.metric_files import METRICS_NAME_COLUMN, write_metrics

CONFUSION_COUNTS_SQL = "array(tn, fp, fn, tp)"
TEST_METRICS = (
    "accuracy",
    "weighted_precision AS precision",
    "weighted_recall AS recall",
    "weighted_f1 AS f1",
)
VALIDATION_METRICS = ("accuracy AS val_accuracy", "weighted_f1 AS val_f1")


@dataclass
class Evaluation:
    """Trains and evaluates binary classifiers on a stratified train/test/validation split.

    Setting `validation_share` or `folds` to 0 disables that stage and leaves its columns null.
    """

    specs: Sequence[ModelSpec]
    test_share: float = TEST_FRACTION
    validation_share: float = VALIDATION_FRACTION
    folds: int = DEFAULT_NUM_FOLDS
    seed: int = DEFAULT_SEED

    @classmethod
    def from_config(cls, config: Config) -> Evaluation:
        config.check(EVALUATION_SCHEMA)
        n_folds = (
            config.get("model.cross_validation.folds", DEFAULT_NUM_FOLDS)
            if config.enabled("model.cross_validation")
            else 0
        )
        fractions = config.get("data.test_size", TEST_FRACTION), float(
            config.get("data.validation_size", VALIDATION_FRACTION)
        )
        return cls(model_specs(config), *fractions, n_folds, config.seed)

    def run(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        id_col: str,
        output_dir: str,
    ) -> DataFrame:
        """Return one row per model, written to `evaluation` alongside `metrics`, `confusion_matrices` and `roc_curves`.

        Counts are ordered tn, fp, fn, tp. Precision, recall and F1 are weighted over both classes, and `roc_auc` is
        computed from the test set probabilities.
        """
        filesystem.require_empty_folder(df.sparkSession, output_dir)
        encoded_df = two_class_coding(df, label).transform(df)
        split_df = stratified_split(
            encoded_df,
            label,
            [id_col],
            self.test_share,
            self.validation_share,
            self.seed,
        )
        train_df = split_df.filter("split = 'train'")
        holdout_df = split_df.filter("split != 'train'")
        models, cv_metrics_df = run_concurrently(
            lambda: ModelSetLearner(self.specs, features, label, self.seed).fit(
                train_df
            ),
            lambda: self._cross_validate(train_df, features, label, id_col),
        )
        predictions_df = materialize(
            predictions_by_model(models, holdout_df, label, models.models, "split")
        )
        test_df = predictions_df.filter("split = 'test'")
        builders = {
            "confusion_matrices": lambda: metrics.confusion_matrix(
                test_df, "actual", "predicted", ["model_name"]
            ),
            "roc_curves": lambda: metrics.roc_curve(
                test_df, "actual", "probability", ["model_name"]
            ),
        }
        report_df, _ = run_concurrently(
            lambda: store_table(
                self._report(models, predictions_df, cv_metrics_df),
                f"{output_dir}/evaluation",
            ),
            lambda: build_and_store(builders, output_dir),
        )
        write_metrics(
            report_df.withColumn(METRICS_NAME_COLUMN, col("model_name")),
            f"{output_dir}/metrics",
        )
        return report_df

    def _cross_validate(
        self, train_df: DataFrame, features: Sequence[str], label: str, id_col: str
    ) -> DataFrame:
        rows = []
        if self.folds:
            folds_df = assign_folds(train_df, label, [id_col], self.folds, self.seed)
            trainer = ModelTrainer(self.specs[0], features, label, self.seed)
            results = evaluate_on_folds(trainer, self.specs, folds_df, self.folds)
            rows = [
                (spec.name, result.accuracies, result.mean, result.std)
                for spec, result in zip(self.specs, results)
            ]
        schema = "model_name string, fold_accuracies array<double>, cv_mean double, cv_std double"
        return local_table(train_df.sparkSession, rows, schema)

    def _report(
        self, models: ModelSet, predictions_df: DataFrame, cv_metrics_df: DataFrame
    ) -> DataFrame:
        model_names_df = local_table(
            predictions_df.sparkSession, zip(models.models), "model_name string"
        )

        def evaluate_split(split: str) -> DataFrame:
            split_metrics_df = metrics.binary_metrics(
                predictions_df.filter(col("split") == split),
                "actual",
                "predicted",
                ["model_name"],
            )
            return model_names_df.join(split_metrics_df, "model_name", "left").fillna(0)

        auc_df = metrics.roc_auc(
            predictions_df.filter("split = 'test'"),
            "actual",
            "probability",
            ["model_name"],
        )
        val_metrics_df = evaluate_split("validation").filter(
            lit(self.validation_share > 0)
        )
        report_df = evaluate_split("test").selectExpr(
            "model_name", f"{CONFUSION_COUNTS_SQL} AS test_counts", *TEST_METRICS
        )
        for metrics_df in (
            auc_df.selectExpr("model_name", "auc AS roc_auc"),
            cv_metrics_df,
            val_metrics_df.selectExpr(
                "model_name",
                f"{CONFUSION_COUNTS_SQL} AS val_counts",
                *VALIDATION_METRICS,
            ),
        ):
            report_df = report_df.join(metrics_df, "model_name", "left")
        return report_df
