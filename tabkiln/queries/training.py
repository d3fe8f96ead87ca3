"""Queries for dataset splitting, model training, hyperparameter tuning and ensembling."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from tabkiln.functions import sql
from tabkiln.models import tasks, tuning, validation
from tabkiln.models.ensembles import (
    Bagging,
    ModelSet,
    ModelSetLearner,
    Predictor,
    Stacking,
    compare,
    probability_column,
)
from tabkiln.models.scorers import predicted_class
from tabkiln.models.training import LOGISTIC_REGRESSION, ModelTrainer, ModelSpec
from tabkiln.operators import split
from tabkiln.operators.base import PipelineBuilder
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.operators.derive import CalendarFeatures, GroupStatistics
from tabkiln.operators.encode import FrequencyEncoder, OneHotEncoder
from tabkiln.operators.impute import Imputer
from tabkiln.operators.scale import Scaler
from tabkiln.plans.config import Config
from tabkiln.plans.evaluation import Evaluation
from tabkiln.plans.explanations import write_failures
from tabkiln.plans.text_model import TextClassifierTrainer
from tabkiln.plans.workflow import model_specs
from tabkiln.primitives.batches import local_table
from tabkiln.primitives.summaries import require_classes
from tabkiln.queries.tables import (
    ACCOUNT_FEATURES,
    ACCOUNTS,
    ACCOUNT_LABEL_COL,
    NOTE_NUMERIC_COLS,
    NOTES,
    PAYMENT_FLAG_COLS,
    PAYMENT_MEASURES,
    PAYMENTS,
    PROBABILITY_NAMES,
    SAMPLE_FEATURES,
    STATUS_COLS,
    load_labelled_samples,
    load,
)
from tabkiln.runtime import new_checkpoint_path, ensure_parallelism
from tabkiln.sources.files import write_table
from tabkiln.sources.store import save_model

FOREST_GRID = {"maxDepth": [3, 8], "numTrees": [10, 30]}
FOREST_TUNING_CONFIG = Config(
    {"model": {"hyperparameter_tuning": {"grids": {"random_forest": FOREST_GRID}}}}
)

CUSTOM_MODELS = [
    {
        "name": "decision_tree",
        "type": "pyspark.ml.classification.DecisionTreeClassifier",
        "params": {"maxDepth": 6},
    },
    {
        "name": "naive_bayes",
        "type": "pyspark.ml.classification.NaiveBayes",
        "params": {"modelType": "gaussian"},
    },
    LOGISTIC_REGRESSION,
]


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a reproducible random 20% of payments as test rows, keeping duplicates in the same split."""
    return split.mark_test_rows(
        load(spark, data_dir, PAYMENTS).select("txn_id"), ["txn_id"]
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled accounts 70/10/20, stratified by label to preserve the default rate."""
    accounts = load(spark, data_dir, ACCOUNTS).selectExpr(
        "account_id", f"{ACCOUNT_LABEL_COL} AS label"
    )
    return split.stratified_split(accounts, "label", ["account_id"])


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """If the samples have both classes, fit and save a regularised logistic regression and return its coefficients."""
    samples = load_labelled_samples(spark, data_dir)
    coefficients = []
    if len(require_classes(samples, "target")) == 2:
        model = ModelTrainer(
            ModelSpec(LOGISTIC_REGRESSION), SAMPLE_FEATURES, "target"
        ).fit(samples)
        save_model(model, output_dir or new_checkpoint_path(spark, "logistic"))
        coefficients = [
            *zip(model.features, model.weights),
            ("intercept", model.intercept),
        ]
    return local_table(spark, coefficients, "term string, coefficient double")


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest on 80% of the labelled samples, save it, and score all labelled samples."""
    samples = split.mark_test_rows(
        load_labelled_samples(spark, data_dir), ["sample_id"]
    )
    model = ModelTrainer(ModelSpec("random_forest"), SAMPLE_FEATURES, "target").fit(
        samples.filter("NOT is_test")
    )
    save_model(model, output_dir or new_checkpoint_path(spark, "forest"))
    scored = model.transform(ensure_parallelism(samples))
    return scored.selectExpr(
        "sample_id",
        "CAST(target AS INT) AS actual",
        "is_test",
        "probability",
        "prediction",
    )


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a gradient-boosted fraud classifier and score every labelled payment.

    The model uses raw, calendar, encoded and merchant features, and is saved with its fitted feature pipeline.
    """
    payments = split.mark_test_rows(
        drop_unlabelled(load(spark, data_dir, PAYMENTS), "is_fraud"), ["txn_id"]
    )
    pipeline = PipelineBuilder(payments.filter("NOT is_test"))
    calendar_cols = pipeline.add(
        CalendarFeatures(["txn_time"], ["hour", "dayofweek"])
    ).output_columns()
    channel_cols = pipeline.add(OneHotEncoder(["channel"])).names["channel"]
    pipeline.add(FrequencyEncoder(["category"]))
    pipeline.add(GroupStatistics("merchant_id", ["amount"], ["mean"]))
    features = [
        *PAYMENT_MEASURES,
        *PAYMENT_FLAG_COLS,
        *calendar_cols,
        *channel_cols,
        "category",
        "merchant_id_amount_mean",
    ]
    model = ModelTrainer(ModelSpec("gradient_boosting"), features, "is_fraud").fit(
        pipeline.data
    )
    predictor = Predictor(
        pipeline.model, ModelSet({"gradient_boosting": model}, best="gradient_boosting")
    )
    save_model(predictor, output_dir or new_checkpoint_path(spark, "boosting"))
    scored = predictor.predict(payments)
    return scored.selectExpr(
        "txn_id", "is_fraud AS actual", "is_test", "probability", "prediction"
    )


def train_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on note text and numeric features to predict whether each resolved dispute was upheld."""
    labelled = load(spark, data_dir, NOTES).filter("outcome IN ('upheld', 'denied')")
    notes = split.mark_test_rows(
        labelled.withColumn("actual", expr("CAST(outcome = 'upheld' AS INT)")),
        ["note_id"],
    )
    model = TextClassifierTrainer("text", NOTE_NUMERIC_COLS, "actual").fit(
        ensure_parallelism(notes.filter("NOT is_test"))
    )
    return model.transform(ensure_parallelism(notes)).select(
        "note_id", "actual", "is_test", "probability", "prediction"
    )


def train_auto_task(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the task type from the target column, train a model and predict each account's credit limit.

    Also writes the model's test set metrics.
    """
    target, *features = ACCOUNT_FEATURES
    accounts = split.mark_test_rows(
        drop_unlabelled(load(spark, data_dir, ACCOUNTS), target), ["account_id"]
    )
    task = tasks.choose_task(accounts, target)
    result = tasks.train_for_task(
        task,
        accounts.filter("NOT is_test"),
        accounts.filter("is_test"),
        features,
        target,
    )
    write_table(
        result.metrics,
        f"{output_dir or new_checkpoint_path(spark, 'auto-task')}/metrics",
        "json",
    )
    scored = result.model.transform(accounts)
    return scored.selectExpr(
        "account_id",
        f"'{task}' AS task",
        f"{target} AS actual",
        "is_test",
        "prediction",
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier for the latest payment status and return test accuracy and weighted precision, recall and F1."""
    accounts = split.mark_test_rows(load(spark, data_dir, ACCOUNTS), ["account_id"])
    target, *features = STATUS_COLS
    train_df = accounts.filter("NOT is_test")
    test_df = accounts.filter("is_test")
    return tasks.train_for_task(
        "classification", train_df, test_df, features, target
    ).metrics


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = Config(),
) -> DataFrame:
    """Train and save the configured classifiers, and return test metrics for each and their soft-voting ensemble."""
    output_path = output_dir or new_checkpoint_path(spark, "comparison")
    samples = split.mark_test_rows(
        load_labelled_samples(spark, data_dir), ["sample_id"]
    )
    models = ModelSetLearner(model_specs(config), SAMPLE_FEATURES, "target").fit(
        samples.filter("NOT is_test")
    )
    models, metrics = compare(models, samples.filter("is_test"), "target")
    save_model(models, f"{output_path}/models")
    write_failures(spark, models.failures, f"{output_path}/failed_models")
    return metrics.drop("weighted_precision", "weighted_recall", "weighted_f1")


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = Config(),
) -> DataFrame:
    """Compute test, cross-validation and validation metrics for each configured credit default classifier."""
    accounts = load(spark, data_dir, ACCOUNTS)
    output_path = output_dir or new_checkpoint_path(spark, "evaluation")
    return Evaluation.from_config(config).run(
        accounts, ACCOUNT_FEATURES, ACCOUNT_LABEL_COL, "account_id", output_path
    )


def train_custom_estimator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `compare_models` with custom estimators configured by class name alongside a built-in classifier."""
    return compare_models(
        spark, data_dir, output_dir, Config({"model": {"models_to_try": CUSTOM_MODELS}})
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled account's out-of-fold default probability, with per-fold and overall accuracy."""
    trainer = ModelTrainer(
        ModelSpec(LOGISTIC_REGRESSION, {"standardize": True}),
        ACCOUNT_FEATURES,
        ACCOUNT_LABEL_COL,
    )
    result = validation.cross_validate(
        trainer, load(spark, data_dir, ACCOUNTS), ["account_id"]
    )
    return result.scores.selectExpr(
        "account_id",
        f"{ACCOUNT_LABEL_COL} AS actual",
        "fold",
        "probability",
        f"{sql.literal_at(result.fold_accuracies, 'fold')} AS fold_accuracy",
        *(f"{sql.literal(value)} AS {name}" for name, value in result.metrics.items()),
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic regression accuracy on the samples at different training set sizes."""
    trainer = ModelTrainer(ModelSpec(LOGISTIC_REGRESSION), SAMPLE_FEATURES, "target")
    return validation.learning_curve(
        trainer, load_labelled_samples(spark, data_dir), ["sample_id"]
    )


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = FOREST_TUNING_CONFIG,
) -> DataFrame:
    """Return 5-fold CV accuracies over the random forest parameter grid, refitting and saving the best model."""
    trainer = ModelTrainer(ModelSpec("random_forest"), SAMPLE_FEATURES, "target")
    param_grid = config.require("model.hyperparameter_tuning.grids.random_forest")
    search = tuning.grid_search(
        trainer, load_labelled_samples(spark, data_dir), ["sample_id"], param_grid
    )
    save_model(
        {"settings": search.best_settings, "model": search.best_model},
        output_dir or new_checkpoint_path(spark, "grid"),
    )
    rows = [
        (
            params["numTrees"],
            params["maxDepth"],
            cv_result.accuracies,
            cv_result.mean,
            cv_result.std,
            params == search.best_settings,
        )
        for params, cv_result in search.candidates
    ]
    schema = "n_trees int, max_depth int, fold_accuracies array<double>, cv_mean double, cv_std double, is_best boolean"
    return local_table(spark, rows, schema)


def budgeted_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a random forest by successive halving, increasing the tree count at each stage, and return all trials.

    The best model is refitted on all labelled samples and saved.
    """
    trainer = ModelTrainer(ModelSpec("random_forest"), SAMPLE_FEATURES, "target")
    search_space = {
        "maxDepth": [3, 5, 7, 9],
        "minInstancesPerNode": [1, 10, 50],
        "featureSubsetStrategy": ["sqrt", "0.5"],
    }
    stages = [{"numTrees": n_trees} for n_trees in (4, 12, 36)]
    search = tuning.successive_halving_search(
        trainer,
        load_labelled_samples(spark, data_dir),
        ["sample_id"],
        search_space,
        stages,
    )
    best_result = {"settings": search.best.settings, "model": search.best_model}
    save_model(best_result, output_dir or new_checkpoint_path(spark, "search"))
    rows = [
        (
            trial_number,
            trial.candidate,
            trial.stage,
            json.dumps(trial.settings),
            trial.accuracy,
            trial is search.best,
        )
        for trial_number, trial in enumerate(search.trials, start=1)
    ]
    schema = "trial int, candidate int, stage int, settings string, validation_accuracy double, is_best boolean"
    return local_table(spark, rows, schema)


def bag_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled account's default probabilities from 10 bagged logistic regressions, and their mean."""
    accounts = split.mark_test_rows(
        drop_unlabelled(load(spark, data_dir, ACCOUNTS), ACCOUNT_LABEL_COL),
        ["account_id"],
    )
    pipeline = PipelineBuilder(accounts.filter("NOT is_test"))
    pipeline.add(Imputer(mean=ACCOUNT_FEATURES, fallback=0.0))
    pipeline.add(Scaler(ACCOUNT_FEATURES))
    ensemble = Bagging(
        ModelSpec(LOGISTIC_REGRESSION),
        ACCOUNT_FEATURES,
        ACCOUNT_LABEL_COL,
        ["account_id"],
    ).fit(pipeline.data)
    return ensemble.score_each(pipeline.model.transform(accounts)).select(
        "account_id",
        col(ACCOUNT_LABEL_COL).alias("actual"),
        "is_test",
        array(*map(probability_column, ensemble.models)).alias("member_probabilities"),
        col("p_ensemble").alias("probability"),
        predicted_class("p_ensemble").alias("prediction"),
    )


def stack_models(
    spark: SparkSession, data_dir: str, config: Config = Config()
) -> DataFrame:
    """Return three base classifiers' out-of-sample probabilities and the stacked probability per labelled sample."""
    samples = split.mark_test_rows(
        load_labelled_samples(spark, data_dir), ["sample_id"]
    )
    stacking = Stacking(model_specs(config), SAMPLE_FEATURES, "target", ["sample_id"])
    ensemble, oof_scores = stacking.fit_with_scores(samples.filter("NOT is_test"))
    train_scored = ensemble.combiner.transform(oof_scores).withColumn(
        "is_test", lit(False)
    )
    scored = train_scored.unionByName(
        ensemble.transform(samples.filter("is_test")).select(train_scored.columns)
    )
    return scored.withColumnsRenamed(PROBABILITY_NAMES).selectExpr(
        "sample_id",
        "CAST(target AS INT) AS actual",
        "is_test",
        *PROBABILITY_NAMES.values(),
        "probability AS p_stacked",
    )
