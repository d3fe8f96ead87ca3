import json

import numpy as np
import pandas as pd
import pytest

from tabkiln.queries import training
from tabkiln.queries.tables import (
    ACCOUNT_FEATURES,
    ACCOUNTS,
    ACCOUNT_LABEL_COL,
    NOTES,
    PAYMENTS,
    SAMPLE_FEATURES,
    SAMPLES,
    load,
)
from tabkiln.sources.store import load_model
from tests import brute_force
from tests.support import assert_close, assert_fair_holdout, assert_same_rows, to_pandas

BASE_PROBABILITIES = ["p_forest", "p_boosting", "p_logistic"]


def auc(predictions, score_col="probability"):
    return brute_force.auc(predictions.actual, predictions[score_col])


def assert_classified(result, labels):
    assert_same_rows(
        result.iloc[:, :2], labels.dropna().set_axis(result.columns[:2], axis=1)
    )
    assert_fair_holdout(result.is_test)
    assert_close(result.prediction, result.probability > 0.5)


def test_split_is_balanced_and_keeps_duplicates_together(odd):
    result = odd.run(training.train_test_split)
    payments = odd.read(PAYMENTS)
    assert sorted(result.txn_id) == sorted(payments.txn_id)
    distinct = result.drop_duplicates().merge(
        payments.drop_duplicates("txn_id"), validate="1:1"
    )
    for groups in (
        distinct.is_fraud.fillna(-1),
        pd.qcut(distinct.txn_id, 10, labels=False),
    ):
        distinct.is_test.groupby(groups).apply(assert_fair_holdout)


def test_stratified_split_sizes_are_within_one_row_of_target(odd):
    result = odd.run(training.stratified_split, "account_id")
    fractions = pd.Series({"test": 0.2, "validation": 0.1, "train": 0.7})
    assert_close(
        result.label, odd.read(ACCOUNTS, "account_id")[ACCOUNT_LABEL_COL].dropna()
    )
    for _, rows in result.groupby("label"):
        assert_close(
            rows.split.value_counts()[fractions.index], fractions * len(rows), atol=1
        )
    for half in (result.iloc[: len(result) // 2], result.iloc[len(result) // 2 :]):
        assert_close(
            half.split.value_counts(normalize=True)[fractions.index],
            fractions,
            atol=2.5 / np.sqrt(len(half)),
        )


def test_logistic_regression_converges_to_optimum(odd, tmp_path):
    result = odd.run(
        training.train_logistic_regression, "term", output_dir=tmp_path
    ).coefficient
    samples = odd.read(SAMPLES).dropna(subset="target")
    optimum = brute_force.logistic_weights(
        brute_force.impute_mean(samples[SAMPLE_FEATURES]), samples.target
    )
    assert_close(result[[*SAMPLE_FEATURES, "intercept"]], optimum, 2e-6)
    assert load_model(odd.spark, str(tmp_path)).weights == list(result[SAMPLE_FEATURES])


def test_cross_validation_scores_are_out_of_fold(odd):
    result = odd.run(training.cross_validate, "account_id")
    features = odd.read(ACCOUNTS, "account_id").dropna(subset=ACCOUNT_LABEL_COL)[
        ACCOUNT_FEATURES
    ]
    fold_sizes = pd.crosstab(result.actual, result.fold)
    assert (
        list(fold_sizes) == list(range(5)) and (np.ptp(fold_sizes, axis=1) <= 1).all()
    )
    for fold, rows in result.groupby("fold"):
        train_features = features[result.fold != fold]
        x_val = brute_force.standardize(features.loc[rows.index], train_features)
        x_train = brute_force.standardize(train_features)
        expected = brute_force.logistic_probabilities(
            x_train, result.actual[train_features.index], x_val
        )
        assert_close(rows.probability, expected, 1e-5)
        assert_close(
            rows.fold_accuracy, ((rows.probability > 0.5) == rows.actual).mean()
        )
    accuracies = result.groupby("fold").fold_accuracy.first()
    assert_close(
        result[["cv_mean", "cv_std"]].drop_duplicates(),
        [[accuracies.mean(), accuracies.std(ddof=0)]],
    )


def test_learning_curve(odd):
    result = odd.run(training.learning_curve, "train_percent")
    samples = odd.read(SAMPLES).dropna(subset="target")
    assert (
        list(result.index) == [10, 25, 50, 75, 100]
        and result.n_train.is_monotonic_increasing
    )
    assert result.n_train[100] + result.n_test[100] == len(samples)
    assert_close(
        result.n_train / result.n_train[100],
        result.index / 100,
        2 / np.sqrt(len(samples)),
    )
    x = brute_force.impute_mean(samples[SAMPLE_FEATURES])
    overall_accuracy = (
        (brute_force.logistic_probabilities(x, samples.target, x) > 0.5)
        == samples.target
    ).mean()
    deviations = (
        (result[["train_accuracy", "test_accuracy"]] - overall_accuracy)
        .abs()
        .max(axis=1)
    )
    assert (deviations <= 3 / np.sqrt(result[["n_train", "n_test"]].min(axis=1))).all()


def test_bagged_model_is_close_to_single_model(large):
    result = large.run(training.bag_models, "account_id")
    member_probs = np.stack(result.member_probabilities)
    is_train = ~result.is_test
    assert len(np.unique(member_probs.T, axis=0)) == 10
    assert_close(result.probability, member_probs.mean(axis=1))
    features = large.read(ACCOUNTS, "account_id").dropna(subset=ACCOUNT_LABEL_COL)[
        ACCOUNT_FEATURES
    ]
    x = brute_force.standardize(features, features[is_train])
    single_model_probs = brute_force.logistic_probabilities(
        x[is_train], result.actual[is_train], x
    )
    assert np.abs(result.probability - single_model_probs).mean() < 0.02


def test_text_classifier_generalises(large):
    result = large.run(training.train_text_classifier)
    notes = large.read(NOTES)
    assert_classified(
        result,
        notes[["note_id"]].assign(actual=notes.outcome.map({"upheld": 1, "denied": 0})),
    )
    assert 0.72 < auc(result[result.is_test]) < 0.98


def test_auto_task_uses_regression_for_high_cardinality_numeric_target(large, tmp_path):
    result = large.run(training.train_auto_task, "account_id", output_dir=tmp_path)
    test_rows = result[result.is_test]
    mse = ((test_rows.prediction - test_rows.actual) ** 2).mean()
    r_squared = 1 - mse / test_rows.actual.var(ddof=0)
    assert set(result.task) == {"regression"} and 0.15 < r_squared < 0.8
    saved_metrics = json.loads(next((tmp_path / "metrics").glob("*.json")).read_text())
    assert_close([saved_metrics["mse"], saved_metrics["r2"]], [mse, r_squared])


@pytest.mark.slow
def test_multiclass_accuracy_beats_majority_class_baseline(large):
    (metrics,) = large.run(training.weighted_metrics).itertuples()
    assert (
        metrics.accuracy > large.read(ACCOUNTS).pay_0.value_counts(normalize=True).max()
    )
    assert_close(metrics.weighted_recall, metrics.accuracy)


def assert_valid_model_comparison(result, model_names):
    assert list(result.model_name) == model_names
    assert (result.tp + result.fn).nunique() == (result.tn + result.fp).nunique() == 1
    assert_close(
        result.accuracy,
        (result.tp + result.tn) / result[["tp", "fp", "tn", "fn"]].sum(axis=1),
    )
    assert list(result.index[result.is_best]) == [result.accuracy.idxmax()]
    assert result.accuracy.between(0.65, 0.9).all()


def test_comparison_supports_custom_estimator_classes(large):
    model_names = ["decision_tree", "naive_bayes", "logistic_regression", "ensemble"]
    assert_valid_model_comparison(
        large.run(training.train_custom_estimator), model_names
    )


@pytest.mark.slow
def test_comparison_saves_best_model_for_prediction(large, tmp_path):
    result = large.run(training.compare_models, output_dir=tmp_path)
    assert_valid_model_comparison(
        result,
        ["random_forest", "gradient_boosting", "logistic_regression", "ensemble"],
    )
    assert (
        load_model(large.spark, str(tmp_path / "models")).best
        == result.model_name[result.is_best].item()
    )


@pytest.mark.slow
def test_forest_generalises_and_scores_match_after_reload(large, tmp_path):
    result = large.run(training.train_random_forest, output_dir=tmp_path)
    assert_classified(result, large.read(SAMPLES)[["sample_id", "target"]])
    assert 0.78 < auc(result[result.is_test]) < auc(result[~result.is_test])
    rescored = to_pandas(
        load_model(large.spark, str(tmp_path)).transform(
            load(large.spark, str(large.folder), SAMPLES)
        )
    )
    assert_close(
        rescored.set_index("sample_id").probability[result.sample_id],
        result.probability,
    )


@pytest.mark.slow
def test_boosting_is_calibrated_on_imbalanced_labels(large):
    result = large.run(training.train_gradient_boosting)
    assert_classified(result, large.read(PAYMENTS)[["txn_id", "is_fraud"]])
    assert result.drop_duplicates().txn_id.is_unique
    assert 0.7 < auc(result[result.is_test]) < 0.92
    assert abs((result.probability - result.actual)[~result.is_test].mean()) < 0.03


@pytest.mark.slow
def test_grid_search_refits_the_best_candidate(large, tmp_path):
    result = large.run(
        training.grid_search, ["max_depth", "n_trees"], output_dir=tmp_path
    )
    fold_accuracies = np.stack(result.fold_accuracies)
    assert fold_accuracies.shape == (4, 5)
    assert_close(
        result[["cv_mean", "cv_std"]].T,
        [fold_accuracies.mean(axis=1), fold_accuracies.std(axis=1)],
    )
    assert (
        list(result.index[result.is_best]) == [result.cv_mean.idxmax()]
        and 0.71 < result.cv_mean.max() < 0.88
    )
    assert result.cv_mean.idxmax()[0] == 8
    forest = load_model(large.spark, str(tmp_path))["model"].model
    assert (forest.getMaxDepth(), forest.getNumTrees) == result.cv_mean.idxmax()


@pytest.mark.slow
def test_successive_halving_promotes_only_top_candidates(large):
    result = large.run(training.budgeted_search)
    stage_scores = [
        rows.set_index("candidate").validation_accuracy
        for _, rows in result.groupby("stage")
    ]
    assert len(result) <= 100 and len(stage_scores) == 3
    for previous, current in zip(stage_scores, stage_scores[1:]):
        assert previous[current.index].min() >= previous.drop(current.index).max()
    assert (
        result.validation_accuracy[result.is_best].item()
        == stage_scores[-1].max()
        > 0.7
    )


@pytest.mark.slow
def test_stacking_meta_model_is_fitted_on_out_of_fold_probabilities(large):
    result = large.run(training.stack_models, "sample_id")
    train = result[~result.is_test]
    expected = brute_force.logistic_probabilities(
        train[BASE_PROBABILITIES], train.actual, result[BASE_PROBABILITIES]
    )
    assert_close(result.p_stacked, expected, 1e-5)
    assert auc(result[result.is_test], "p_stacked") > 0.78
    assert all(auc(train, score_col) < 0.92 for score_col in BASE_PROBABILITIES)


@pytest.mark.slow
def test_evaluation_metrics_match_confusion_matrices_and_roc_curves(large, tmp_path):
    result = large.run(training.evaluate_models, "model_name", output_dir=tmp_path)
    class_counts = large.read(ACCOUNTS)[ACCOUNT_LABEL_COL].value_counts().sort_index()
    curves, matrices = (
        pd.read_parquet(tmp_path / name)
        for name in ("roc_curves", "confusion_matrices")
    )
    assert (
        sorted(path.stem for path in (tmp_path / "metrics").iterdir())
        == list(result.index)
        and len(result) == 3
    )
    for name, row in result.iterrows():
        test_cm = row.test_counts.reshape(2, 2)
        val_cm = row.val_counts.reshape(2, 2)
        assert_close(
            [test_cm.sum(axis=1), val_cm.sum(axis=1)],
            [0.2 * class_counts, 0.1 * class_counts],
            1,
        )
        assert list(
            matrices[matrices.model_name == name].sort_values(["actual", "predicted"]).n
        ) == list(test_cm.flat)
        f1 = np.average(
            2 * test_cm.diagonal() / (test_cm.sum(axis=0) + test_cm.sum(axis=1)),
            weights=test_cm.sum(axis=1),
        )
        assert_close([row.f1, row.val_accuracy], [f1, val_cm.trace() / val_cm.sum()])
        assert_close(
            [row.cv_mean, row.cv_std],
            [row.fold_accuracies.mean(), row.fold_accuracies.std()],
        )
        curve = curves[curves.model_name == name].sort_values(
            "threshold", ascending=False
        )
        assert_close(row.roc_auc, np.trapezoid([0, *curve.tpr], [0, *curve.fpr]))
        assert 0.8 < row.cv_mean < 0.88 and 0.71 < row.roc_auc < 0.91
        assert row.roc_auc > (test_cm.diagonal() / test_cm.sum(axis=1)).mean() + 0.04
