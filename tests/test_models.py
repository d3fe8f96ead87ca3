"""Tests for model training, evaluation and explanation on small synthetic datasets with a known structure."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tabkiln.models import metrics, tasks
from tabkiln.models.ensembles import Bagging, ModelSetLearner, compare
from tabkiln.models.scorers import LinearScorer
from tabkiln.models.training import LOGISTIC_REGRESSION, ModelTrainer, ModelSpec
from tabkiln.models.tuning import successive_halving_search
from tabkiln.models.validation import cross_validate
from tabkiln.operators.select import RecursiveSelector
from tabkiln.primitives.batches import local_table
from tests import brute_force
from tests.support import assert_close, assert_same_rows, to_pandas, get_executed_plan

FEATURES = ["signal", "step", "noise"]
SMALL_FOREST = ModelSpec("random_forest", {"numTrees": 4, "maxDepth": 4})
LINEAR = dict(
    features=FEATURES, fills=[0.0] * 3, weights=[2.0, -0.5, 0.0], intercept=0.3
)


class DataFrameOnlyScorer(LinearScorer):
    """A model that can only be applied to a DataFrame."""

    def kernel(self):
        return None


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "signal": rng.normal(size=400),
            "step": rng.integers(0, 4, 400),
            "noise": rng.random(400),
        }
    )
    pdf["y"] = (
        rng.random(400) < brute_force.sigmoid(2 * pdf.signal - 0.5 * pdf.step + 0.3)
    ).astype(int)
    pdf.loc[::17, "noise"] = np.nan
    return pdf.rename_axis("id").reset_index()


@pytest.fixture(scope="module")
def df(spark, table):
    schema = "id bigint, signal double, step int, noise double, y int"
    return local_table(spark, table.itertuples(index=False), schema).coalesce(2)


def scores(model, df):
    return to_pandas(model.score(df, "score").orderBy("id")).score


def test_batched_newton_and_mllib_reach_the_same_optimum(df):
    spec = ModelSpec(LOGISTIC_REGRESSION, {"C": 0.2, "standardize": True})
    batched, mllib = (
        ModelTrainer(s, FEATURES, "y").fit(df)
        for s in (spec, spec.with_settings({"maxIter": 200}))
    )
    assert_close(
        [*batched.weights, batched.intercept], [*mllib.weights, mllib.intercept], 1e-5
    )


def test_logistic_regression_handles_separable_collinear_and_large_magnitude_features(
    spark,
):
    train_df = spark.range(200).selectExpr(
        "id", "id * 2 AS twice", "1e9 + id % 7 AS huge", "CAST(id > 120 AS INT) AS y"
    )
    model = ModelTrainer(
        ModelSpec(LOGISTIC_REGRESSION), ["id", "twice", "huge"], "y"
    ).fit(train_df)
    pdf = to_pandas(train_df)
    x = pdf[model.features] - pdf[model.features].mean()
    assert_close(model.weights, brute_force.logistic_weights(x, pdf.y)[:-1], 1e-7)


@pytest.mark.parametrize(
    "spec", [ModelSpec(LOGISTIC_REGRESSION), SMALL_FOREST], ids=lambda spec: spec.name
)
def test_single_class_gives_constant_model_and_non_binary_labels_raise(df, spec):
    assert_close(
        scores(ModelTrainer(spec, FEATURES, "y").fit(df.where("y = 1")), df), 1
    )
    with pytest.raises(ValueError, match="needs labels"):
        ModelTrainer(spec, ["signal"], "step").fit(df)


def test_lookahead_preserves_feature_elimination_order(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.standard_t(2, (60, 3)) @ rng.normal(size=(3, 9))
        + rng.normal(size=(60, 9)) * 0.3
    )
    pdf = pdf.add_prefix("x").assign(y=lambda t: (t.x0 + t.x1 > 0).astype(int))
    x = brute_force.standardize(pdf.drop(columns="y"))
    elimination_order = []
    while x.shape[1] > 1:
        elimination_order.append(
            x.columns[np.abs(brute_force.logistic_weights(x, pdf.y)[:-1]).argmin()]
        )
        x = x.drop(columns=elimination_order[-1])
    rounds = (
        RecursiveSelector(list(pdf)[:-1], "y", keep=1, lookahead=4)
        .fit(spark.createDataFrame(pdf))
        .evidence
    )
    assert [rounds[name] for name in elimination_order] == [
        [round_num] for round_num in range(1, 9)
    ]


def test_forest_is_independent_of_partitioning_and_row_order(df):
    trainer = ModelTrainer(SMALL_FOREST, FEATURES, "y")
    assert_close(
        scores(trainer.fit(df), df),
        scores(trainer.fit(df.repartition(5).sortWithinPartitions("noise")), df),
    )


def test_bagged_trees_differ_from_each_other(df):
    spec = ModelSpec(
        "tree", {"maxDepth": 2}, "pyspark.ml.classification.DecisionTreeClassifier"
    )
    first, second = (
        scores(model, df)
        for model in Bagging(spec, FEATURES, "y", ["id"], 2).fit(df).models.values()
    )
    assert not first.equals(second) and first.corr(second) > 0.6


def test_failed_models_are_skipped_and_ties_select_first_model(df):
    tied_specs = [
        ModelSpec(name, {}, "pyspark.ml.classification.DecisionTreeClassifier")
        for name in ("one", "two")
    ]
    invalid_specs = [
        ModelSpec("crystal_ball"),
        ModelSpec("random_forest", {"maxDepth": 99}),
        ModelSpec("path", {}, "os.sep"),
    ]
    models = ModelSetLearner([*invalid_specs, *tied_specs], FEATURES, "y").fit(df)
    assert list(models.failures) == ["crystal_ball", "random_forest", "path"]
    evaluated_models, _ = compare(models, df, "y")
    assert evaluated_models.best == "one"
    assert_same_rows(
        to_pandas(evaluated_models.predict(df)),
        to_pandas(evaluated_models.predict(df, "ensemble")),
    )
    with pytest.raises(ValueError, match="Unknown model 'three'"):
        evaluated_models.predict(df, "three")


def test_probability_at_threshold_predicts_zero(df):
    assert (
        LinearScorer(["signal"], [0.0], [0.0], 0.0).transform(df).first().prediction
        == 0
    )


def test_weighted_metrics_for_three_classes(spark):
    df = local_table(spark, zip("aaabbc", "aabbda"), "actual string, predicted string")
    expected = [3 / 6, (3 * 2 / 3 + 2 * 1 / 2) / 6, 3 / 6, (3 * 2 / 3 + 2 * 1 / 2) / 6]
    assert_close(metrics.weighted_metrics(df, "actual", "predicted").first(), expected)


def test_cross_validation_reports_validation_set_metrics(df):
    trainer = ModelTrainer(ModelSpec(LOGISTIC_REGRESSION), FEATURES, "y")
    cv_metrics = cross_validate(
        trainer, df.where("id >= 100"), ["id"], validation=df.where("id < 100")
    ).metrics
    assert list(cv_metrics) == ["cv_mean", "cv_std", "val_accuracy", "val_f1"]
    assert (
        min(cv_metrics["cv_mean"], cv_metrics["val_accuracy"], cv_metrics["val_f1"])
        > 0.7
    )


def test_successive_halving_respects_max_trials(df):
    trainer = ModelTrainer(ModelSpec(LOGISTIC_REGRESSION), FEATURES, "y")
    space = {"C": np.logspace(-6, 1, 50).tolist()}
    search = successive_halving_search(
        trainer, df, ["id"], space, [{}, {"standardize": True}], max_trials=20
    )
    assert len(search.trials) == 20 and search.best.settings["C"] > 1e-3


def test_task_is_inferred_from_target(df):
    labeled_df = df.selectExpr(
        "*", "IF(abs(signal) <= 0.5, 'mid', IF(signal < 0, 'low', 'high')) AS band"
    )
    inferred_tasks = [
        tasks.choose_task(labeled_df, target)
        for target in (None, "signal", "step", "band")
    ]
    assert inferred_tasks == [
        "clustering",
        "regression",
        "classification",
        "classification",
    ]
    train_df = labeled_df.where("id >= 100")
    test_df = labeled_df.where("id < 100")
    assert (
        tasks.train_for_task("classification", train_df, test_df, FEATURES, "band")
        .metrics.first()
        .accuracy
        > 0.9
    )
    assert (
        tasks.train_for_task("clustering", train_df, test_df, FEATURES)
        .metrics.first()
        .silhouette
        > 0.3
    )


def test_boosting_step_scales_residuals_by_learning_rate(df, table):
    model = ModelTrainer(
        ModelSpec("boosted_regressor", {"maxIter": 2}), ["signal", "step"], "y"
    ).fit(df)
    forest = model.kernel().forest
    x = table[["signal", "step"]].to_numpy()
    first, second = (
        replace(forest, roots=forest.roots[[tree_idx]]).predict(x)
        for tree_idx in (0, 1)
    )
    assert np.abs(second).max() > 0.001
    assert_close(second, 0.1 * (table.y - first).groupby(second).transform("mean"))


def test_out_of_fold_scoring_uses_single_file_scan(spark, df, tmp_path):
    df.write.parquet(str(tmp_path / "rows"))
    parquet_df = spark.read.parquet(str(tmp_path / "rows"))
    result = cross_validate(
        ModelTrainer(ModelSpec(LOGISTIC_REGRESSION), FEATURES, "y"), parquet_df, ["id"]
    )
    assert get_executed_plan(result.scores).count("FileScan") == 1
