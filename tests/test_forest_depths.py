"""Test that forests differing only in maximum depth share a single fit."""

from unittest.mock import Mock

import pytest

from tabkiln.models import training
from tabkiln.models.tuning import successive_halving_search
from tests.support import assert_close, to_pandas

FEATURES = ["a", "b", "c", "d"]
FOREST = training.ModelSpec("random_forest", {"numTrees": 5})


@pytest.fixture
def rows(spark):
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), 100) * 1D AS {name}" for name in FEATURES
    ]
    return spark.range(0, 400, 1, 1).selectExpr(
        "id", *feature_exprs, "CAST(a + b + id % 60 > 140 AS INT) AS y"
    )


@pytest.fixture
def train(monkeypatch):
    monkeypatch.setattr(training, "train", Mock(wraps=training.train))
    return training.train


def test_truncated_forest_matches_standalone_fit(rows, train):
    requests = [
        training.FitRequest(FOREST.with_settings({"maxDepth": depth}))
        for depth in (3, 6)
    ]
    truncated, _ = training.train_many(rows, FEATURES, "y", requests)
    assert train.call_count == 1
    (standalone,) = training.train_many(rows, FEATURES, "y", requests[:1])
    scores = to_pandas(standalone.score(truncated.score(rows, "cut"), "alone"))
    assert_close(scores.cut, scores.alone)
    assert_close(truncated.importances(), standalone.importances())


def test_invalid_depth_does_not_fail_other_fits(rows):
    requests = [
        training.FitRequest(FOREST.with_settings({"maxDepth": depth}))
        for depth in (2, 99)
    ]
    valid_result, invalid_result = training.try_train_many(
        rows, FEATURES, "y", requests
    )
    assert valid_result.model.getMaxDepth() == 2 and isinstance(
        invalid_result, Exception
    )


def test_successive_halving_evaluates_all_depths_from_one_fit(rows, train):
    search = successive_halving_search(
        training.ModelTrainer(FOREST, FEATURES, "y"),
        rows,
        ["id"],
        {"maxDepth": [1, 2, 4]},
        [{}],
    )
    assert sorted(trial.settings["maxDepth"] for trial in search.trials) == [1, 2, 4]
    fitted_depths = [call.args[0].settings["maxDepth"] for call in train.call_args_list]
    assert fitted_depths == [4, search.best.settings["maxDepth"]]
