"""Tests for block-based random forest training on large tables, which must produce the same trees as MLlib."""

from dataclasses import asdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tabkiln.models import random_forest, training
from tabkiln.models.ensembles import ModelSet, compare
from tabkiln.models.scorers import TreeScorer
from tabkiln.models.training import (
    FitRequest,
    ModelSpec,
    TrainingSet,
    train,
    train_many,
    try_train_many,
)
from tabkiln.sources.store import load_model, save_model
from tests.test_block_boosting import FEATURES, table

FOREST = ModelSpec("random_forest", {"numTrees": 16, "maxDepth": 10})


def to_mllib_spec(spec):
    return ModelSpec(
        spec.name, spec.settings, "pyspark.ml.classification.RandomForestClassifier"
    )


def assert_same_nodes(forest, expected):
    actual_fields = asdict(forest)
    expected_fields = asdict(expected)
    # MLlib reports an impurity of -1 for a leaf at which no split was possible.
    actual_fields["impurity"][expected_fields["impurity"] == -1] = -1
    np.testing.assert_equal(actual_fields, expected_fields)


def assert_same_trees(model, expected):
    assert isinstance(model, TreeScorer)
    assert_same_nodes(model.forest, expected.kernel().forest)
    np.testing.assert_allclose(model.importances(), expected.importances(), atol=1e-12)


@pytest.fixture
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(training, "LARGE_FOREST_ROWS", 1)


def test_large_table_forest_matches_mllib_without_calling_mllib_fit(
    spark, monkeypatch, tmp_path
):
    train_df = table(spark, 100_000)
    test_df = table(spark, 102_000).filter("id >= 100000")
    copies = {}
    (expected,) = train_many(
        train_df, FEATURES, "y", [FitRequest(to_mllib_spec(FOREST))], copies=copies
    )
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        Mock(side_effect=AssertionError("grown row by row")),
    )
    shallow_request = FitRequest(FOREST.with_settings({"maxDepth": 2}))
    model, truncated = train_many(
        train_df, FEATURES, "y", [FitRequest(FOREST), shallow_request], copies=copies
    )
    assert_same_trees(model, expected)
    assert truncated.forest.depth == 2

    save_model(ModelSet({FOREST.name: model}), str(tmp_path))
    reloaded = load_model(spark, str(tmp_path))
    reference = ModelSet({FOREST.name: expected})
    assert (
        compare(reloaded, test_df, "y")[1].collect()
        == compare(reference, test_df, "y")[1].collect()
    )


@pytest.mark.parametrize(
    "features, size", [(FEATURES, 40), (["few_values", "constant"], 700)]
)
def test_trees_below_max_depth_match_mllib_on_skewed_partitions(
    spark, monkeypatch, every_table_is_large, features, size
):
    monkeypatch.setattr(random_forest, "ROWS_PER_BLOCK", 3)
    df = table(spark, 8).filter("id > 4").union(table(spark, size))
    data = TrainingSet.of(df, features, "y")
    spec = FOREST.with_settings({"numTrees": 40, "seed": -7})
    assert_same_trees(train(spec, data), train(to_mllib_spec(spec), data))


def test_forest_applies_extra_params_and_rejects_invalid_values(
    spark, every_table_is_large
):
    requests = [
        FitRequest(FOREST.with_settings(params))
        for params in ({"minInstancesPerNode": 30}, {"numTrees": 2, "maxDepth": 99})
    ]
    valid_result, invalid_result = try_train_many(
        table(spark, 200), FEATURES, "y", requests
    )
    assert valid_result.model.getMinInstancesPerNode() == 30
    assert isinstance(invalid_result, Exception)


@pytest.mark.parametrize(
    "x, y", [("id", "id % 3 / 2"), ("IF(id = 5, double('inf'), id)", "id % 2")]
)
def test_forest_rejects_fractional_labels_and_infinite_features(
    spark, every_table_is_large, x, y
):
    df = spark.range(0, 60, 1, 1).selectExpr(f"{x} AS x", f"{y} AS y")
    assert isinstance(
        try_train_many(df, ["x"], "y", [FitRequest(FOREST)])[0], Exception
    )
