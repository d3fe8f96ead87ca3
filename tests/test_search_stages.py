"""Tests that all stages of a hyperparameter search reuse one shuffled copy of the training data."""

from unittest.mock import Mock

from tabkiln.models import training
from tabkiln.models.tuning import successive_halving_search


def test_rows_are_shuffled_once_for_all_stages_and_once_for_refit(spark, monkeypatch):
    monkeypatch.setattr(training, "shuffle_rows", Mock(wraps=training.shuffle_rows))
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "id % 11 AS x", "CAST(id % 11 + id % 7 > 8 AS INT) AS y"
    )
    trainer = training.ModelTrainer(training.ModelSpec("random_forest"), ["x"], "y")
    search = successive_halving_search(
        trainer, df, ["id"], {"maxDepth": [1]}, [{"numTrees": 2}, {"numTrees": 3}]
    )
    assert [trial.settings["numTrees"] for trial in search.trials] == [2, 3]
    assert training.shuffle_rows.call_count == 2
