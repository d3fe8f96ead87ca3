"""Test that a block-based boosting model matches MLlib's metrics after being saved and reloaded."""

from tabkiln.models import boosting, training
from tabkiln.models.ensembles import ModelSetLearner, compare
from tabkiln.models.scorers import TreeScorer
from tabkiln.sources.store import load_model, save_model
from tests.test_block_boosting import BOOSTING, FEATURES, to_mllib_spec, table


def test_reloaded_block_boosting_model_matches_mllib_metrics(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "FEWEST_CELLS_PER_TASK", 200_000)
    df = table(spark, 102_000)
    spec = BOOSTING.with_settings({"maxIter": 3})
    train_df = df.filter("id < 100000")
    test_df = df.filter("id >= 100000")
    linear_spec = training.ModelSpec(training.LOGISTIC_REGRESSION)
    save_model(
        ModelSetLearner([spec, linear_spec], FEATURES, "y").fit(train_df), str(tmp_path)
    )
    models = load_model(spark, str(tmp_path))
    expected = ModelSetLearner([to_mllib_spec(spec), linear_spec], FEATURES, "y").fit(
        train_df
    )
    assert isinstance(models.models[spec.name], TreeScorer)
    assert (
        compare(models, test_df, "y")[1].collect()
        == compare(expected, test_df, "y")[1].collect()
    )
