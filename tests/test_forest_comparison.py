"""Test that a saved and reloaded large forest uses array-based scoring for model comparison."""

from dataclasses import replace

from tabkiln.models.ensembles import ModelSet, ModelSetLearner, compare
from tabkiln.sources.store import load_model, save_model
from tests.test_large_forests import FEATURES, FOREST, track_scored_rows, table


def test_reloaded_forest_scores_each_row_once_and_matches_mllib_metrics(
    spark, tmp_path
):
    save_model(
        ModelSetLearner([FOREST], FEATURES, "y").fit(table(spark, 100)), str(tmp_path)
    )
    models = load_model(spark, str(tmp_path))
    test_df = table(spark, 140).filter("id >= 100")
    forest = models.models[FOREST.name]
    row_counter = track_scored_rows(spark, forest)
    mllib_models = ModelSet({FOREST.name: replace(forest, as_arrays=False)})
    assert (
        compare(models, test_df, "y")[1].collect()
        == compare(mllib_models, test_df, "y")[1].collect()
    )
    assert row_counter.value == 40
