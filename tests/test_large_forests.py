"""Test that large forests match MLlib's scores without repeatedly traversing MLlib's tree nodes."""

import time
from dataclasses import replace

import pytest

from tabkiln.models import training
from tabkiln.models.scorers import LinearScorer
from tabkiln.models.validation import score_out_of_fold
from tests.support import assert_close, to_pandas

FEATURES = ["a", "b", "c"]
FOREST = training.ModelSpec("random_forest", {"numTrees": 16})


def table(spark, n_rows):
    feature_exprs = [
        f"nullif(pmod(xxhash64(id, '{name}'), 9), 0) * 1D AS {name}"
        for name in FEATURES
    ]
    label = "CAST(coalesce(a + b, 9) + id % 7 > 12 AS INT) AS y"
    return spark.range(0, n_rows, 1, 1).selectExpr(
        "id", "id % 2 AS fold", *feature_exprs, label
    )


def track_scored_rows(spark, model):
    """Patch the model's kernel and return an accumulator that counts the rows it scores."""
    row_counter = spark.sparkContext.accumulator(0)
    original_margin = model.kernel().margin
    model.kernel().margin = lambda x: row_counter.add(len(x)) or original_margin(x)
    return row_counter


@pytest.fixture(scope="module")
def rows(spark):
    return table(spark, 100)


def test_each_row_is_scored_only_by_its_fold_model(spark, rows):
    models = training.ModelTrainer(FOREST, FEATURES, "y").fit_on_samples(
        rows, ["fold != 0", "fold != 1"]
    )
    row_counters = [track_scored_rows(spark, model) for model in models]
    scores = to_pandas(score_out_of_fold(rows, models, "p")).p
    assert [counter.value for counter in row_counters] == [50, 50]
    mllib_models = [replace(model, as_arrays=False) for model in models]
    assert_close(scores, to_pandas(score_out_of_fold(rows, mllib_models, "p")).p)


def test_fits_exceeding_cache_budget_run_sequentially(rows, monkeypatch):
    events = []

    def fake_train(spec, data, seed):
        events.append("start")
        time.sleep(0.2)
        events.append("end")
        return LinearScorer(data.features, data.fills, [1.0] * 3, 0.0)

    monkeypatch.setattr(training, "train", fake_train)
    monkeypatch.setattr(training, "CACHE_BYTES_PER_CORE", 1)
    training.ModelTrainer(FOREST, FEATURES, "y").fit_on_samples(
        rows, ["fold != 0", "fold != 1"]
    )
    assert events == ["start", "end"] * 2
