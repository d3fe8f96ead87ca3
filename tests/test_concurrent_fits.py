"""Test that large fits run with limited concurrency to avoid evicting each other's cached data."""

import threading
import time

import pytest

from tabkiln.models import training
from tabkiln.models.ensembles import Stacking
from tabkiln.models.scorers import LinearScorer
from tabkiln.models.validation import cross_validate

FOREST = training.ModelSpec("random_forest")


@pytest.fixture
def rows(spark):
    return spark.range(0, 200, 1, 1).selectExpr("id", "id % 11 AS x", "id % 2 AS y")


@pytest.fixture
def fitting_threads(monkeypatch):
    """Stub out training, set a minimal cache budget and record the thread ID of each fit."""
    thread_ids = []

    def fake_train(spec, data, seed):
        thread_ids.append(threading.get_ident())
        time.sleep(0.2)
        return LinearScorer(data.features, data.fills, [1.0], 0.0)

    monkeypatch.setattr(training, "train", fake_train)
    monkeypatch.setattr(training, "CACHE_BYTES_PER_CORE", 1)
    return thread_ids


def test_cross_validation_uses_at_most_two_threads_under_cache_pressure(
    rows, fitting_threads
):
    cross_validate(training.ModelTrainer(FOREST, ["x"], "y"), rows, ["id"])
    assert len(fitting_threads) == 5 and len(set(fitting_threads)) <= 2


def test_stacking_uses_at_most_two_threads_under_cache_pressure(rows, fitting_threads):
    Stacking([FOREST], ["x"], "y", ["id"]).fit(rows)
    assert len(fitting_threads) == 6 and len(set(fitting_threads)) <= 2
