"""Tests for block-based gradient boosting on large tables, which must produce the same trees as MLlib."""

import pytest
from pyspark.ml.classification import GBTClassifier
from tabkiln.models import training
from tabkiln.models.training import FitRequest, ModelSpec, train_many, try_train_many

COLUMNS = {
    "smooth": "pmod(xxhash64(id, 1), 100000) / 1000D - 50",
    "gappy": "IF(id % 9 = 0, NULL, pmod(xxhash64(id, 2), 700) / 7D)",
    "mostly_zero": "IF(id % 4 = 0, pmod(xxhash64(id, 3), 90) - 30D, 0D)",
    "few_values": "pmod(xxhash64(id, 4), 5) + 1D",
    "constant": "7D",
}
FEATURES = list(COLUMNS)
BOOSTING = ModelSpec(
    "gradient_boosting", {"maxIter": 12, "maxDepth": 3, "stepSize": 0.1}
)


def table(spark, n_rows):
    signal = "smooth + coalesce(gappy, 20) / few_values + mostly_zero"
    label = f"CAST({signal} > pmod(xxhash64(id, 5), 40) AS INT) AS y"
    return spark.range(0, n_rows, 1, 2).selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in COLUMNS.items()), label
    )


def to_mllib_spec(spec):
    return ModelSpec(
        spec.name, spec.settings, "pyspark.ml.classification.GBTClassifier"
    )


@pytest.fixture
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(training, "LARGE_BOOSTING_ROWS", 1)


def test_boosting_applies_extra_params_and_rejects_invalid_values(
    spark, every_table_is_large
):
    param_maps = [
        {"maxIter": 1, "subsamplingRate": 0.5},
        {"stepSize": 2.0},
        {"maxDepth": 99},
    ]
    requests = [FitRequest(BOOSTING.with_settings(params)) for params in param_maps]
    subsampled, *invalid_results = try_train_many(
        table(spark, 200), FEATURES, "y", requests
    )
    assert subsampled.model.getSubsamplingRate() == 0.5
    assert all(isinstance(result, Exception) for result in invalid_results)


@pytest.mark.parametrize(
    "x, y", [("id", "id % 3 / 2"), ("IF(id = 5, double('inf'), id)", "id % 2")]
)
def test_fractional_labels_and_infinite_features_are_rejected(
    spark, every_table_is_large, x, y
):
    df = spark.range(0, 60, 1, 1).selectExpr(f"{x} AS x", f"{y} AS y")
    assert isinstance(
        try_train_many(df, ["x"], "y", [FitRequest(BOOSTING)])[0], Exception
    )
