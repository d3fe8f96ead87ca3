"""Tests for the config-driven jobs and the CLI, using a small synthetic loan dataset."""

import csv
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import yaml

from tabkiln.__main__ import main
from tabkiln.operators.base import lineage
from tabkiln.plans.config import Config
from tabkiln.plans.process import Preprocessor
from tabkiln.sources.files import read_table
from tabkiln.sources.metric_files import read_metrics
from tests.support import assert_close, to_pandas

EXAMPLE = Path(__file__).parents[1] / "examples" / "workflow.yaml"
TARGET = "went bad"


@pytest.fixture(scope="module")
def loans(tmp_path_factory):
    rng = np.random.default_rng(0)
    debt = rng.normal(size=300)
    loans_pdf = pd.DataFrame(
        {
            "debt": debt,
            "arrears": np.where(
                rng.random(300) < 0.1, np.nan, debt * 50 + rng.normal(size=300) * 20
            ),
            "term.years": rng.integers(1, 4, 300),
            "region": rng.choice(["north", "south", "NA"], 300),
            TARGET: np.where(debt + rng.normal(size=300) * 0.5 > 0, "yes", "no"),
        }
    )
    loans_pdf.loc[::40, TARGET] = None
    path = tmp_path_factory.mktemp("loans") / "loans.csv"
    loans_pdf.to_csv(path, index=False)
    return str(path)


@pytest.fixture(scope="module")
def numbered(spark, loans):
    return (
        read_table(spark, loans)
        .selectExpr("monotonically_increasing_id() AS n", "*")
        .checkpoint()
    )


def read_csv_folder(directory, **options):
    return pd.concat([pd.read_csv(path, **options) for path in directory.glob("*.csv")])


def write_job_config(directory, settings):
    (directory / "job.yaml").write_text(yaml.safe_dump(settings))
    return str(directory / "job.yaml")


def test_invalid_config_fails_fast(spark, loans, tmp_path, capsys):
    invalid_configs = {
        "No such file": {
            "data": {
                "input_path": str(tmp_path / "absent.csv"),
                "target_column": TARGET,
            }
        },
        "has no column 'churn'": {
            "data": {"input_path": loans, "target_column": "churn"}
        },
        "does not set data.target_column": {"data": {"input_path": loans}},
        "exactly two classes": {
            "data": {"input_path": loans, "target_column": "term.years"}
        },
        "Unknown setting model.task": {"model": {"task": "regression"}},
        "scaling_method must be one of": {
            "preprocessing": {"scaling_method": "robbust"}
        },
        "not empty": {
            "data": {"input_path": loans, "target_column": TARGET},
            "output": {"results_dir": str(tmp_path)},
        },
    }
    for message, settings in invalid_configs.items():
        assert main(["run", write_job_config(tmp_path, settings)]) == 1
        assert message in capsys.readouterr().err


@pytest.mark.parametrize("thorough", [True, False])
def test_cli_evaluate_writes_metrics(numbered, tmp_path, thorough):
    numbered.write.parquet(str(tmp_path / "loans.parquet"))
    settings = yaml.safe_load(EXAMPLE.with_name("evaluation.yaml").read_text())
    settings["data"] |= {
        "input_path": str(tmp_path / "loans.parquet"),
        "target_column": TARGET,
        "id_column": "n",
    }
    settings["data"]["validation_size"] *= thorough
    settings["model"]["models_to_try"] = ["logistic_regression"]
    settings["model"]["cross_validation"] = {"enabled": thorough, "folds": 3}
    settings["output"]["results_dir"] = str(tmp_path / "results")
    assert main(["evaluate", write_job_config(tmp_path, settings)]) == 0

    row = read_metrics(
        numbered.sparkSession, str(tmp_path / "results" / "metrics")
    ).first()
    assert abs(sum(row.test_counts) - 0.2 * 292) <= 1 and row.roc_auc > 0.85
    if thorough:
        assert (
            len(row.fold_accuracies) == 3 and abs(sum(row.val_counts) - 0.1 * 292) <= 1
        )
    else:
        assert (
            row.cv_mean is row.fold_accuracies is row.val_counts is row.val_f1 is None
        )


@pytest.mark.parametrize(
    ("fill", "encoding"),
    [("median", "frequency"), ("mode", "target"), ("knn", "label")],
)
def test_preprocessor_uses_configured_methods(numbered, fill, encoding):
    disabled_steps = (
        "handle_outliers",
        "feature_selection",
        "scaling",
        "dimensionality_reduction",
    )
    section = {
        "missing_value_strategy": fill,
        "categorical_encoding": encoding,
    } | dict.fromkeys(disabled_steps, False)
    config = Config(
        {"data": {"id_column": "n", "target_column": TARGET}, "preprocessing": section}
    )
    preprocessor = Preprocessor.from_config(config).fit(numbered)
    result = to_pandas(preprocessor.transform(numbered))
    assert preprocessor.features == ["debt", "arrears", "term.years", "region"]
    assert result[preprocessor.features].notna().all(axis=None) and set(
        result[TARGET].dropna()
    ) == {0, 1}
    assert lineage(preprocessor)["region"] == f"encode_{encoding}".replace(
        "label", "rank"
    )


@pytest.mark.slow
def test_cli_analyze_writes_expected_outputs(spark, loans, tmp_path, tmp_path_factory):
    ragged_csv = tmp_path_factory.mktemp("ragged") / "loans 1.csv"
    ragged_csv.write_bytes(
        Path(loans).read_bytes().replace(b",\n", b"\r\n") + b"1,2,3,north,no,EXTRA"
    )
    assert (
        main(
            [
                "analyze",
                "--input",
                str(ragged_csv),
                "--target",
                TARGET,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        tmp_path / "original" / ragged_csv.name
    ).read_bytes() == ragged_csv.read_bytes()
    assert list(pd.read_parquet(tmp_path / "rejected").text) == ["1,2,3,north,no,EXTRA"]

    joined = read_csv_folder(tmp_path / "clean").merge(
        read_csv_folder(tmp_path / "engineered"), on="row_id"
    )
    assert len(joined) == 300 and set(joined.region) == {"north", "south", "missing"}
    assert_close(joined["debt arrears"], joined.debt * joined.arrears)
    assert_close(
        joined.cluster_label,
        joined.filter(like="cluster_distance").to_numpy().argmin(axis=1),
    )

    analysis_dir = tmp_path / "analysis"
    assert (
        len(list(analysis_dir.glob("*/correlations")))
        == len(list(analysis_dir.glob("*/histograms")))
        == 2
    )
    assert list(pd.read_parquet(analysis_dir / "cluster_projection")) == [
        "row_id",
        "cluster_label",
        "pc1",
        "pc2",
    ]
    assert_close(
        pd.read_parquet(analysis_dir / "explained_variance").cumulative_ratio.max(), 1
    )
    assert pd.read_parquet(analysis_dir / "importances").feature[0] == "debt"
