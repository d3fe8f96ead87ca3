"""Tests for pipeline step invariants: unusual column names, persistence, batch independence and efficient plans."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tabkiln.models.training import LOGISTIC_REGRESSION, ModelTrainer, ModelSpec
from tabkiln.operators import encode, outliers, select
from tabkiln.operators.impute import Imputer
from tabkiln.operators.scale import Scaler
from tabkiln.primitives.batches import local_table
from tabkiln.sources.store import load_model
from tests.support import get_executed_plan

NUMERIC_COLUMNS = ["a b", "a.b", "a`2", "value"]
KIND = "the.kind"
TIME = "paid at"
LABEL = "bad debt?"


def get_step_name(step):
    return type(step).__name__


@pytest.fixture(scope="module")
def df(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    values = np.where(rng.random((60, 4)) < 0.1, np.nan, rng.normal(size=(60, 4)))
    levels = ["x", "X", "it's ${a}", None]
    rows = [
        (
            i,
            *values[i],
            levels[i % 4],
            datetime(2024, 3, 9) + timedelta(hours=7 * i) if i % 9 else None,
            int(i % 3 > 0),
        )
        for i in range(60)
    ]
    schema = "id bigint, a double, b double, c double, d double, e string, f timestamp_ntz, g int"
    path = str(tmp_path_factory.mktemp("steps") / "table")
    local_table(spark, rows, schema).toDF(
        "id", *NUMERIC_COLUMNS, KIND, TIME, LABEL
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


def test_pipeline_with_custom_and_mllib_stages_saves_and_loads(df, tmp_path):
    stages = [
        Imputer(mean=["value"]),
        VectorAssembler(inputCols=["value"], outputCol="vector"),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert (
        loaded_model.transform(df).select("vector").collect()
        == model.transform(df).select("vector").collect()
    )


def test_fitted_steps_preserve_predicate_pushdown_and_column_pruning(df):
    model = Pipeline(
        stages=[Imputer(mean=NUMERIC_COLUMNS), Scaler(NUMERIC_COLUMNS)]
    ).fit(df)
    plan = get_executed_plan(model.transform(df).filter("id > 50").select("value"))
    assert (
        "GreaterThan(id,50)" in plan
        and "ReadSchema: struct<id:bigint,value:double>" in plan
    )


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
