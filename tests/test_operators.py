"""Unit tests for individual operators, using inputs small enough to verify by hand."""

import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from tabkiln.functions.kinds import feature_columns
from tabkiln.operators import charts, profile
from tabkiln.operators.convert import LabelBinarizer, TypeDowncaster
from tabkiln.operators.derive import TextCleaner, PolynomialFeatures, SquaredFeatures
from tabkiln.operators.encode import (
    AutoEncoder,
    OneHotEncoder,
    OrdinalEncoder,
    TargetEncoder,
)
from tabkiln.operators.impute import Imputer
from tabkiln.operators.isolation import IsolationForest
from tabkiln.operators.outliers import IqrOutlierReplacer
from tabkiln.operators.roles import infer_roles
from tabkiln.operators.scale import Scaler
from tabkiln.operators.select import VarianceSelector
from tabkiln.primitives.batches import local_table
from tests.support import assert_close, to_pandas, column


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with `id` and `x` columns."""
    return lambda values, dtype="bigint": local_table(
        spark, enumerate(values), f"id bigint, x {dtype}"
    )


def fit_transform_column(step, train_df, test_df=None):
    return column(
        step.fit(train_df).transform(train_df if test_df is None else test_df), "x"
    )


@pytest.mark.parametrize(
    ("step", "values", "expected"),
    [
        (Scaler(["x"]), [1, 2, 3, 10], np.array([-3, -2, -1, 6]) / math.sqrt(12.5)),
        (Scaler(["x"], "minmax"), [1, 2, None, 11], [0, 0.1, None, 1]),
        (Scaler(["x"], "robust"), [1, 2, 3, 10], [-0.5, -1 / 6, 1 / 6, 2.5]),
        (Scaler(["x"], "minmax"), [7, 7, 7], [0, 0, 0]),
        (IqrOutlierReplacer(["x"]), [1, 2, 3, 10], [1, 2, 3, 2.5]),
        (IqrOutlierReplacer(["x"]), [5, 5, 5, 5, 6], [5, 5, 5, 5, 5]),
        (Imputer(mean=["x"]), [1, 2, None], [1, 2, 1.5]),
        (Imputer(median=["x"], fallback=0.0), [None, None], [0, 0]),
    ],
    ids=str,
)
def test_operators_match_hand_computed_values(table, step, values, expected):
    assert_close(fit_transform_column(step, table(values)), expected)


def test_imputing_constant_column_preserves_zero_variance(spark):
    df = spark.range(0, 301, 1, 7).selectExpr(
        "id", "IF(id % 9 = 0, NULL, 0.1D * 0.1D) AS x"
    )
    assert (
        fit_transform_column(Scaler(["x"]), Imputer(mean=["x"]).fit(df).transform(df))
        == [0] * 301
    )


def test_unknown_scaling_method_is_rejected(table):
    with pytest.raises(ValueError, match="scaling method 'log'"):
        Scaler(["x"], "log").fit(table([1]))


def test_variance_selector_uses_population_variance_and_warns_on_empty_selection(
    table, caplog
):
    df = table([1, 2, 3, 10])
    with caplog.at_level(logging.WARNING):
        assert VarianceSelector(["x"], threshold=14).fit(df).transform(df).columns == [
            "id"
        ]
    assert "keeps none" in caplog.text


def test_ordinal_encoder_orders_by_code_point(table):
    values = ["Brand#1", "Brand#2", "Brand#10", None, "a", "\U0001f4b3", "\uff5e"]
    assert fit_transform_column(OrdinalEncoder(["x"]), table(values, "string")) == [
        0,
        2,
        1,
        3,
        4,
        6,
        5,
    ]


@pytest.mark.parametrize("size", [3, 200])
def test_ordinal_encoder_rejects_unseen_categories_unless_allowed(table, size):
    train_df = table(map(str, range(size)), "string")
    test_df = table(["0", "new"], "string")
    assert fit_transform_column(
        OrdinalEncoder(["x"], allow_unseen=True), train_df, test_df
    ) == [0, -1]
    with pytest.raises(SparkRuntimeException, match="not seen in training: new"):
        fit_transform_column(OrdinalEncoder(["x"]), train_df, test_df)


def test_one_hot_encoder_replaces_input_column_and_resolves_case_collisions(table):
    encoder = OneHotEncoder(["x"]).fit(table(["web", "WEB", "a.b", None], "string"))
    result = encoder.transform(table(["web", "unseen", None], "string"))
    assert result.columns == ["id", "x_WEB", "x_a.b", "x_web_2", "x_null"]
    assert sorted(map(tuple, result.collect())) == [
        (0, 0, 0, 1, 0),
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 1),
    ]
    with pytest.raises(ValueError, match="over 2 values"):
        OneHotEncoder(["x"], max_values=2).fit(table("abc", "string"))


def test_auto_encoder_switches_to_ordinal_above_ten_categories(table):
    ten_values_df = table("abcdefghij", "string")
    eleven_values_df = table("abcdefghijk", "string")
    assert (
        len(AutoEncoder(["x"]).fit(ten_values_df).transform(eleven_values_df).columns)
        == 1 + 10
    )
    assert fit_transform_column(AutoEncoder(["x"]), eleven_values_df) == list(range(11))


def test_target_encoder_transforms_unlabeled_data(spark, table):
    train_df = local_table(
        spark, [("a", 1), ("a", 0), ("b", 1), ("b", None), (None, 1)], "x string, y int"
    )
    assert fit_transform_column(
        TargetEncoder(["x"], "y"), train_df, table(["a", "b", "c", None], "string")
    ) == [0.5, 1, 0.75, 0.75]


def test_text_cleaning_is_unicode_aware(table):
    # The sample texts and URL are synthetic.
    texts = [
        "Visit HTTPS://a.b/c NOW!",
        "Café № 5, a_b ½",
        None,
        "İ\u00a0ΟΔΟΣ",
        "http x",
    ]
    cleaned = column(TextCleaner(["x"]).transform(table(texts, "string")), "x")
    assert cleaned == ["visit now", "café 5 a_b ½", "", "i οδος", "http x"]


def test_squared_features_do_not_overflow(table):
    assert column(
        SquaredFeatures(["x"]).transform(table([3, 2**40])), "x_squared"
    ) == [9, 2**80]


def test_polynomial_feature_names_and_order(spark):
    df = local_table(spark, [(2, 5)], "a int, b int")
    assert PolynomialFeatures(["a", "b"]).transform(df).first().asDict() == {
        "a": 2,
        "b": 5,
        "a^2": 4,
        "a b": 10,
        "b^2": 25,
    }
    cubic = PolynomialFeatures(["a", "b"], degree=3, min_degree=0, array_col="terms")
    assert cubic.term_names() == [
        "1",
        "a",
        "b",
        "a^2",
        "a b",
        "b^2",
        "a^3",
        "a^2 b",
        "a b^2",
        "b^3",
    ]
    assert cubic.transform(df).first().terms == [1, 2, 5, 4, 10, 25, 8, 20, 50, 125]


def test_isolation_forest_flags_injected_outliers_in_new_data(table):
    detector = IsolationForest(["x"]).fit(
        table(np.random.default_rng(0).normal(size=500), "double")
    )
    assert column(
        detector.transform(table([0.1, 9.0, -9.0], "double")), "is_anomaly"
    ) == [False, True, True]


def test_labels_are_binarized_only_with_exactly_two_classes(table):
    assert fit_transform_column(LabelBinarizer("x"), table([10, 9, None])) == [
        1,
        0,
        None,
    ]
    assert fit_transform_column(LabelBinarizer("x"), table([3, 4, 5])) == [3, 4, 5]


@pytest.mark.parametrize(
    ("values", "narrow"),
    [
        ([-128, 127], "tinyint"),
        ([0, 128], "smallint"),
        ([2**31], "bigint"),
        ([None], "bigint"),
    ],
)
def test_integer_downcast_bounds_are_inclusive(table, values, narrow):
    assert TypeDowncaster(["x"]).fit(table(values)).types == {"x": narrow}


def test_explicit_roles_override_inference_and_features_exclude_ids_and_label(spark):
    df = local_table(
        spark,
        [(1, 2, 3, 0, [1])],
        "row_key int, pay_0 int, width int, churn int, tags array<int>",
    )
    assert list(infer_roles(df).values()) == ["id", "target", "id", "binary", "other"]
    overrides = {"churn": "target", "width": "numeric"}
    assert list(infer_roles(df, overrides).values()) == [
        "id",
        "numeric",
        "numeric",
        "target",
        "other",
    ]
    assert feature_columns(df, "churn", ["row_key"]) == ["pay_0", "width"]


def test_profile_accepts_nested_columns_and_type_summary_reports_source(spark):
    df = spark.range(3).selectExpr("id", "IF(id = 0, NULL, map('a', id)) AS tags")
    assert tuple(profile.column_profile(df).collect()[1])[:5] == (
        "tags",
        "other",
        2,
        1,
        None,
    )
    type_summary = profile.summarise_column_types({"original": df}).collect()
    assert type_summary == [
        ("original", "numeric", 1, ["id"], 0, 3),
        ("original", "text", 0, [], 0, 3),
    ]


def test_time_series_supports_sub_daily_granularity(spark):
    timestamps = [
        "2024-03-10 02:59:59.999999",
        "2024-03-10 02:00:00",
        None,
        "2024-03-10 03:00:00",
    ]
    df = local_table(
        spark,
        zip(range(4), timestamps, [1.0, 3.0, 5.0, math.nan]),
        "id int, t string, v double",
    )
    df = df.withColumn("t", df.t.cast("timestamp_ntz"))
    assert column(
        charts.series_points(df, "t", "id", ["v"]), "v", order="point_no"
    ) == [3, 1, None]
    hourly = charts.interval_series(df, "t", ["v"], "1 hour").selectExpr(
        "string(start)", "n_rows", "mean_value"
    )
    assert sorted(hourly.collect()) == [
        ("2024-03-10 02:00:00", 2, 2.0),
        ("2024-03-10 03:00:00", 1, None),
    ]


def test_response_surface_recovers_cubic_and_is_empty_when_rank_deficient(spark):
    df = spark.range(400).selectExpr("1e4 + id % 20 AS x", "id div 20 AS y")
    df = df.selectExpr("x", "y", "2 + pow(x - 1e4, 2) * y - pow(y, 3) AS z")
    grid = to_pandas(charts.response_surface(df, "x", "y", "z"))
    assert_close(grid.z, 2 + (grid.x - 1e4) ** 2 * grid.y - grid.y**3, 1e-7)
    assert charts.response_surface(df.where("y < 3"), "x", "y", "z").isEmpty()


def test_missing_map_is_exact_across_full_bigint_range(spark):
    df = local_table(
        spark, [(-(2**63), None), (0, 1), (2**63 - 1, 1)], "id bigint, x int"
    )
    assert {
        row.bucket: row.n_missing for row in charts.missing_map(df, "id").collect()
    } == {0: 1, 50: 0, 99: 0}
