"""Tests for the distributed primitives, forcing code paths that only large or skewed tables reach."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from tabkiln.operators.impute import Imputer
from tabkiln.operators.isolation import IsolationForest
from tabkiln.primitives import sampling
from tabkiln.primitives.batches import local_table
from tabkiln.primitives.inversions import count_discordant_pairs
from tabkiln.primitives.lookups import Lookup
from tabkiln.primitives.quantiles import quantiles
from tabkiln.primitives.running import running_totals
from tabkiln.primitives.sampling import sample_rows, shuffle_rows
from tabkiln.primitives.summaries import (
    column_modes,
    capped_distinct_counts,
    require_classes,
    summarise,
)
from tests.support import assert_close, assert_same_rows, to_pandas, get_executed_plan

QUANTILE_LEVELS = [0, 0.01, 0.25, 0.5, 0.9, 1]


def rows_per_partition(df):
    return [n for _, n in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_quantiles_match_numpy_for_arbitrary_floats(spark, values):
    actual = quantiles(
        local_table(spark, zip(values), "x double"), ["x"], QUANTILE_LEVELS
    )["x"]
    assert_close(
        actual, np.quantile(values, QUANTILE_LEVELS), atol=1e-12 * np.abs(values).max()
    )


def test_quantiles_converge_on_tightly_clustered_and_skewed_values(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "nested": 1000 + rng.random(9000) * 10.0 ** rng.integers(-12, 1, 9000),
            "hot": np.where(rng.random(9000) < 0.4, 0.3, rng.normal(size=9000)),
            "empty": np.nan,
        }
    )
    actual = quantiles(spark.createDataFrame(pdf), list(pdf), QUANTILE_LEVELS)
    np.testing.assert_allclose(
        pd.DataFrame(actual, dtype=float), pdf.quantile(QUANTILE_LEVELS), rtol=3e-16
    )


def test_median_imputation_has_microsecond_precision_for_all_temporal_types(spark):
    rows = [
        (
            datetime(9000, 1, 1, 0, 0, 0, 1),
            datetime(1969, 12, 31, 23, 59, 59, 999997),
            date(2024, 3, 9),
        ),
        (datetime(9000, 1, 1, 0, 0, 0, 4), datetime(1970, 1, 1), date(2024, 3, 12)),
        (None, None, None),
    ]
    df = local_table(spark, rows, "far timestamp_ntz, zoned timestamp, day date")
    imputed_df = Imputer(instant=df.columns).fit(df).transform(df.where("day IS NULL"))
    expected = datetime(9000, 1, 1, 0, 0, 0, 2), -2, date(2024, 3, 10)
    assert (
        tuple(imputed_df.selectExpr("far", "unix_micros(zoned)", "day").first())
        == expected
    )


def test_column_modes_break_ties_by_smallest_value_in_native_type(spark):
    rows = [
        (10, "b", True, None),
        (9, "a", False, None),
        (None, None, None, None),
        (None, None, None, float("nan")),
    ]
    df = local_table(spark, rows, "n int, s string, b boolean, x double")
    assert column_modes(df, df.columns) == {"n": "9", "s": "a", "b": "false", "x": None}


def test_variance_is_numerically_stable_with_large_offset(spark):
    summary = summarise(
        spark.range(0, 5000, 1, 3).selectExpr("5e12 + id * id % 1009 AS x"), ["x"]
    )["x"]
    assert summary.variance == pytest.approx(
        (np.arange(5000) ** 2 % 1009).var(), rel=1e-13
    )


def test_capped_distinct_counts(spark):
    df = spark.range(5000).selectExpr(
        "id", "id % 10 AS ten", "id % 11 AS eleven", "CAST(NULL AS STRING) AS empty"
    )
    assert capped_distinct_counts(df, df.columns, 10) == {
        "id": 11,
        "ten": 10,
        "eleven": 11,
        "empty": 0,
    }
    with pytest.raises(ValueError, match="too many for a class label"):
        require_classes(df, "id")


def test_running_totals_accumulate_across_range_partitions(spark, fixed_partitions):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 50 = 0 THEN 'rare' WHEN id % 3 > 0 THEN 'hot' END AS g"
    )
    result = to_pandas(
        running_totals(df.withColumn("n", col("id") % 7), ["g"], [desc("id")], ["n"])
    )
    result = result.sort_values("id", ascending=False)
    groups = result.groupby("g", dropna=False).n
    assert len(result) == 3000
    assert_close(
        [result.n_running, result.n_total], [groups.cumsum(), groups.transform("sum")]
    )


def test_small_lookup_uses_broadcast_join(spark):
    lookup = Lookup.measure(
        spark.range(100).selectExpr("id AS key", "id * 2 AS doubled")
    )
    assert "BroadcastHashJoin" in get_executed_plan(lookup.attach(spark.range(5), "id"))


@pytest.mark.parametrize("hot_key", ["7", "-1", "NULL"])
def test_large_lookup_distributes_skewed_join_key_across_partitions(
    spark, no_broadcast, fixed_partitions, hot_key
):
    skewed_df = spark.range(0, 300_000, 1, 16).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k"
    )
    lookup = Lookup.measure(
        spark.range(300_000).selectExpr("id AS key", "id * 2 AS doubled")
    )
    joined_df = lookup.expecting(skewed_df, "k").attach(skewed_df, "k")
    sizes = rows_per_partition(joined_df.where("doubled <=> IF(k >= 0, k * 2, NULL)"))
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert sum(sizes) == 300_000 and max(sizes) < 100_000


def test_shuffle_is_independent_of_partitioning_and_distributes_duplicates(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, NULL, id) AS x", "0.1D AS y")
    first_df = shuffle_rows(df, ["x", "y"], seed=1)
    second_df = shuffle_rows(
        df.repartition(5).withColumn("y", col("y") + 1e-16), ["x", "y"], seed=1
    )
    assert to_pandas(first_df).x.equals(to_pandas(second_df).x)
    assert_same_rows(to_pandas(first_df), to_pandas(df))
    sizes = rows_per_partition(first_df)
    assert len(sizes) == 4 and max(sizes) < 10_000


def test_sampling_is_independent_of_partitioning(spark):
    samples = [
        sample_rows(spark.range(0, 5000, 1, partitions), 50, ["id"], seed=1).collect()
        for partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert sample_rows(spark.range(3), 50, ["id"], seed=1).count() == 3


def test_discordant_pair_count_is_exact_with_multilevel_partitioning(spark):
    rng = np.random.default_rng(0)
    points = pd.DataFrame(
        rng.integers([0, 0, 0, 1], [2, 40, 40, 9], (900, 4)),
        columns=["series", "x", "y", "n"],
    )
    points.loc[::3, "x"] = 5
    points = points.drop_duplicates(["series", "x", "y"])
    df = local_table(
        spark,
        points.itertuples(index=False),
        "series int, x double, y double, n bigint",
    )
    actual = count_discordant_pairs(df, largest_strip=30)
    for series, group in points.groupby("series"):
        x, y, n = group[["x", "y", "n"]].to_numpy().T
        assert actual[series] == n @ ((x[:, None] < x) & (y[:, None] > y)) @ n


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(1500, 4)).round(1) * [1, 5, 1, 0.2] + [0, 0, 1e6, 0]
    values[::3] = values[0]
    return pd.DataFrame(
        np.where(rng.random(values.shape) < 0.1, np.nan, values), columns=list("abcd")
    )


def test_running_totals_and_shuffle_rows_avoid_extra_exchanges(spark, monkeypatch):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS x", "id % 2 AS g"
    )
    assert "Exchange" not in get_executed_plan(
        running_totals(df, ["g"], [col("id")], ["x"])
    )
    monkeypatch.setattr(sampling, "materialize", lambda input_df: input_df)
    assert get_executed_plan(shuffle_rows(df, ["id"], seed=1)).count("Exchange") == 1


def test_subsampled_isolation_forest_is_independent_of_partitioning(spark):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "IF(id % 3 = 0, 0, sqrt(id)) AS x", "IF(id % 3 = 0, 0, id % 97) AS y"
    )
    first, second = (
        IsolationForest(["x", "y"], trees=5).fit(train_df)
        for train_df in (df, df.repartition(3))
    )
    assert (
        np.array_equal(first.forest.threshold, second.forest.threshold)
        and first.threshold == second.threshold
    )
    assert not first.transform(df).where("x = 0").first().is_anomaly
