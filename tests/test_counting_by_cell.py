"""Test that scores and chart counts are computed per grid cell rather than per row."""

from itertools import combinations

import numpy as np
import pandas as pd

from tabkiln.models.forest import LEAF, Forest, Tree
from tabkiln.models.scorers import TreeScorer
from tabkiln.operators.charts import pair_grid
from tabkiln.primitives.summaries import summarise
from tests.support import assert_same_rows, to_pandas, get_executed_plan


def test_forest_with_few_features_scores_each_cell_once(spark):
    stumps = [
        Tree(
            [feature, LEAF, LEAF],
            [2, 0, 0],
            [1, LEAF, LEAF],
            [2, LEAF, LEAF],
            [0, 0, 1],
        )
        for feature in (0, 1)
    ]
    forest = Forest.of(stumps, averaged=True)
    row_counter = spark.sparkContext.accumulator(0)
    original_predict = Forest.of(stumps, averaged=True).predict
    forest.predict = lambda x: row_counter.add(len(x)) or original_predict(x)
    df = spark.range(0, 700, 1, 1).selectExpr("id", "id % 5 AS a", "id % 7 AS b")
    scores = to_pandas(
        TreeScorer(["a", "b"], [0.0, 0.0], forest).score(df, "p")
    ).p.tolist()
    assert scores == [((i % 5 > 2) + (i % 7 > 2)) / 2 for i in range(700)]
    assert row_counter.value == 4


def test_pair_grid_counts_column_pairs_without_explode(spark):
    feature_exprs = [
        "id % 4 AS a",
        "nullif(id % 5, 4) AS b",
        "id % 7 % 4 AS c",
        "CAST(NULL AS DOUBLE) AS d",
    ]
    df = spark.range(0, 300, 1, 2).selectExpr(
        *feature_exprs, "IF(id % 4 = 0, NULL, id % 3) AS y"
    )
    grid = pair_grid(df, summarise(df, list("abcd")), "y", bins=4)
    pdf = to_pandas(df)
    expected = [
        (a, b, *cell, len(labels), np.mean(labels))
        for a, b in combinations("abc", 2)
        for cell, labels in pdf.groupby([a, b]).y
    ]
    assert "Generate" not in get_executed_plan(grid)
    assert_same_rows(to_pandas(grid), pd.DataFrame(expected, columns=grid.columns))
