"""Load externally trained classifiers from tables of weights and tree nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabkiln.models.ensembles import ModelSet
from tabkiln.models.forest import Forest, Tree
from tabkiln.models.scorers import LinearScorer, Scorer, TreeScorer
from tabkiln.models.training import LOGISTIC_REGRESSION, STANDARD_CLASSIFIERS
from tabkiln.operators.base import validate_choice
from tabkiln.runtime import run_concurrently

NODE_COLUMNS = (
    "split_feature",
    "threshold",
    "left_child",
    "right_child",
    "node_value",
    "cover",
    "impurity",
)


def models_from_tables(
    models_df: DataFrame,
    trees_df: DataFrame,
    features: Sequence[str],
    model_names: Sequence[str] = STANDARD_CLASSIFIERS,
) -> ModelSet:
    """Build the named models on the driver. Their size depends on their hyperparameters, not on the data they score.

    `models_df` has `model_name`, `intercept`, `weights` and `fill_values`. `trees_df` has `tree_id`, `model_name` and
    one array per node attribute. 'random_forest' averages its leaf values, 'gradient_boosting' adds them to its
    intercept as log-odds, and 'logistic_regression' does the same with the weighted features.
    """
    is_requested = col("model_name").isin(list(model_names))
    model_rows, tree_rows = run_concurrently(
        models_df.filter(is_requested).collect, trees_df.filter(is_requested).collect
    )
    rows_by_name = {model_row.model_name: model_row for model_row in model_rows}
    tree_rows.sort(key=lambda row: row.tree_id)

    def build_scorer(name: str) -> Scorer:
        validate_choice("stored model", name, tuple(rows_by_name))
        model_row = rows_by_name[name]
        if name == LOGISTIC_REGRESSION:
            return LinearScorer(
                list(features),
                model_row.fill_values,
                model_row.weights,
                model_row.intercept,
            )
        trees = [
            Tree(*(row[column] for column in NODE_COLUMNS))
            for row in tree_rows
            if row.model_name == name
        ]
        forest = (
            Forest.of(trees, averaged=True)
            if name == "random_forest"
            else Forest.of(trees, offset=model_row.intercept)
        )
        return TreeScorer(
            list(features), model_row.fill_values, forest, logistic=not forest.averaged
        )

    return ModelSet({name: build_scorer(name) for name in model_names})
