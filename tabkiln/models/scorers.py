"""A common scoring interface for fitted models, whether trained with MLlib or imported from elsewhere."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Model, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabkiln.functions import sql
from tabkiln.functions.numeric import sigmoid
from tabkiln.models.cells import CellTable
from tabkiln.models.forest import Forest, Tree
from tabkiln.operators.base import TransformerStep
from tabkiln.primitives.batches import map_vectors
from tabkiln.sources.filesystem import scratch_folder

DECISION_THRESHOLD = 0.5

# Temporary columns used by MLlib estimators, named to avoid collisions with input columns.
MLLIB_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw_prediction",
}

MLLIB_FORESTS = (
    classification.RandomForestClassificationModel,
    regression.RandomForestRegressionModel,
)
MLLIB_BOOSTED = (classification.GBTClassificationModel, regression.GBTRegressionModel)
MLLIB_SINGLE_TREES = (
    classification.DecisionTreeClassificationModel,
    regression.DecisionTreeRegressionModel,
)


def predicted_class(probability_col: str) -> Column:
    return (sql.col(probability_col) > DECISION_THRESHOLD).cast("int")


@dataclass
class Kernel:
    """A model as a function of a NumPy matrix, for jobs that score many variants of each row inside one task."""

    margin: Callable[[np.ndarray], np.ndarray]
    logistic: bool = False
    forest: Forest | None = None

    def link(self, margin: np.ndarray) -> np.ndarray:
        return (
            1 / (1 + np.exp(np.minimum(-margin, 700)))
            if self.logistic
            else np.array(margin, float)
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.link(self.margin(x))


@dataclass
class Scorer(TransformerStep):
    """A model over numeric `features`. Null and NaN values are imputed with the corresponding entry of `fills`.

    The score is the probability of class 1 if `classifies` is set, and the predicted value otherwise. `transform`
    adds a `prediction` column, plus `probability` for classifiers.
    """

    features: list[str]
    fills: list[float]
    classifies: bool = field(default=True, kw_only=True)

    def inputs(self) -> list[str]:
        """Return a SQL expression for each feature, with missing values imputed."""
        return [
            sql.filled(name, fill_value)
            for name, fill_value in zip(self.features, self.fills)
        ]

    def vector(self) -> Column:
        return expr(sql.array(self.inputs()))

    def filled(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with missing feature values imputed."""
        return sql.with_columns(df, dict(zip(self.features, self.inputs())))

    def kernel(self) -> Kernel | None:
        """Return a NumPy kernel that can run inside a task, or None if the model has none."""
        return None

    def importances(self) -> np.ndarray | None:
        """Return the model's built-in feature importances, or None if unavailable."""
        return None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        kernel = self.kernel()
        num_features = len(self.features)
        predict = (
            kernel.predict
            if kernel.forest is None
            else CellTable(kernel.forest, num_features, kernel.predict)
        )
        return df.withColumn(
            output_col, map_vectors(self.vector(), num_features, predict, "double")
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.classifies:
            return self.score(df, "prediction")
        return self.score(df, "probability").withColumn(
            "prediction", predicted_class("probability")
        )


@dataclass
class LinearScorer(Scorer):
    """Scores with a weighted sum of the features, passed through the logistic function for classifiers."""

    weights: list[float]
    intercept: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = [
            f"{value} * {sql.literal(weight)}"
            for value, weight in zip(self.inputs(), self.weights)
        ]
        margin = sql.wide(sql.total([sql.literal(self.intercept), *terms]))
        return sql.with_columns(
            df, {output_col: sigmoid(margin) if self.classifies else margin}
        )

    def kernel(self) -> Kernel:
        weights = np.array(self.weights)
        intercept = self.intercept
        return Kernel(lambda x: x @ weights + intercept, self.classifies)

    def importances(self) -> np.ndarray:
        return np.abs(self.weights)


@dataclass
class TreeScorer(Scorer):
    """Scores with a tree ensemble stored as arrays. With `logistic`, the ensemble's output is treated as log-odds."""

    forest: Forest
    logistic: bool = False

    def kernel(self) -> Kernel:
        return Kernel(self.forest.predict, self.logistic, self.forest)

    def importances(self) -> np.ndarray:
        return self.forest.importances(len(self.features))


@dataclass
class FunctionScorer(Scorer):
    """Wraps any function that maps a feature matrix to scores, such as a model from another library."""

    function: Callable[[np.ndarray], np.ndarray]

    def kernel(self) -> Kernel:
        return Kernel(self.function)


@dataclass
class MllibScorer(Scorer):
    """Wraps any MLlib model. Classifiers that do not output probabilities score 0 or 1.

    With `as_arrays`, a tree model is scored through its kernel, which is much faster for a large forest.
    """

    model: Model
    as_arrays: bool = False
    _kernel: Kernel | None = field(default=None, init=False, repr=False)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.as_arrays:
            return super().score(df, output_col)
        scored_df = self.model.transform(
            df.withColumn(MLLIB_COLUMNS["featuresCol"], array_to_vector(self.vector()))
        )
        if self.classifies and self.model.hasParam("probabilityCol"):
            score = vector_to_array(col(MLLIB_COLUMNS["probabilityCol"]))[1]
        else:
            score = col(MLLIB_COLUMNS["predictionCol"])
        return scored_df.withColumn(output_col, score).drop(*MLLIB_COLUMNS.values())

    def kernel(self) -> Kernel | None:
        # A multiclass model's score is the predicted class, which cannot be expressed as a sum over trees.
        is_multiclass = (
            isinstance(self.model, classification.ClassificationModel)
            and not self.classifies
        )
        is_tree_model = isinstance(
            self.model, MLLIB_FORESTS + MLLIB_BOOSTED + MLLIB_SINGLE_TREES
        )
        if self._kernel is None and is_tree_model and not is_multiclass:
            forest = export_trees(self.model)
            self._kernel = Kernel(
                forest.predict, self.classifies and not forest.averaged, forest
            )
        return self._kernel

    def importances(self) -> np.ndarray | None:
        if isinstance(self.model, MLLIB_BOOSTED):
            # MLlib's importances ignore the first tree's 10x weight, so they understate the strongest features.
            return self.kernel().forest.importances(len(self.features))
        for attribute in ("featureImportances", "coefficients"):
            if hasattr(type(self.model), attribute):
                return np.abs(getattr(self.model, attribute).toArray())
        return None


def export_trees(model: Model, all_classes: bool = False) -> Forest:
    """Convert an MLlib tree model to a `Forest` via its saved files, the only public source of node sample counts.

    A classification forest outputs the probability of class 1, or of every class if `all_classes` is set.
    """
    spark = SparkSession.active()
    with scratch_folder(spark, "trees") as temp_dir:
        model.save(temp_dir)
        return _forest_from_nodes(
            model, spark.read.parquet(f"{temp_dir}/data"), all_classes
        )


def _forest_from_nodes(model: Model, nodes_df: DataFrame, all_classes: bool) -> Forest:
    if isinstance(model, MLLIB_SINGLE_TREES):
        nodes_df = nodes_df.selectExpr("0 AS treeID", "struct(*) AS nodeData")

    is_boosted = isinstance(model, MLLIB_BOOSTED)
    is_classifier = isinstance(model, classification.ClassificationModel)
    if is_classifier and not is_boosted:
        cover = (
            "aggregate(nodeData.impurityStats, 0D, (rows, in_class) -> rows + in_class)"
        )
        value = f"transform(nodeData.impurityStats, n -> n / {cover}){'' if all_classes else '[1]'}"
    else:
        cover = "nodeData.impurityStats[0]"
        value = "nodeData.prediction"
    weight = sql.literal_at(model.treeWeights, "treeID") if is_boosted else "1D"
    if is_boosted:
        # MLlib's boosted classifier applies the logistic function to twice the weighted sum.
        value += f" * {weight} * {2 if is_classifier else 1}"
    nodes_table = nodes_df.selectExpr(
        "treeID",
        "nodeData.id",
        "nodeData.split.featureIndex AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        f"{value} AS value",
        f"{cover} AS cover",
        f"nodeData.impurity * {weight} AS impurity",
    ).toArrow()
    nodes_by_tree = (
        nodes_table.to_pandas().sort_values(["treeID", "id"]).groupby("treeID")
    )
    trees = [
        Tree(*(np.array(nodes[name].tolist()) for name in Tree._fields))
        for _, nodes in nodes_by_tree
    ]
    return Forest.of(trees, averaged=not is_boosted)
