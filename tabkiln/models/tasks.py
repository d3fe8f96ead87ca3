"""Task inference (classification, regression or clustering) and model training for each task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tabkiln.functions import sql
from tabkiln.functions.kinds import get_column_kinds
from tabkiln.models.metrics import regression_metrics, weighted_metrics
from tabkiln.models.multiclass import ClassForestLearner
from tabkiln.models.training import ModelTrainer, ModelSpec
from tabkiln.operators.base import validate_choice
from tabkiln.operators.cluster import Clusterer, Clusters
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.primitives.batches import local_table
from tabkiln.primitives.summaries import capped_distinct_counts

TASKS = ("classification", "regression", "clustering")
MAX_NUMERIC_CLASSES = 10


def choose_task(df: DataFrame, target: str | None) -> str:
    """Infer the task type from the target column.

    Returns clustering if there is no target, regression for a numeric target with more than `MAX_NUMERIC_CLASSES`
    distinct values, and classification otherwise.
    """
    if target is None:
        return "clustering"
    if get_column_kinds(df)[target] != "number":
        return "classification"
    distinct_count = capped_distinct_counts(df, [target], MAX_NUMERIC_CLASSES)[target]
    return "regression" if distinct_count > MAX_NUMERIC_CLASSES else "classification"


@dataclass
class TaskResult:
    """A fitted model whose `transform` appends `prediction`, and a single-row DataFrame of test set metrics."""

    model: Transformer
    metrics: DataFrame


def train_for_task(
    task: str,
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    target: str | None = None,
) -> TaskResult:
    validate_choice("task", task, TASKS)
    if task == "clustering":
        cluster_model = Clusterer(features, label_col="prediction").fit(train_df)
        return TaskResult(cluster_model, _cluster_metrics(cluster_model, test_df))

    if task == "regression":
        model = ModelTrainer(ModelSpec("forest_regressor"), features, target).fit(
            train_df
        )
        evaluate = regression_metrics
    else:
        model = ClassForestLearner(features, target).fit(train_df)
        evaluate = weighted_metrics
    return TaskResult(
        model,
        evaluate(
            model.transform(drop_unlabelled(test_df, target)), target, "prediction"
        ),
    )


def _cluster_metrics(model: Clusters, df: DataFrame) -> DataFrame:
    features_expr = sql.array(
        sql.filled(name, fill_value) for name, fill_value in model.fills.items()
    )
    min_distance_expr = f"array_min({sql.array(model.distance_columns())})"
    assigned_df = model.transform(df).selectExpr(
        f"{features_expr} AS features", "prediction", f"{min_distance_expr} AS distance"
    )
    num_nonempty, mean_sq_distance = assigned_df.selectExpr(
        "count(DISTINCT prediction)", "avg(distance * distance)"
    ).first()
    vectors_df = assigned_df.withColumn("features", array_to_vector("features"))
    silhouette = (
        ClusteringEvaluator().evaluate(vectors_df) if num_nonempty > 1 else None
    )
    schema = "n_clusters int, mean_squared_distance double, silhouette double"
    return local_table(
        df.sparkSession, [(len(model.centres), mean_sq_distance, silhouette)], schema
    )
