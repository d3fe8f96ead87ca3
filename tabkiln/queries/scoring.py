"""Queries for batch scoring with saved models and evaluating the logged scores of deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, to_date

from tabkiln.models import metrics
from tabkiln.models.logged_scores import get_labelled_scores, build_outcome_lookup
from tabkiln.models.scorers import predicted_class
from tabkiln.primitives.summaries import require_classes
from tabkiln.queries.tables import (
    ACCOUNTS,
    ACCOUNT_LABEL_COL,
    PROBABILITY_NAMES,
    REASONS,
    SAMPLE_FEATURES,
    SAMPLES,
    SCORES,
    load,
    saved_models,
    nan_as_null_table,
)
from tabkiln.runtime import new_checkpoint_path
from tabkiln.sources.metric_files import (
    METRICS_NAME_COLUMN,
    read_metrics,
    write_metrics,
)

# DuckDB SQL for deduplicated logged scores joined to their labels, excluding missing probabilities and labels.
LABELLED_SCORES_SQL = f"""(
    SELECT model_name, scored_at, probability, {ACCOUNT_LABEL_COL} AS actual, (probability > 0.5)::INT AS predicted
    FROM (SELECT DISTINCT * FROM {SCORES}) JOIN {ACCOUNTS} USING (account_id)
    WHERE NOT isnan(probability) AND {ACCOUNT_LABEL_COL} IS NOT NULL
)"""

_IMPUTED_FEATURES_SQL = ", ".join(
    f"coalesce({name}, fill_values[{i}])"
    for i, name in enumerate(SAMPLE_FEATURES, start=1)
)

# DuckDB SQL for the positive-class `probability` per sample and saved model.
SAVED_MODEL_PROBABILITIES_SQL = f"""(
    WITH RECURSIVE inputs AS (
        SELECT sample_id, model_name, intercept, weights, [{_IMPUTED_FEATURES_SQL}] AS x
        FROM (
            SELECT *, unnest(['random_forest', 'gradient_boosting', 'logistic_regression']) AS model_name
            FROM {nan_as_null_table(SAMPLES, SAMPLE_FEATURES)}
        ) JOIN saved_models USING (model_name)
    ), nodes AS (
        SELECT model_name, tree_id, unnest(range(len(threshold))) AS node, unnest(split_feature) AS feature,
               unnest(threshold) AS cut, unnest(left_child) AS low, unnest(right_child) AS high,
               unnest(node_value) AS output
        FROM saved_trees
    ), walks AS (
        SELECT sample_id, model_name, tree_id, 0 AS node FROM inputs JOIN saved_trees USING (model_name)
        UNION ALL
        SELECT sample_id, model_name, tree_id, IF(x[feature + 1] <= cut, low, high)
        FROM walks JOIN nodes USING (model_name, tree_id, node) JOIN inputs USING (sample_id, model_name)
        WHERE feature >= 0
    ), leaves AS (
        SELECT sample_id, model_name, avg(output) AS mean, sum(output) AS total
        FROM walks JOIN nodes USING (model_name, tree_id, node) WHERE feature < 0 GROUP BY ALL
    )
    SELECT sample_id, model_name, CASE model_name
        WHEN 'random_forest' THEN mean
        WHEN 'gradient_boosting' THEN 1 / (1 + exp(-intercept - total))
        ELSE 1 / (1 + exp(-intercept - list_dot_product(weights, x))) END AS probability
    FROM inputs LEFT JOIN leaves USING (sample_id, model_name)
)"""


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sample with each saved model and their soft-voting ensemble."""
    scored = saved_models(spark, data_dir).score_each(load(spark, data_dir, SAMPLES))
    return scored.withColumnsRenamed(PROBABILITY_NAMES).select(
        "sample_id",
        *PROBABILITY_NAMES.values(),
        "p_ensemble",
        predicted_class("p_ensemble").alias("prediction"),
    )


SAVED_MODEL_SCORES_SQL = f"""
SELECT sample_id, max(probability) FILTER (model_name = 'random_forest') AS p_forest,
       max(probability) FILTER (model_name = 'gradient_boosting') AS p_boosting,
       max(probability) FILTER (model_name = 'logistic_regression') AS p_logistic,
       avg(probability) AS p_ensemble, (avg(probability) > 0.5)::INT AS prediction
FROM {SAVED_MODEL_PROBABILITIES_SQL} GROUP BY sample_id
"""


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    outcomes = build_outcome_lookup(
        load(spark, data_dir, ACCOUNTS), "account_id", ACCOUNT_LABEL_COL
    )
    return get_labelled_scores(
        load(spark, data_dir, SCORES), "account_id", outcomes, *extra_cols
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's 2x2 confusion matrix over the full score log, one row per cell for plotting."""
    return metrics.confusion_matrix(
        _load_labelled_scores(spark, data_dir), "actual", "predicted", ["model_name"]
    )


CONFUSION_MATRICES_SQL = f"""
SELECT model_name, actual, predicted, count(probability) AS n
FROM (
    SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT model_name FROM {LABELLED_SCORES_SQL})
) LEFT JOIN {LABELLED_SCORES_SQL} USING (model_name, actual, predicted)
GROUP BY ALL
"""


def reason_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's multiclass confusion matrix over all actual and predicted reasons for labelled disputes."""
    reason_cols = ["actual_reason", "predicted_reason"]
    labelled = (
        load(spark, data_dir, REASONS)
        .select("prediction_id", "model_name", *reason_cols)
        .dropna(subset=reason_cols)
    )
    reasons = require_classes(
        labelled.select(explode(array(*reason_cols)).alias("reason")), "reason"
    )
    return metrics.class_confusion_matrix(
        labelled.distinct(), *reason_cols, reasons, ["model_name"]
    )


REASON_MATRICES_SQL = f"""
WITH judged AS (
    SELECT DISTINCT prediction_id, model_name, actual_reason AS actual, predicted_reason AS predicted
    FROM {REASONS} WHERE actual_reason IS NOT NULL AND predicted_reason IS NOT NULL
), reasons AS (SELECT actual AS reason FROM judged UNION SELECT predicted FROM judged)
SELECT model_name, actual, predicted, count(prediction_id) AS n
FROM (
    SELECT model_name, a.reason AS actual, b.reason AS predicted
    FROM (SELECT DISTINCT model_name FROM judged), reasons a, reasons b
) LEFT JOIN judged USING (model_name, actual, predicted)
GROUP BY ALL
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and binary classification metrics for each deployed model."""
    return metrics.binary_metrics(
        _load_labelled_scores(spark, data_dir), "actual", "predicted", ["model_name"]
    )


BINARY_METRICS_SQL = f"""
WITH counts AS (
    SELECT model_name, count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
           count(*) FILTER (actual = 0 AND predicted = 1) AS fp, count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
           count(*) FILTER (actual = 1 AND predicted = 0) AS fn, avg(actual) AS positive
    FROM {LABELLED_SCORES_SQL} GROUP BY model_name
)
SELECT model_name, tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       positive * "precision" + (1 - positive) * tn / greatest(tn + fn, 1) AS weighted_precision,
       positive * recall + (1 - positive) * tn / greatest(tn + fp, 1) AS weighted_recall,
       positive * f1 + (1 - positive) * 2 * tn / greatest(2 * tn + fp + fn, 1) AS weighted_f1,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc_hard
FROM counts
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each deployed model."""
    return metrics.roc_auc(
        _load_labelled_scores(spark, data_dir), "actual", "probability", ["model_name"]
    )


ROC_AUC_SQL = f"""
SELECT model_name, count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual = 0) AS n_negative,
       (avg(mean_rank) FILTER (actual = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM {LABELLED_SCORES_SQL} WINDOW ascending AS (PARTITION BY model_name ORDER BY probability)
)
GROUP BY model_name
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's true and false positive rates at every threshold."""
    return metrics.roc_curve(
        _load_labelled_scores(spark, data_dir), "actual", "probability", ["model_name"]
    )


ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, probability AS threshold,
       (sum(actual) OVER descending)::BIGINT AS tp, (sum(1 - actual) OVER descending)::BIGINT AS fp,
       tp / nullif(sum(actual) OVER model, 0) AS tpr, fp / nullif(sum(1 - actual) OVER model, 0) AS fpr
FROM {LABELLED_SCORES_SQL}
WINDOW model AS (PARTITION BY model_name), descending AS (PARTITION BY model_name ORDER BY probability DESC)
"""


def load_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deployed models' metrics to one JSON file per day and read them back as a single DataFrame."""
    output_path = output_dir or new_checkpoint_path(spark, "daily-metrics")
    scores = _load_labelled_scores(spark, data_dir, "scored_at").withColumn(
        METRICS_NAME_COLUMN, to_date("scored_at").cast("string")
    )
    daily_metrics = metrics.binary_metrics(
        scores, "actual", "predicted", [METRICS_NAME_COLUMN, "model_name"]
    ).selectExpr(
        METRICS_NAME_COLUMN,
        "model_name",
        "tp + fp + tn + fn AS n_scores",
        "accuracy",
        "precision",
        "recall",
        "f1",
    )
    write_metrics(daily_metrics, output_path)
    return read_metrics(
        spark, output_path, daily_metrics.drop(METRICS_NAME_COLUMN).schema
    )


DAILY_METRICS_SQL = f"""
SELECT strftime(scored_at, '%Y-%m-%d') AS metrics_name, model_name, count(*) AS n_scores,
       avg((actual = predicted)::INT) AS accuracy, coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision,
       coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
       coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1
FROM {LABELLED_SCORES_SQL} GROUP BY 1, 2
"""
