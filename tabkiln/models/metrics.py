"""Exact evaluation metrics. Each takes scored rows and returns one result per group of the `by` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tabkiln.functions import sql
from tabkiln.primitives.running import running_totals
from tabkiln.primitives.summaries import class_index

# The cells of a binary confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    """Build SQL expressions for one class's precision, recall and F1. Each is 0 when its denominator is 0."""
    return {
        "precision": _safe_divide(tp, f"{tp} + {fp}"),
        "recall": _safe_divide(tp, f"{tp} + {fn}"),
        "f1": _safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count `tp`, `fp`, `tn` and `fn` for 0/1 predictions."""
    count_exprs = (
        F.expr(
            f"count_if({sql.ident(actual)} = {y_true} AND {sql.ident(predicted)} = {y_pred}) AS {cell}"
        )
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    )
    return df.groupBy(*map(sql.col, by)).agg(*count_exprs)


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the binary confusion matrix as four rows of `actual`, `predicted` and `n`, including zero counts."""
    return unpivot_confusion_counts(confusion_counts(df, actual, predicted, by), by)


def unpivot_confusion_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    cells = (
        f"struct({y_true} AS actual, {y_pred} AS predicted, {cell} AS n)"
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        *map(sql.ident, by), f"inline(array({', '.join(cells)}))"
    )


def class_confusion_matrix(
    df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the multiclass confusion matrix as rows of `actual`, `predicted` and `n`, including zero counts."""
    group_cols = list(map(sql.ident, by))
    num_classes = len(classes)
    cell = F.expr(
        f"{class_index(df, actual, classes)} * {num_classes} + {class_index(df, predicted, classes)} AS _cell"
    )
    counts_df = df.groupBy(*group_cols, cell).agg(count("*").alias("n"))
    groups_df = counts_df.groupBy(*group_cols).count()
    zeros_df = groups_df.selectExpr(
        *group_cols,
        f"posexplode(array_repeat(0L, {num_classes * num_classes})) AS (_cell, n)",
    )
    cells_df = (
        counts_df.union(zeros_df)
        .filter("_cell IS NOT NULL")
        .groupBy(*group_cols, "_cell")
        .agg(F.sum("n").alias("n"))
    )
    label_type = df.schema[actual].dataType.simpleString()
    y_true, y_pred = (
        sql.literal_at(
            classes, f"CAST(_cell {op} {max(num_classes, 1)} AS INT)", label_type
        )
        for op in ("DIV", "%")
    )
    return cells_df.selectExpr(
        *group_cols, f"{y_true} AS actual", f"{y_pred} AS predicted", "n"
    )


def binary_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and both positive-class and support-weighted precision, recall and F1.

    `roc_auc_hard` is the ROC AUC of the 0/1 predictions, which equals the mean recall of the two classes.
    """
    positive_exprs = _class_metric_exprs("tp", "fp", "fn")
    negative_exprs = _class_metric_exprs("tn", "fn", "fp")
    total = "tp + fp + tn + fn"
    return confusion_counts(df, actual, predicted, by).selectExpr(
        "*",
        f"{_safe_divide('tp + tn', total)} AS accuracy",
        *(f"{expr} AS {name}" for name, expr in positive_exprs.items()),
        *(
            f"{_safe_divide(f'(tp + fn) * {positive_exprs[name]} + (tn + fp) * {negative_exprs[name]}', total)} AS weighted_{name}"
            for name in positive_exprs
        ),
        "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS roc_auc_hard",
    )


def weighted_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for any number of classes."""
    group_cols = list(map(sql.ident, by))
    y_true = sql.ident(actual)
    y_pred = sql.ident(predicted)
    explode_expr = f"posexplode(array({y_true}, {y_pred})) AS (side, class)"
    exploded_df = df.selectExpr(
        *group_cols, f"{y_true} = {y_pred} AS hit", explode_expr
    )
    per_class_df = exploded_df.groupBy(*group_cols, "class").agg(
        F.expr("count_if(side = 0 AND hit) AS hits"),
        F.expr("count_if(side = 0 AND NOT hit) AS misses"),
        F.expr("count_if(side = 1 AND NOT hit) AS false_alarms"),
    )
    total = "sum(hits + misses)"
    return per_class_df.groupBy(*group_cols).agg(
        F.expr(f"{_safe_divide('sum(hits)', total)} AS accuracy"),
        *(
            F.expr(
                f"{_safe_divide(f'sum((hits + misses) * {expr})', total)} AS weighted_{name}"
            )
            for name, expr in _class_metric_exprs(
                "hits", "false_alarms", "misses"
            ).items()
        ),
    )


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean squared error, mean absolute error and R squared."""
    error = f"{sql.ident(predicted)} - {sql.ident(actual)}"
    return df.groupBy(*map(sql.col, by)).agg(
        F.expr(f"avg(pow({error}, 2)) AS mse"),
        F.expr(f"avg(abs({error})) AS mae"),
        F.expr(
            f"1 - try_divide(avg(pow({error}, 2)), var_pop({sql.ident(actual)})) AS r2"
        ),
    )


def _cumulative_counts_by_threshold(
    df: DataFrame, actual: str, score: str, by: Sequence[str]
) -> DataFrame:
    y_true = sql.ident(actual)
    per_score_df = df.groupBy(*map(sql.col, by), sql.col(score).alias("threshold")).agg(
        F.expr(f"count_if({y_true} = 1) AS positives"),
        F.expr(f"count_if({y_true} = 0) AS negatives"),
    )
    return running_totals(
        per_score_df, by, [desc("threshold")], ["positives", "negatives"]
    )


def roc_curve(
    df: DataFrame, actual: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as the `threshold`."""
    return _cumulative_counts_by_threshold(df, actual, score, by).selectExpr(
        *map(sql.ident, by),
        "threshold",
        "positives_running AS tp",
        "negatives_running AS fp",
        "try_divide(positives_running, positives_total) AS tpr",
        "try_divide(negatives_running, negatives_total) AS fpr",
    )


def roc_auc(
    df: DataFrame, actual: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    concordant_pairs = "sum(negatives * (positives_running - positives / 2))"
    return (
        _cumulative_counts_by_threshold(df, actual, score, by)
        .groupBy(*map(sql.col, by))
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.expr(
                f"try_divide({concordant_pairs}, CAST(sum(positives) AS DOUBLE) * sum(negatives)) AS auc"
            ),
        )
    )
