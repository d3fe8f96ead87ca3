"""Streaming upsert jobs. The final tables are independent of the arrival order and batching of the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count, expr, inline, struct

from tabkiln.functions import sql
from tabkiln.models.logged_scores import filter_valid_scores, with_outcomes
from tabkiln.models.metrics import confusion_matrix
from tabkiln.models.scorers import DECISION_THRESHOLD
from tabkiln.primitives.lookups import Lookup
from tabkiln.streaming.streams import Destination, deduplicate_stream
from tabkiln.streaming.upsert import Upsert

# Prevents floating-point error from pushing a mean score of 0.5 over the decision threshold.
VOTE_TOLERANCE = 1e-12


def upsert_daily_series(
    stream: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    by: Sequence[str],
    destination: Destination,
) -> Upsert:
    """Maintain `n_rows` and the mean, min and max value per calendar `day` and group, deduplicating by key.

    Late-arriving rows update the day of their event time, with no limit on lateness.
    """
    group_cols = ["day", *map(sql.ident, by)]

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_values", "sum_value")),
            expr("try_divide(sum(sum_value), sum(n_values)) AS mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        row_aggregates = {"n_rows": "1L", "n_values": "IF(_value IS NULL, 0L, 1L)"}
        row_aggregates |= dict.fromkeys(
            ["sum_value", "min_value", "max_value"], "_value"
        )
        return merge_aggregates(sql.with_columns(batch_df, row_aggregates))

    day_expr = f"CAST({sql.ident(time_col)} AS DATE) AS day"
    value_expr = f"{sql.number(value_col)} AS _value"
    dated_df = stream.selectExpr(
        sql.ident(key_col), day_expr, *map(sql.ident, by), value_expr
    ).filter("day IS NOT NULL")
    return Upsert(
        deduplicate_stream(dated_df, key_col),
        destination,
        aggregate_batch,
        merge_aggregates,
    )


def upsert_confusion_matrices(
    scores: DataFrame, subject_col: str, outcomes: Lookup, destination: Destination
) -> Upsert:
    """Maintain four rows of `actual`, `predicted` and `n` per model, from a score log and a static outcomes lookup."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        labelled_df = with_outcomes(
            batch_df, subject_col, outcomes.expecting(batch_df, sql.ident(subject_col))
        )
        return confusion_matrix(labelled_df, "actual", "predicted", ["model_name"])

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("model_name", "actual", "predicted").agg(
            F.sum("n").alias("n")
        )

    valid_df = sql.select(
        filter_valid_scores(scores),
        ["score_id", subject_col, "model_name", "probability"],
    )
    return Upsert(
        deduplicate_stream(valid_df, "score_id"),
        destination,
        aggregate_batch,
        merge_aggregates,
    )


def upsert_soft_votes(
    scores: DataFrame, subject_col: str, destination: Destination
) -> Upsert:
    """Maintain one row per subject with the mean of each model's latest score.

    The latest scores are stored in the table, so the stream is stateless. Duplicate and older scores never replace
    the stored ones, and map-side aggregation reduces hot subjects before any shuffle.
    """
    subject_key = sql.col(subject_col)

    def compute_soft_votes(scores_df: DataFrame) -> DataFrame:
        latest_score = F.max(
            struct("scored_at", "score_id", "probability", "model_name")
        ).alias("score")
        return (
            scores_df.groupBy(subject_key, "model_name")
            .agg(latest_score)
            .groupBy(subject_key)
            .agg(
                count("*").cast("int").alias("n_models"),
                avg("score.probability").alias("probability"),
                (avg("score.probability") - DECISION_THRESHOLD > VOTE_TOLERANCE)
                .cast("int")
                .alias("prediction"),
                F.max("score.scored_at").alias("last_scored_at"),
                collect_list("score").alias("latest_scores"),
            )
        )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return compute_soft_votes(df.select(subject_key, inline("latest_scores")))

    return Upsert(
        filter_valid_scores(scores), destination, compute_soft_votes, merge_aggregates
    )
