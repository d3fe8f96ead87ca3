"""Join the scores logged by deployed models to their ground-truth outcomes.

A score log has `score_id`, a subject column such as an account id, `model_name`, `probability` and `scored_at`.
Rows with the same `score_id` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabkiln.functions import sql
from tabkiln.models.scorers import predicted_class
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.primitives.lookups import Lookup


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    return log_df.filter("probability IS NOT NULL AND NOT isnan(probability)")


def build_outcome_lookup(
    subjects_df: DataFrame, subject_col: str, label_col: str
) -> Lookup:
    """Build a lookup of each labelled subject's `actual` class. The input must have one row per subject."""
    labelled_df = drop_unlabelled(subjects_df, label_col)
    return Lookup.measure(
        labelled_df.select(
            sql.col(subject_col).alias("key"), sql.col(label_col).alias("actual")
        )
    )


def with_outcomes(
    scores_df: DataFrame, subject_col: str, outcomes: Lookup
) -> DataFrame:
    """Inner join scores to outcomes on the subject column, adding the `actual` and `predicted` classes."""
    return outcomes.attach(scores_df, sql.ident(subject_col), "inner").withColumn(
        "predicted", predicted_class("probability")
    )


def get_labelled_scores(
    log_df: DataFrame, subject_col: str, outcomes: Lookup, *extra_cols: str
) -> DataFrame:
    """Return the deduplicated valid scores of a non-streaming log, with their outcomes and any `extra_cols`."""
    scores_df = sql.select(
        filter_valid_scores(log_df),
        ["score_id", subject_col, "model_name", "probability", *extra_cols],
    )
    # Sample the raw log for hot keys to avoid running the deduplication twice.
    outcomes = outcomes.expecting(scores_df, sql.ident(subject_col))
    return with_outcomes(scores_df.distinct(), subject_col, outcomes)
