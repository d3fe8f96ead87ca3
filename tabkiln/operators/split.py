"""Reproducible random splits. Rows are assigned by key, independently of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tabkiln.functions import sql
from tabkiln.functions.numeric import uniform_draw
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.primitives.quantiles import order_statistics
from tabkiln.primitives.summaries import class_index, require_classes
from tabkiln.runtime import DEFAULT_SEED

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.1
DEFAULT_NUM_FOLDS = 5


def mark_test_rows(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append `is_test`, true for a random fraction of keys. Duplicates share a split, and no shuffle is needed."""
    return df.withColumn(
        "is_test", expr(uniform_draw(keys, seed, "holdout")) < test_fraction
    )


def stratified_split_index(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    fractions: Sequence[float],
    seed: int,
) -> Column:
    """Return each labelled row's split index, from 0 for the first fraction to `len(fractions)` for the remainder.

    Each class is split at exact order statistics of a random draw. With unique keys this gives exact split sizes
    without sorting or collecting a whole class.
    """
    class_index_sql = class_index(df, label, require_classes(df, label))
    draw_sql = uniform_draw(keys, seed, f"strata of {list(fractions)}")

    def get_boundary_ranks(size: int) -> list[int]:
        return [round(fraction * size) for fraction in accumulate(fractions)]

    draws_df = df.selectExpr(
        f"{class_index_sql} AS position", f"{draw_sql} AS value"
    ).dropna()
    order_stats = order_statistics(
        draws_df,
        lambda size: {rank for rank in get_boundary_ranks(size) if rank < size},
    )
    cutoffs = [
        [
            order_stats[i].at.get(rank, 1.0)
            for rank in get_boundary_ranks(order_stats[i].count)
        ]
        for i in sorted(order_stats)
    ]
    return expr(
        sql.total(
            [
                f"CAST({draw_sql} >= {sql.literal_at(cutoff, class_index_sql)} AS INT)"
                for cutoff in zip(*cutoffs)
            ]
        )
    )


def stratified_split(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the labelled rows with a `split` column ('test', 'validation' or 'train'), stratified by label."""
    labelled_df = drop_unlabelled(df, label)
    split_index = stratified_split_index(
        labelled_df, label, keys, [test_fraction, validation_fraction], seed
    )
    return labelled_df.withColumn(
        "split", lit(["test", "validation", "train"])[split_index]
    )


def assign_folds(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    n_folds: int = DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the labelled rows with a zero-based `fold` column. Fold sizes within a class differ by at most one."""
    labelled_df = drop_unlabelled(df, label)
    return labelled_df.withColumn(
        "fold",
        stratified_split_index(
            labelled_df, label, keys, [1 / n_folds] * (n_folds - 1), seed
        ),
    )
