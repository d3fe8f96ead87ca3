"""Covariance and correlation matrices, computed as matrix products over row batches.

One aggregate per column pair would require tens of thousands of expressions for a few hundred columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabkiln.functions import sql
from tabkiln.primitives.batches import collect_batch_sum
from tabkiln.primitives.summaries import Summary

# A sum of squared deviations this small relative to the sum of squares it was derived from is rounding error.
RELATIVE_TOLERANCE = 1e-13


def _sum_centred(
    df: DataFrame,
    summaries: Mapping[str, Summary],
    statistic: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum a statistic of the mean-centred columns over all batches. Missing values are passed to it as NaN."""
    means = np.array([summary.mean or 0.0 for summary in summaries.values()])
    vector = expr(sql.array(f"CAST({sql.ident(name)} AS DOUBLE)" for name in summaries))
    return collect_batch_sum(
        df, vector, len(means), lambda batch: statistic(batch - means)
    )


def covariance_matrix(df: DataFrame, summaries: Mapping[str, Summary]) -> np.ndarray:
    """Compute the population covariance matrix of the summarised columns, imputing missing values with the mean."""

    def compute_products_and_count(centred: np.ndarray) -> np.ndarray:
        values = np.nan_to_num(centred)
        return np.append(values.T @ values, len(values))

    sums = _sum_centred(df, summaries, compute_products_and_count)
    return sums[:-1].reshape(len(summaries), len(summaries)) / max(sums[-1], 1)


def pairwise_correlations(
    df: DataFrame, summaries: Mapping[str, Summary]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise-complete row count and Pearson's r (NaN if undefined) for each pair of columns."""

    def compute_pairwise_sums(centred: np.ndarray) -> np.ndarray:
        valid_mask = (~np.isnan(centred)).astype(float)
        values = np.nan_to_num(centred)
        return np.stack(
            [
                valid_mask.T @ valid_mask,
                values.T @ valid_mask,
                (values**2).T @ valid_mask,
                values.T @ values,
            ]
        )

    counts, sums, sum_squares, sum_products = _sum_centred(
        df, summaries, compute_pairwise_sums
    )
    divisor = np.maximum(counts, 1)
    sum_sq_deviations = sum_squares - sums**2 / divisor
    sum_sq_deviations[
        (counts < 2) | (sum_sq_deviations <= RELATIVE_TOLERANCE * sum_squares)
    ] = np.nan
    correlations = (sum_products - sums * sums.T / divisor) / (
        np.sqrt(sum_sq_deviations) * np.sqrt(sum_sq_deviations.T)
    )
    np.fill_diagonal(
        correlations, np.where(np.isnan(sum_sq_deviations.diagonal()), np.nan, 1.0)
    )
    return counts.astype(np.int64), np.clip(correlations, -1.0, 1.0)
