"""Candidate split thresholds for each feature, matching those used by MLlib's trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tabkiln.primitives.batches import to_matrix

BINS = 32
SAMPLED_ROWS = 10_000


def split_thresholds(
    vectors_df: DataFrame, num_rows: int, num_features: int, seed: int
) -> list[np.ndarray]:
    """Return ascending split thresholds for each feature of a DataFrame with a single array column."""
    fraction = min(SAMPLED_ROWS / num_rows, 1.0)
    sample = to_matrix(
        _sample_like_mllib(vectors_df, fraction, seed).toArrow().column(0), num_features
    )
    return [
        _equal_frequency_thresholds(values, fraction * num_rows) for values in sample.T
    ]


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for this seed. `DataFrame.sample` and Python's `RDD.sample` pick different rows."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _equal_frequency_thresholds(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoints that split a sample, zero-padded to `expected_size`, into roughly equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 0.5:
        zero_idx = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    thresholds = []
    target_count = stride = expected_size / BINS
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)
