"""Distributed counting of discordant pairs (inversions) without enumerating the pairs.

The distinct points are range-partitioned into strips of bounded size twice: once by (x, y) and once by (y, x).
Any two points then share an x-strip, share only a y-strip, or share neither. The first two cases are counted
within each strip. In the third, the strip IDs alone determine the order. That is the same problem on the much
smaller grid of strip IDs, so the algorithm repeats on that grid until it fits in a single strip.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tabkiln.runtime import run_concurrently, materialize

MAX_STRIP_SIZE = 1_000_000
MIN_STRIP_SIZE = 20_000


def count_discordant_pairs(
    points_df: DataFrame, largest_strip: int = MAX_STRIP_SIZE
) -> Counter[int]:
    """Count the discordant pairs in each series, given distinct (series, x, y) rows with frequency `n`.

    `points_df` is read several times, so it should be materialized.
    """
    parallelism = points_df.sparkSession.sparkContext.defaultParallelism
    pair_counts = Counter()
    while True:
        num_points = points_df.count()
        num_strips = max(
            math.ceil(num_points / largest_strip),
            min(parallelism, num_points // MIN_STRIP_SIZE),
        )
        # Cap the strip count so that the grid has at most half as many cells as there are points.
        num_strips = min(num_strips, math.isqrt(num_points // 2))
        if num_strips <= 1:
            pair_counts.update(_count_strip_inversions(points_df.coalesce(1), "x"))
            return pair_counts
        x_strips_df = _partition_into_strips(points_df, num_strips, "x", "y")
        y_strips_df = _partition_into_strips(x_strips_df, num_strips, "y", "x")
        grid = y_strips_df.groupBy(
            "series", col("x_strip").alias("x"), col("y_strip").alias("y")
        )
        x_strip_counts, y_strip_counts, points_df = run_concurrently(
            lambda: _count_strip_inversions(x_strips_df, "x"),
            lambda: _count_strip_inversions(y_strips_df, "x_strip"),
            lambda: materialize(grid.agg(F.sum("n").alias("n"))),
        )
        pair_counts.update(x_strip_counts)
        pair_counts.update(y_strip_counts)


def _partition_into_strips(
    points_df: DataFrame, num_strips: int, primary_col: str, secondary_col: str
) -> DataFrame:
    """Range-partition and materialize the points, storing the partition ID in `{primary_col}_strip`."""
    partitioned_df = points_df.repartitionByRange(
        num_strips, "series", primary_col, secondary_col
    )
    return materialize(
        partitioned_df.withColumn(f"{primary_col}_strip", spark_partition_id())
    )


def _count_strip_inversions(strips_df: DataFrame, x_col: str) -> dict[int, float]:
    """Count the pairs within each partition that are discordant in `x_col` and `y`, summed per series."""

    def count_partition_inversions(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        if buffered_batches := list(batches):
            groups = pd.concat(buffered_batches).groupby("series")
            counts = [
                (
                    series,
                    _count_weighted_inversions(
                        g["x"].values, g["y"].values, g["n"].values
                    ),
                )
                for series, g in groups
            ]
            yield pd.DataFrame(counts, columns=["series", "pairs"])

    counts_df = strips_df.selectExpr("series", f"{x_col} AS x", "y", "n").mapInPandas(
        count_partition_inversions, "series int, pairs double"
    )
    return dict(counts_df.groupBy("series").sum("pairs").collect())


def _count_weighted_inversions(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> float:
    """Sum the weight products of all discordant pairs, using a radix sort on the ranks of y."""
    order = np.lexsort((y, x))
    ranks = np.unique(y, return_inverse=True)[1][order]
    weights = weights[order].astype(float)
    total = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        # Runs with equal higher bits are still sorted by x, and within a run this bit determines which y is larger.
        is_bit_set = (ranks >> bit & 1).astype(bool)
        prefix_weights = np.cumsum(weights * is_bit_set) - weights * is_bit_set
        is_run_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        run_offsets = np.maximum.accumulate(prefix_weights * is_run_start)
        total += np.dot(weights * ~is_bit_set, prefix_weights - run_offsets)
        order = np.argsort(is_bit_set, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return float(total)
