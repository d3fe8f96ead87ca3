"""Exact quantiles without sorting or collecting a column.

Spark's exact `percentile` keeps all distinct values of a column in one buffer, and `percentile_approx` does
not interpolate. This module builds a histogram with order-preserving buckets instead. The counts identify the
bucket containing a requested rank, and the next scan subdivides only that bucket. Each scan narrows the search
roughly a thousandfold, so a million values take about two scans and a trillion about four. Only bucket counts
are shuffled or collected, so skew is harmless: a value that makes up a third of the table is just a bucket
whose minimum equals its maximum.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tabkiln.functions import sql, times
from tabkiln.primitives.batches import local_table
from tabkiln.primitives.summaries import unpivot_numeric

QUARTILES = (0.25, 0.5, 0.75)
SUBDIVISIONS = 4096

# Sixteen buckets per power of two. The offset exceeds the magnitude of the smallest double's exponent,
# so positive and negative values never share a bucket.
LOG_BUCKET = "IF(value = 0, 0, CAST(signum(value) AS BIGINT) * floor(16 * (log2(abs(value)) + 1100)))"
LINEAR_BUCKET = f"floor((value - low) / (high - low) * {SUBDIVISIONS})"


@dataclass
class OrderStatistics:
    """The number of values in a series and its values at the requested 0-based ranks."""

    count: int
    at: dict[int, float] = field(default_factory=dict)


@dataclass
class _Interval:
    """A value range of one series that contains the given `ranks`. `before` counts the values below the range."""

    position: int
    ranks: list[int]
    before: int = 0
    low: float | None = None
    high: float | None = None


def order_statistics(
    long_df: DataFrame, get_ranks: Callable[[int], Iterable[int]]
) -> dict[int, OrderStatistics]:
    """Find the values at ranks `get_ranks(count)` for each series of non-null (position, value) rows."""
    histograms = _histograms(
        long_df.selectExpr("position AS part", "value", f"{LOG_BUCKET} AS bucket")
    )
    results = {
        position: OrderStatistics(int(buckets["n"].sum()))
        for position, buckets in histograms.items()
    }
    intervals = {
        position: _Interval(position, list(get_ranks(stats.count)))
        for position, stats in results.items()
    }
    while True:
        refined = (
            _refine_interval(intervals[interval_id], buckets, results)
            for interval_id, buckets in histograms.items()
        )
        intervals = dict(enumerate(interval for group in refined for interval in group))
        if not intervals:
            return results
        histograms = _histograms(_subdivide(long_df, intervals))


def _histograms(bucketed_df: DataFrame) -> dict[int, pd.DataFrame]:
    aggregates = [
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    buckets = (
        bucketed_df.groupBy("part", "bucket").agg(*aggregates).toArrow().to_pandas()
    )
    return {
        int(interval_id): group
        for interval_id, group in buckets.sort_values("bucket").groupby("part")
    }


def _refine_interval(
    interval: _Interval, buckets: pd.DataFrame, results: dict[int, OrderStatistics]
) -> list[_Interval]:
    """Record ranks resolved by a bucket's minimum or maximum in `results`, and return intervals for the rest."""
    ends = interval.before + buckets["n"].to_numpy().cumsum()
    starts = ends - buckets["n"].to_numpy()
    lows = buckets["low"].tolist()
    highs = buckets["high"].tolist()
    unresolved_ranks = defaultdict(list)
    for rank in interval.ranks:
        i = int(np.searchsorted(ends, rank, side="right"))
        if rank == starts[i] or lows[i] == highs[i]:
            results[interval.position].at[rank] = lows[i]
        elif rank == ends[i] - 1:
            results[interval.position].at[rank] = highs[i]
        else:
            unresolved_ranks[i].append(rank)
    return [
        _Interval(interval.position, ranks, int(starts[i]), lows[i], highs[i])
        for i, ranks in unresolved_ranks.items()
    ]


def _subdivide(long_df: DataFrame, intervals: dict[int, _Interval]) -> DataFrame:
    value_type = long_df.schema["value"].dataType.simpleString()
    bounds_df = local_table(
        long_df.sparkSession,
        [
            (interval_id, interval.position, interval.low, interval.high)
            for interval_id, interval in intervals.items()
        ],
        f"part int, position int, low {value_type}, high {value_type}",
    )
    # The broadcast side has at most one row per requested rank.
    in_range_df = long_df.join(broadcast(bounds_df), "position").where(
        "value >= low AND value <= high"
    )
    return in_range_df.selectExpr("part", "value", f"{LINEAR_BUCKET} AS bucket")


def series_quantiles(
    long_df: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Compute quantiles for each series of (position, value) rows, interpolating linearly at rank p(n - 1)."""

    def get_adjacent_ranks(count: int) -> set[int]:
        return {
            round_func(p * (count - 1))
            for p in probabilities
            for round_func in (math.floor, math.ceil)
        }

    def interpolate(stats: OrderStatistics, probability: float) -> float:
        rank = probability * (stats.count - 1)
        lower = stats.at[math.floor(rank)]
        upper = stats.at[math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    return {
        position: [interpolate(stats, p) for p in probabilities]
        for position, stats in order_statistics(long_df, get_adjacent_ranks).items()
    }


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of numeric columns, ignoring null and NaN. Quantiles are None for a column with no values."""
    results = (
        series_quantiles(unpivot_numeric(df, columns), probabilities) if columns else {}
    )
    return {
        name: results.get(position, [None] * len(probabilities))
        for position, name in enumerate(columns)
    }


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return {name: median for name, (median,) in quantiles(df, columns, [0.5]).items()}


def median_timestamps(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the median of each datetime column in epoch microseconds, rounded down. All-null columns are omitted."""
    if not columns:
        return {}
    micros = sql.array(
        (
            times.to_micros(sql.ident(name), df.schema[name].dataType)
            for name in columns
        ),
        "BIGINT",
    )
    long_df = df.selectExpr(f"posexplode({micros}) AS (position, value)").dropna()
    median_stats = order_statistics(
        long_df, lambda count: {(count - 1) // 2, count // 2}
    )
    return {
        columns[position]: sum(stats.at.values()) // len(stats.at)
        for position, stats in median_stats.items()
    }
