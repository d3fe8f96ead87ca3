"""Compute the data for exploratory charts. Rendering is left to the caller's plotting library."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    to_date,
    try_divide,
    window,
)

from tabkiln.functions import sql
from tabkiln.functions.numeric import equal_width_bin
from tabkiln.operators.outliers import OutlierBounds
from tabkiln.operators.pca import PrincipalComponents
from tabkiln.primitives.batches import (
    local_table,
    sum_over_batches,
    to_list_array,
    to_matrix,
)
from tabkiln.primitives.quantiles import QUARTILES, series_quantiles
from tabkiln.primitives.running import running_totals
from tabkiln.primitives.sampling import sample_rows
from tabkiln.primitives.summaries import (
    Summary,
    class_index,
    extremes_at_position,
    require_classes,
    unpivot_numeric,
    summarise,
)
from tabkiln.runtime import DEFAULT_SEED

BINS = 30
DENSITY_POINTS = 200
SCATTER_POINTS = 1000
SURFACE_STEPS = 50
SURFACE_DEGREE = 3

# Beyond this many bandwidths a Gaussian kernel is below the rounding error of its peak.
KERNEL_CUTOFF = 9

Summaries = dict[str, Summary]


def _feature_name(summaries: Summaries, position: str = "position") -> str:
    return sql.literal_at(summaries, position, "STRING")


def histograms(df: DataFrame, summaries: Summaries, bins: int = BINS) -> DataFrame:
    """Count values in equal-width bins between each summarised column's min and max, including empty bins."""
    low, high = extremes_at_position(summaries)
    unpivoted = unpivot_numeric(df, list(summaries))
    binned = unpivoted.selectExpr(
        "position", f"{equal_width_bin('value', low, high, bins)} AS bin", "1L AS n"
    )
    empty_bins = [
        (position, bin_index, 0)
        for position, summary in enumerate(summaries.values())
        if summary.count
        for bin_index in range(bins if summary.low < summary.high else 1)
    ]
    padded = binned.union(
        local_table(df.sparkSession, empty_bins, "position int, bin int, n bigint")
    )
    return (
        padded.groupBy("position", "bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            f"{_feature_name(summaries)} AS feature",
            "bin",
            f"{low} + bin * ({high} - {low}) / {bins} AS lower_edge",
            f"{low} + (bin + 1) * ({high} - {low}) / {bins} AS upper_edge",
            "n",
        )
    )


def density_curves(
    df: DataFrame, summaries: Summaries, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute Gaussian kernel density estimates, using Scott's rule for the bandwidth.

    The grid extends three bandwidths beyond the data range. All values are used, without sampling.
    Columns with fewer than two distinct values are skipped.
    """
    non_constant = {
        name: summary for name, summary in summaries.items() if summary.variance
    }
    counts = np.array([summary.count for summary in non_constant.values()], float)
    bandwidths = (
        np.array([summary.sample_std for summary in non_constant.values()])
        * counts**-0.2
    )
    starts = (
        np.array([summary.low for summary in non_constant.values()]) - 3 * bandwidths
    )
    steps = (
        np.array([summary.high - summary.low for summary in non_constant.values()])
        + 6 * bandwidths
    ) / (num_points - 1)

    def sum_kernels(batch: np.ndarray) -> np.ndarray:
        grid_coords = (batch - starts) / steps
        widths = bandwidths / steps
        return np.array(
            [
                _kernel_sums(x[~np.isnan(x)], width, num_points)
                for x, width in zip(grid_coords.T, widths)
            ]
        )

    sums = sum_over_batches(
        df,
        expr(sql.array(map(sql.number, non_constant))),
        len(non_constant),
        sum_kernels,
    )
    indexed = sums.selectExpr(
        f"CAST(entry div {num_points} AS INT) AS position",
        f"entry % {num_points} AS point_no",
        "total",
    )
    return indexed.selectExpr(
        f"{_feature_name(non_constant)} AS feature",
        "point_no",
        f"{sql.literal_at(starts, 'position')} + point_no * {sql.literal_at(steps, 'position')} AS x",
        f"total / {sql.literal_at(counts * bandwidths * math.sqrt(2 * math.pi), 'position')} AS density",
    )


def _kernel_sums(
    grid_coords: np.ndarray, bandwidth: float, num_points: int
) -> np.ndarray:
    """Sum Gaussian kernels at grid points 0, 1, 2, ..., evaluating each kernel only within its cutoff window."""
    window_size = min(num_points, 2 * math.ceil(KERNEL_CUTOFF * bandwidth) + 2)
    window_starts = np.clip(
        np.rint(grid_coords).astype(int) - window_size // 2, 0, num_points - window_size
    )
    indices = window_starts[:, None] + np.arange(window_size)
    return (
        np.bincount(
            indices.ravel(),
            np.exp(-0.5 * ((indices - grid_coords[:, None]) / bandwidth) ** 2).ravel(),
            num_points,
        )
        * 1.0
    )


def box_statistics(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute exact quartiles, whiskers (min and max within the fences) and outlier counts per column and label."""
    classes = require_classes(df, label)
    unpivoted = unpivot_numeric(
        df, columns, f"{class_index(df, label, classes)} AS class"
    ).filter("class IS NOT NULL")
    series = unpivoted.selectExpr(
        f"position * {len(classes)} + class AS position", "value"
    )
    quartiles_by_position = series_quantiles(series, QUARTILES)
    quartiles = [
        quartiles_by_position.get(position, [0.0] * 3)
        for position in range(len(columns) * len(classes))
    ]
    fences = [OutlierBounds.around_quartiles(*q) for q in quartiles]
    low = sql.literal_at([f.low for f in fences], "position")
    high = sql.literal_at([f.high for f in fences], "position")
    box_stats = (
        series.selectExpr(
            "position", f"IF(value >= {low} AND value <= {high}, value, NULL) AS inside"
        )
        .groupBy("position")
        .agg(
            count("*").alias("n"),
            F.min("inside").alias("whisker_low"),
            F.max("inside").alias("whisker_high"),
            count_if(isnull("inside")).alias("n_outliers"),
        )
    )
    label_type = df.schema[label].dataType.simpleString()
    return box_stats.selectExpr(
        f"{sql.literal_at(columns, f'CAST(position div {len(classes)} AS INT)', 'STRING')} AS feature",
        f"{sql.literal_at(classes, f'position % {len(classes)}', label_type)} AS label",
        "n",
        *(
            f"{sql.literal_at([q[i] for q in quartiles], 'position')} AS {name}"
            for i, name in enumerate(["q1", "median", "q3"])
        ),
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def missing_map(df: DataFrame, id_col: str, num_buckets: int = 100) -> DataFrame:
    """Compute each column's missing rate within equal-width buckets of an integer ID."""
    key = sql.ident(id_col)
    low, high = df.selectExpr(
        f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)"
    ).first()
    exact_type = (
        "BIGINT" if num_buckets * (high - low + 1) < 2**63 else "DECIMAL(20, 0)"
    )
    bucket_expr = f"CAST({num_buckets} * (CAST({key} AS {exact_type}) - ({low})) div {high - low + 1} AS INT) AS bucket"
    columns = [name for name in df.columns if name != id_col]
    missing_counts = sql.array(
        (f"count_if({sql.null_if_nan(df, name)} IS NULL)" for name in columns), "BIGINT"
    )
    return (
        df.groupBy(expr(bucket_expr))
        .agg(count("*").alias("n_rows"), expr(missing_counts).alias("missing"))
        .selectExpr("bucket", "n_rows", "posexplode(missing) AS (position, n_missing)")
        .selectExpr(
            "bucket",
            f"{sql.literal_at(columns, 'position', 'STRING')} AS column_name",
            "n_rows",
            "n_missing",
            "n_missing / n_rows AS missing_rate",
        )
    )


def scatter_points(
    df: DataFrame,
    id_col: str,
    axes: Sequence[str],
    colour_col: str | None = None,
    sample_size: int = SCATTER_POINTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of the rows with no missing axis values."""
    complete_rows = df.filter(
        " AND ".join(f"{sql.null_if_nan(df, name)} IS NOT NULL" for name in axes)
    )
    return sample_rows(
        sql.select(complete_rows, filter(None, [id_col, *axes, colour_col])),
        sample_size,
        [id_col],
        seed,
    )


def pair_grid(
    df: DataFrame, summaries: Summaries, label: str, bins: int = BINS
) -> DataFrame:
    """Compute the row count and mean label per non-empty 2D bin for each pair of summarised columns."""
    bin_exprs = (
        equal_width_bin(
            sql.number(name),
            sql.literal(summary.low or 0.0),
            sql.literal(summary.high or 0.0),
            bins,
        )
        for name, summary in summaries.items()
    )
    num_features = len(summaries)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            yield from _aggregate_pair_bins(
                to_matrix(batch["bins"], num_features), labels
            )

    binned = df.selectExpr(
        f"{sql.number(label)} AS label", f"{sql.array(bin_exprs, 'INT')} AS bins"
    )
    partial_aggs = binned.mapInArrow(
        aggregate_batches,
        "a int, b int, bin_a int, bin_b int, n bigint, labelled double, total double",
    )
    return (
        partial_aggs.groupBy("a", "b", "bin_a", "bin_b")
        .agg(
            F.sum("n").alias("n"),
            try_divide(F.sum("total"), F.sum("labelled")).alias("label_mean"),
        )
        .selectExpr(
            f"{_feature_name(summaries, 'a')} AS column_a",
            f"{_feature_name(summaries, 'b')} AS column_b",
            "bin_a",
            "bin_b",
            "n",
            "label_mean",
        )
    )


def _aggregate_pair_bins(
    binned: np.ndarray, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's row count, labelled row count and label sum per column pair and non-empty 2D bin."""
    # Factorise each column's observed bins into dense codes. Missing values share the last code.
    factorised = [np.unique(column, return_inverse=True) for column in binned.T]
    weights = [~np.isnan(labels) * 1.0, np.where(np.isnan(labels), 0.0, labels)]
    for a, (bins_a, codes_a) in enumerate(factorised[:-1]):
        pair_aggs = []
        for b, (bins_b, codes_b) in enumerate(factorised[a + 1 :], a + 1):
            cell_ids = codes_a * len(bins_b) + codes_b
            sums = [
                np.bincount(cell_ids, weight, len(bins_a) * len(bins_b))
                for weight in (None, *weights)
            ]
            valid_ids = np.flatnonzero(
                (sums[0] > 0) & ~np.isnan(np.add.outer(bins_a, bins_b)).ravel()
            )
            group_keys = np.broadcast_arrays(
                a, b, bins_a[valid_ids // len(bins_b)], bins_b[valid_ids % len(bins_b)]
            )
            pair_aggs.append(
                [*np.array(group_keys, np.int32), *(total[valid_ids] for total in sums)]
            )
        names = ["a", "b", "bin_a", "bin_b", "n", "labelled", "total"]
        yield pa.record_batch(list(map(np.concatenate, zip(*pair_aggs))), names)


def series_points(
    df: DataFrame,
    time_col: str,
    key_col: str,
    columns: Sequence[str],
    group_col: str | None = None,
) -> DataFrame:
    """Assign a 0-based row number, `point_no`, per group, ordered by time and key. Drop rows with a null time."""
    partition_cols = [group_col] if group_col else []
    points = sql.nan_to_null(
        sql.select(df, [*partition_cols, time_col, key_col, *columns])
    ).filter(sql.col(time_col).isNotNull())
    numbered = running_totals(
        points.withColumn("_one", lit(1)),
        partition_cols,
        [sql.col(time_col), sql.col(key_col)],
        ["_one"],
    )
    zero_indexed = numbered.withColumn("point_no", col("_one_running") - 1)
    return sql.select(
        zero_indexed, [*partition_cols, "point_no", time_col, key_col, *columns]
    )


def interval_series(
    df: DataFrame,
    time_col: str,
    columns: Sequence[str],
    interval: str,
    group_col: str | None = None,
) -> DataFrame:
    """Compute the `daily_series` statistics over tumbling windows, such as '1 hour', keyed by window `start`."""
    windowed = df.withColumn("start", window(sql.col(time_col), interval).start)
    return _aggregate_by_period(windowed, col("start"), columns, group_col)


def daily_series(
    df: DataFrame, time_col: str, columns: Sequence[str], group_col: str | None = None
) -> DataFrame:
    """Compute the row count, mean, min and max per calendar `day`, group and `feature`."""
    return _aggregate_by_period(
        df.filter(sql.col(time_col).isNotNull()),
        to_date(sql.col(time_col)).alias("day"),
        columns,
        group_col,
    )


def _aggregate_by_period(
    df: DataFrame, period: Column, columns: Sequence[str], group_col: str | None
) -> DataFrame:
    values = expr(
        f"posexplode({sql.array(map(sql.number, columns))}) AS (position, value)"
    )
    unpivoted = df.select(period, *([sql.col(group_col)] if group_col else []), values)
    period_stats = unpivoted.groupBy(*map(sql.col, unpivoted.columns[:-1])).agg(
        count("*").alias("n_rows"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    with_feature_names = sql.with_columns(
        period_stats, {"position": sql.literal_at(columns, "position", "STRING")}
    )
    return with_feature_names.withColumnRenamed("position", "feature")


def projected_points(
    df: DataFrame,
    summaries: Summaries,
    passthrough_cols: Sequence[str],
    num_components: int = 3,
) -> DataFrame:
    """Standardise the summarised columns and return each row's leading PCA scores along with `passthrough_cols`."""
    pca_model = PrincipalComponents(
        list(summaries), num_components, standardize=True
    ).fit_summarised(df, summaries)
    return pca_model.transform(sql.select(df, [*passthrough_cols, *summaries]))


def response_surface(
    df: DataFrame, x: str, y: str, z: str, grid_size: int = SURFACE_STEPS
) -> DataFrame:
    """Fit `z` as a cubic in `x` and `y` by least squares and evaluate it on a grid spanning their ranges.

    Return an empty DataFrame if the solution is not unique.
    """
    schema = "i int, j int, x double, y double, z double"
    points = df.selectExpr(
        *(f"{sql.number(name)} AS {axis}" for name, axis in zip((x, y, z), "xyz"))
    ).dropna()
    x_summary, y_summary = summarise(points, ["x", "y"]).values()
    if not (x_summary.variance and y_summary.variance):
        return local_table(df.sparkSession, [], schema)

    powers = [
        (a, b) for a in range(SURFACE_DEGREE + 1) for b in range(SURFACE_DEGREE + 1 - a)
    ]
    u, v = (
        f"({axis} - {sql.literal(s.mean)}) / {sql.literal(s.std)}"
        for axis, s in zip("xy", (x_summary, y_summary))
    )
    terms = [f"pow({u}, {a}) * pow({v}, {b})" for a, b in powers]
    coefficients = _least_squares(
        points.selectExpr(f"{sql.array([*terms, 'z'])} AS equation"), len(terms)
    )
    if coefficients is None:
        return local_table(df.sparkSession, [], schema)

    grid_points = [
        (i, j, grid_x, grid_y)
        for i, grid_x in enumerate(
            np.linspace(x_summary.low, x_summary.high, grid_size)
        )
        for j, grid_y in enumerate(
            np.linspace(y_summary.low, y_summary.high, grid_size)
        )
    ]
    fitted = sql.total(
        [f"{term} * {sql.literal(weight)}" for term, weight in zip(terms, coefficients)]
    )
    return local_table(
        df.sparkSession, grid_points, "i int, j int, x double, y double"
    ).withColumn("z", expr(fitted))


def _least_squares(equations: DataFrame, num_unknowns: int) -> np.ndarray | None:
    """Solve a least-squares system by tall-and-skinny QR (TSQR). Return None if the solution is not unique.

    Each row holds the coefficients followed by the right-hand side. Each task reduces its partition to a small
    upper-triangular R factor, and the factors are merged in the same way. The normal equations would square the
    condition number, which is numerically unstable for the cubic terms of a long-tailed column.
    """

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.empty((0, num_unknowns + 1))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, to_matrix(batch.column(0), num_unknowns + 1)]),
                mode="r",
            )
        yield pa.record_batch({"equation": to_list_array(r_factor)})

    schema = "equation array<double>"
    num_partitions = math.isqrt(equations.sparkSession.sparkContext.defaultParallelism)
    r_factors = (
        equations.mapInArrow(compute_r_factor, schema)
        .repartition(num_partitions)
        .mapInArrow(compute_r_factor, schema)
    )
    system = to_matrix(r_factors.toArrow()["equation"], num_unknowns + 1)
    column_norms = np.maximum(np.linalg.norm(system[:, :-1], axis=0), 1.0)
    solution, _, rank, _ = np.linalg.lstsq(
        system[:, :-1] / column_norms, system[:, -1], rcond=1e-12
    )
    return solution / column_norms if rank == num_unknowns else None
