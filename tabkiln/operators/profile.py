"""Table and column profiling. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tabkiln.functions import sql
from tabkiln.functions.kinds import KINDS, columns_of_kind, get_column_kinds
from tabkiln.primitives.batches import local_table
from tabkiln.primitives.quantiles import QUARTILES, quantiles
from tabkiln.primitives.summaries import cardinalities, count_string_values, summarise
from tabkiln.runtime import run_concurrently, map_concurrently

NUMERIC_STATS_SCHEMA = "mean double, std double, min_value double, q1 double, median double, q3 double, max_value double"

# Sketch sizes for about 0.8% error in a distinct count and 0.1% in the rank of a quantile.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_ACCURACY = 1000


def preview(df: DataFrame, order_by: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` rows when sorted by the `order_by` columns."""
    return df.orderBy(*map(sql.col, order_by)).limit(n_rows)


def overview(df: DataFrame, label: str | None = None) -> DataFrame:
    """Return one row with the table's shape, column counts by kind, missing cell count and mean of a 0/1 label."""
    kind_counts = Counter(get_column_kinds(df).values())
    return df.selectExpr(
        "count(*) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        *(f"{kind_counts[kind]} AS n_{kind}" for kind in KINDS),
        f"{_missing_count_sql(df, df.columns)} AS missing_cells",
        f"avg({sql.number(label) if label else 'CAST(NULL AS DOUBLE)'}) AS positive_rate",
    )


def summarise_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the numeric and text columns of each table (`origin`), with missing cell counts and the row count."""

    def summarise_table(origin: str) -> list[tuple]:
        df = tables[origin]
        names = {
            "numeric": sorted(columns_of_kind(df, "number")),
            "text": sorted(columns_of_kind(df, "string")),
        }
        n_rows, *missing_counts = df.selectExpr(
            "count(*)", *(_missing_count_sql(df, cols) for cols in names.values())
        ).first()
        return [
            (origin, kind, len(names[kind]), names[kind], n_missing, n_rows)
            for kind, n_missing in zip(names, missing_counts)
        ]

    rows = [
        row
        for summary_rows in map_concurrently(summarise_table, tables)
        for row in summary_rows
    ]
    counts_schema = (
        "n_columns int, column_names array<string>, missing_cells bigint, n_rows bigint"
    )
    return local_table(
        next(iter(tables.values())).sparkSession,
        rows,
        f"origin string, kind string, {counts_schema}",
    )


def _missing_count_sql(df: DataFrame, columns: Sequence[str]) -> str:
    missing_per_row_sql = sql.total(
        [f"CAST({sql.null_if_nan(df, name)} IS NULL AS INT)" for name in columns]
    )
    return f"coalesce(sum({missing_per_row_sql}), 0)"


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Return each numeric column's non-missing count, mean, sample standard deviation, min, max and quartiles."""
    numeric_cols = columns_of_kind(df, "number")
    summaries, quartiles = run_concurrently(
        lambda: summarise(df, numeric_cols),
        lambda: quantiles(df, numeric_cols, QUARTILES),
    )
    rows = [
        (name, s.count, s.mean, s.sample_std, s.low, *quartiles[name], s.high)
        for name, s in summaries.items()
    ]
    return local_table(
        df.sparkSession,
        rows,
        f"column_name string, n_values bigint, {NUMERIC_STATS_SCHEMA}",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind, exact counts and, for numeric columns, summary statistics.

    The statistics are the mean, sample standard deviation, min, max and quartiles.
    """
    numeric_cols = columns_of_kind(df, "number")
    column_kinds = get_column_kinds(df)
    comparable_cols = columns_of_kind(df, *KINDS)
    nested_cols = [name for name in df.columns if name not in comparable_cols]
    (n_rows, *nested_counts), column_cardinalities, summaries, quartiles = (
        run_concurrently(
            lambda: df.selectExpr(
                "count(*)", *(f"count({sql.ident(name)})" for name in nested_cols)
            ).first(),
            lambda: cardinalities(df, comparable_cols),
            lambda: summarise(df, numeric_cols),
            lambda: quantiles(df, numeric_cols, QUARTILES),
        )
    )
    counts = {
        name: (cardinality.values, cardinality.distinct)
        for name, cardinality in column_cardinalities.items()
    }
    counts |= {
        name: (n_values, None) for name, n_values in zip(nested_cols, nested_counts)
    }

    def describe_column(name: str) -> tuple:
        n_values, n_distinct = counts[name]
        statistics = [None] * 7
        if summary := summaries.get(name):
            statistics = [
                summary.mean,
                summary.sample_std,
                summary.low,
                *quartiles[name],
                summary.high,
            ]
        return (
            name,
            column_kinds[name],
            n_values,
            n_rows - n_values,
            n_distinct,
            *statistics,
        )

    schema = "column_name string, kind string, n_values bigint, n_missing bigint, n_distinct bigint"
    return local_table(
        df.sparkSession,
        map(describe_column, df.columns),
        f"{schema}, {NUMERIC_STATS_SCHEMA}",
    )


def sketched_profile(df: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Estimate distinct counts for all columns and quartiles for `measure_cols`, using sketches in a single scan."""

    def build_sketch_sql(name: str) -> str:
        value_sql = sql.null_if_nan(df, name)
        hll_sql = f"hll_sketch_agg(IF({value_sql} IS NULL, NULL, xxhash64({value_sql})), {DISTINCT_SKETCH_BITS})"
        quartiles_sql = "CAST(NULL AS ARRAY<DOUBLE>)"
        if name in measure_cols:
            probabilities = sql.array(map(sql.literal, QUARTILES))
            quartiles_sql = f"percentile_approx({sql.number(name)}, {probabilities}, {QUANTILE_SKETCH_ACCURACY})"
        return (
            f"struct({sql.literal(name)} AS column_name, count({value_sql}) AS n_values, "
            f"hll_sketch_estimate({hll_sql}) AS approx_distinct, {quartiles_sql} AS quartiles)"
        )

    profile_df = df.selectExpr(
        f"array({', '.join(map(build_sketch_sql, df.columns))}) AS columns"
    ).select(inline("columns"))
    quartile_exprs = [
        f"quartiles[{i}] AS {name}" for i, name in enumerate(["q1", "median", "q3"])
    ]
    return profile_df.selectExpr(
        "column_name", "n_values", "approx_distinct", *quartile_exprs
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-missing value in each column."""
    column_name = f"{sql.literal_at(columns, 'position', 'STRING')} AS column_name"
    return (
        count_string_values(df, columns)
        .filter("key IS NOT NULL")
        .selectExpr(column_name, "key AS column_value", "n")
    )
