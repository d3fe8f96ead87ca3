"""Compute statistics for many columns in a single scan.

Columns are unpivoted into (position, value) rows and aggregated by position. This keeps the query plan small
regardless of the number of columns, and lets every task partially aggregate its rows before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, expr, var_pop

from tabkiln.functions import sql

MAX_CLASSES = 1000

# Single-pass variance loses noticeable precision when the mean is this many standard deviations from zero.
MAX_MEAN_STD_RATIO = 10_000


@dataclass(frozen=True)
class Summary:
    """Count, mean, population variance, min and max of a column. Only `count` is set if there are no values."""

    count: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def std(self) -> float | None:
        return math.sqrt(self.variance) if self.count else None

    @property
    def sample_std(self) -> float | None:
        return (
            math.sqrt(self.variance * self.count / (self.count - 1))
            if self.count > 1
            else None
        )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    """Unpivot `columns` into rows of `passthrough_exprs`, `position` and `value`, dropping null and NaN values."""
    values = sql.array(f"CAST({sql.ident(name)} AS DOUBLE)" for name in columns)
    unpivoted_df = df.selectExpr(
        *passthrough_exprs, f"posexplode({values}) AS (position, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL AND NOT isnan(value)")


def summarise(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Return summary statistics for each numeric column.

    For numerical stability, columns whose mean is large relative to their standard deviation (such as IDs)
    are mean-centred and aggregated in a second pass.
    """
    summaries = _summarise_once(df, columns)
    unstable = {
        name: s
        for name, s in summaries.items()
        if s.variance and abs(s.mean) > MAX_MEAN_STD_RATIO * s.std
    }
    centred_df = sql.with_columns(
        df,
        {
            name: f"{sql.number(name)} - {sql.literal(s.mean)}"
            for name, s in unstable.items()
        },
    )
    for name, residual in _summarise_once(centred_df, list(unstable)).items():
        summaries[name] = replace(
            unstable[name],
            mean=unstable[name].mean + residual.mean,
            variance=residual.variance,
        )
    return summaries


def _summarise_once(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    summaries = dict.fromkeys(columns, Summary())
    if not columns:
        return summaries
    aggregates = [
        agg_func("value") for agg_func in (F.count, avg, var_pop, F.min, F.max)
    ]
    rows = unpivot_numeric(df, columns).groupBy("position").agg(*aggregates).collect()
    for position, count, mean, variance, low, high in rows:
        if low == high:
            # Floating-point error gives a constant column a tiny non-zero variance, which scaling would amplify.
            mean, variance = low, 0.0
        summaries[columns[position]] = Summary(count, mean, variance, low, high)
    return summaries


def extremes_at_position(summaries: dict[str, Summary]) -> tuple[str, str]:
    """Return SQL expressions for the min and max of the summarised column at `position`."""
    min_values = [s.low for s in summaries.values()]
    max_values = [s.high for s in summaries.values()]
    return sql.literal_at(min_values, "position"), sql.literal_at(
        max_values, "position"
    )


def count_string_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count `n` per column `position` and `key`, where `key` is the value as a string, or null."""
    string_values = sql.array((sql.text(df, name) for name in columns), "STRING")
    unpivoted_df = df.selectExpr(f"posexplode({string_values}) AS (position, key)")
    return unpivoted_df.groupBy("position", "key").agg(F.count("*").alias("n"))


def _count_values(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return the count `n` per `position` and non-missing value, along with the slot column names.

    There is one slot column per data type, so values keep their original type.
    """
    types = [df.schema[name].dataType for name in columns]
    slot_by_type = {
        data_type: f"slot_{i}" for i, data_type in enumerate(dict.fromkeys(types))
    }

    def build_struct_expr(position: int) -> str:
        value = sql.null_if_nan(df, columns[position])
        fields = (
            f"{value if data_type == types[position] else 'NULL'} AS {slot}"
            for data_type, slot in slot_by_type.items()
        )
        return f"struct({position} AS position, {', '.join(fields)})"

    slot_cols = list(slot_by_type.values())
    unpivoted_df = df.selectExpr(
        f"inline(array({', '.join(map(build_struct_expr, range(len(columns))))}))"
    )
    non_null_df = unpivoted_df.filter(
        " OR ".join(f"{slot} IS NOT NULL" for slot in slot_cols)
    )
    return (
        non_null_df.groupBy("position", *slot_cols).agg(F.count("*").alias("n")),
        slot_cols,
    )


@dataclass(frozen=True)
class Cardinality:
    values: int = 0
    distinct: int = 0


def cardinalities(df: DataFrame, columns: Sequence[str]) -> dict[str, Cardinality]:
    """Return the exact total and distinct value counts of each column, excluding null and NaN."""
    if not columns:
        return {}
    counts_df, _ = _count_values(df, columns)
    rows = counts_df.groupBy("position").agg(F.sum("n"), F.count("*")).collect()
    cardinality_by_column = {
        columns[position]: Cardinality(values, distinct)
        for position, values, distinct in rows
    }
    return {name: cardinality_by_column.get(name, Cardinality()) for name in columns}


def capped_distinct_counts(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, int]:
    """Return the distinct count of each column, capped at `limit + 1`.

    Values are first hashed into `32 * (limit + 1)` buckets. A column that occupies more than `limit` buckets
    must have more than `limit` distinct values, so only the remaining columns need an exact count.
    """
    if not columns:
        return {}
    value_exprs = (sql.null_if_nan(df, name) for name in columns)
    bucket_exprs = (
        f"IF({value} IS NULL, NULL, pmod(xxhash64({value}), {32 * (limit + 1)}))"
        for value in value_exprs
    )
    unpivoted_df = df.selectExpr(
        f"posexplode({sql.array(bucket_exprs, 'BIGINT')}) AS (position, cell)"
    )
    bucket_counts = dict(
        unpivoted_df.groupBy("position").agg(count_distinct("cell")).collect()
    )
    exact = cardinalities(
        df, [name for i, name in enumerate(columns) if bucket_counts.get(i, 0) <= limit]
    )
    return {
        name: min(exact[name].distinct, limit + 1) if name in exact else limit + 1
        for name in columns
    }


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode as a string. Ties resolve to the smallest value in the column's original type."""
    if not columns:
        return {}
    counts_df, slot_cols = _count_values(df, columns)
    modes_df = counts_df.groupBy("position").agg(
        expr(f"min(struct(-n, {', '.join(slot_cols)})) AS winner")
    )
    cast_exprs = ", ".join(f"CAST(winner.{slot} AS STRING)" for slot in slot_cols)
    mode_by_position = dict(
        modes_df.selectExpr("position", f"coalesce({cast_exprs})").collect()
    )
    return {
        name: mode_by_position.get(position) for position, name in enumerate(columns)
    }


def distinct_classes(df: DataFrame, label_col: str, limit: int) -> list[str] | None:
    """Return a column's distinct values, sorted ascending and cast to string, or None if there are over `limit`."""
    distinct_df = (
        df.selectExpr(f"{sql.null_if_nan(df, label_col)} AS value").dropna().distinct()
    )
    rows = (
        distinct_df.orderBy("value")
        .limit(limit + 1)
        .selectExpr("CAST(value AS STRING)")
        .collect()
    )
    return [value for (value,) in rows] if len(rows) <= limit else None


def require_classes(df: DataFrame, label_col: str) -> list[str]:
    """Return the classes of a label column, raising ValueError if there are more than `MAX_CLASSES`."""
    classes = distinct_classes(df, label_col, MAX_CLASSES)
    if classes is None:
        raise ValueError(
            f"{label_col!r} has over {MAX_CLASSES} distinct values, too many for a class label"
        )
    return classes


def class_index(df: DataFrame, label_col: str, classes: Sequence[str]) -> str:
    """Return a SQL expression for the 0-based index of a row's label in `classes`, or null if it is not found."""
    classes_array = sql.array(
        map(sql.literal, classes), df.schema[label_col].dataType.simpleString()
    )
    return f"CAST(nullif(array_position({classes_array}, {sql.ident(label_col)}), 0) - 1 AS INT)"
