"""Derived features: row-level transformations and group-level aggregates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabkiln.functions import sql
from tabkiln.functions.text import clean_text
from tabkiln.functions.times import CALENDAR_PARTS
from tabkiln.operators.base import TransformerStep, EstimatorStep
from tabkiln.primitives.lookups import Lookup
from tabkiln.runtime import materialize

GROUP_STATISTICS = {
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
    "count": "count",
}


@dataclass
class CalendarFeatures(TransformerStep):
    """Appends `{column}_{part}` for each datetime column, or just `{part}` if `prefixed` is False.

    A null input produces null parts, except for `is_weekend`, which defaults to `unknown_weekend`.
    """

    columns: Sequence[str]
    parts: Sequence[str] = tuple(CALENDAR_PARTS)
    prefixed: bool = True
    drop_source: bool = False
    unknown_weekend: int | None = 0

    def _expressions(self) -> dict[str, str]:
        expressions = {}
        for name in self.columns:
            for part in self.parts:
                part_expr = CALENDAR_PARTS[part].format(sql.ident(name))
                if part == "is_weekend" and self.unknown_weekend is not None:
                    part_expr = f"coalesce({part_expr}, {self.unknown_weekend})"
                expressions[f"{name}_{part}" if self.prefixed else part] = part_expr
        return expressions

    def output_columns(self) -> list[str]:
        return list(self._expressions())

    def _transform(self, df: DataFrame) -> DataFrame:
        expanded = sql.with_columns(df, self._expressions())
        return expanded.drop(*self.columns) if self.drop_source else expanded

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.output_columns(), "calendar_part")


@dataclass
class TextCleaner(TransformerStep):
    """Lowercases text columns and strips URLs, punctuation and extra whitespace."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: clean_text(sql.col(name)) for name in self.columns}
        )

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.columns, "clean_text")


def _with_factors(
    df: DataFrame, columns: Sequence[str], expressions: dict[str, str]
) -> DataFrame:
    """Evaluate expressions over temporary columns `_x0`, `_x1`, ..., so each input column is cast only once."""
    factors = {f"_x{i}": sql.number(name) for i, name in enumerate(columns)}
    return sql.with_columns(sql.with_columns(df, factors), expressions).drop(*factors)


def _product_sql(factors: Sequence[int]) -> str:
    return " * ".join(f"_x{i}" for i in factors) or "1D"


@dataclass
class PolynomialFeatures(TransformerStep):
    """Generates polynomial terms from `min_degree` to `degree`, named like '1', 'a', 'a^2' and 'a b'.

    By default, only degree-2 terms are appended. A `min_degree` of 1 includes the linear terms and 0 adds the
    bias term. If `array_col` is set, a single array of terms replaces the input columns, which suits wide tables.
    A term with a missing factor is null.
    """

    columns: Sequence[str]
    degree: int = 2
    min_degree: int = 2
    array_col: str | None = None

    def _terms(self) -> list[tuple[int, ...]]:
        degrees = range(self.min_degree, self.degree + 1)
        return [
            term
            for degree in degrees
            for term in combinations_with_replacement(range(len(self.columns)), degree)
        ]

    def term_names(self) -> list[str]:
        def format_term(term: tuple[int, ...]) -> str:
            powers = Counter(self.columns[i] for i in term)
            return (
                " ".join(
                    column if power == 1 else f"{column}^{power}"
                    for column, power in powers.items()
                )
                or "1"
            )

        return list(map(format_term, self._terms()))

    def _transform(self, df: DataFrame) -> DataFrame:
        products = list(map(_product_sql, self._terms()))
        if self.array_col:
            terms = sql.array([*map(sql.wide, products[:1]), *products[1:]])
            return _with_factors(df, self.columns, {self.array_col: terms}).drop(
                *self.columns
            )
        return _with_factors(df, self.columns, dict(zip(self.term_names(), products)))

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(
            [self.array_col] if self.array_col else self.term_names(), "monomial"
        )


@dataclass
class InteractionFeatures(TransformerStep):
    """Appends the product `{a}_{b}_interaction` for each pair of distinct columns, or null if either is missing."""

    columns: Sequence[str]

    def output_columns(self) -> list[str]:
        return [f"{a}_{b}_interaction" for a, b in combinations(self.columns, 2)]

    def _transform(self, df: DataFrame) -> DataFrame:
        products = map(_product_sql, combinations(range(len(self.columns)), 2))
        return _with_factors(
            df, self.columns, dict(zip(self.output_columns(), products))
        )

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.output_columns(), "interaction")


@dataclass
class SquaredFeatures(TransformerStep):
    """Appends `{column}_squared` for each input column."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return _with_factors(
            df,
            self.columns,
            {name: _product_sql([i, i]) for i, name in enumerate(self.effects())},
        )

    def effects(self) -> dict[str, str]:
        return {f"{name}_squared": "square" for name in self.columns}


@dataclass
class RowStatistics(TransformerStep):
    """Appends `n_values`, `row_mean`, `row_std` (sample), `row_min` and `row_max`, ignoring missing values."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        values = [sql.number(name) for name in self.columns]
        n_values = sql.total([f"CAST({value} IS NOT NULL AS INT)" for value in values])
        row_sum = sql.total([f"coalesce({value}, 0D)" for value in values])
        sum_squared_deviations = sql.total(
            [f"coalesce(pow({value} - row_mean, 2D), 0D)" for value in values]
        )
        df = df.withColumn("n_values", expr(n_values))
        df = df.withColumn("row_mean", expr(f"try_divide({row_sum}, n_values)"))
        return sql.with_columns(
            df,
            {
                "row_std": sql.wide(
                    f"IF(n_values > 1, sqrt({sum_squared_deviations} / (n_values - 1)), NULL)"
                ),
                "row_min": f"array_min({sql.array(values)})",
                "row_max": f"array_max({sql.array(values)})",
            },
        )


@dataclass
class GroupStatistics(EstimatorStep):
    """Appends `{key}_{column}_{statistic}` aggregates computed from the training data grouped by `key`.

    Missing values are ignored. A row whose key is null or was not seen in training gets nulls.
    """

    key: str
    columns: Sequence[str]
    statistics: Sequence[str] = tuple(GROUP_STATISTICS)

    def _fit(self, df: DataFrame) -> GroupStatisticsModel:
        group_key = sql.null_if_nan(df, self.key)
        aggregates = [
            expr(f"{GROUP_STATISTICS[statistic]}({sql.number(name)})").alias(
                f"{self.key}_{name}_{statistic}"
            )
            for name in self.columns
            for statistic in self.statistics
        ]
        group_stats = (
            df.filter(f"{group_key} IS NOT NULL")
            .groupBy(expr(group_key).alias("key"))
            .agg(*aggregates)
        )
        return GroupStatisticsModel(
            self.key, Lookup.measure(materialize(group_stats)).expecting(df, group_key)
        )


@dataclass
class GroupStatisticsModel(TransformerStep):
    key: str
    groups: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        join_key = sql.ident(self.key)
        return self.groups.expecting(df, join_key).attach(df, join_key)

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.groups.table.columns[1:], "group_statistic")
