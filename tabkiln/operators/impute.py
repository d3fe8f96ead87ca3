"""Missing value imputation using column statistics. Both null and NaN are treated as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tabkiln.functions import sql, times
from tabkiln.operators.base import TransformerStep, EstimatorStep, validate_choice
from tabkiln.operators.roles import columns_with_roles
from tabkiln.primitives.quantiles import median_timestamps, medians
from tabkiln.primitives.summaries import column_modes, summarise
from tabkiln.runtime import run_concurrently

NUMERIC_STRATEGIES = ("mean", "median", "mode")


@dataclass
class Imputer(EstimatorStep):
    """Learns a fill value for every listed column, even if it has no missing values, since later batches may.

    `mean` and `median` columns are cast to double. `mode` columns use their most frequent value (the smallest on
    ties) and `instant` columns use their median timestamp; both keep their type. A column with only missing
    values stays null, unless it is imputed by mean or median and `fallback` is set.
    """

    mean: Sequence[str] = ()
    median: Sequence[str] = ()
    mode: Sequence[str] = ()
    instant: Sequence[str] = ()
    constant: Mapping[str, str | float] = field(default_factory=dict)
    fallback: float | None = None

    @classmethod
    def by_role(
        cls, roles: Mapping[str, str], numeric_strategy: str = "mean"
    ) -> Imputer:
        """Create an imputer that selects each column's strategy from its role.

        Numeric columns use `numeric_strategy`; categorical, binary and boolean columns use the mode; datetime
        columns use the median; and text columns use an empty string.
        """
        validate_choice("fill strategy", numeric_strategy, NUMERIC_STRATEGIES)
        cols_by_strategy = {
            "mode": columns_with_roles(roles, "binary", "boolean", "categorical")
        }
        cols_by_strategy[numeric_strategy] = columns_with_roles(
            roles, "numeric"
        ) + cols_by_strategy.get(numeric_strategy, [])
        return cls(
            **cols_by_strategy,
            instant=columns_with_roles(roles, "datetime"),
            constant=dict.fromkeys(columns_with_roles(roles, "text"), ""),
        )

    def _fit(self, df: DataFrame) -> ImputerModel:
        summaries, median_values, modes, timestamp_medians = run_concurrently(
            lambda: summarise(df, self.mean),
            lambda: medians(df, self.median),
            lambda: column_modes(df, self.mode),
            lambda: median_timestamps(df, self.instant),
        )
        numeric_fills = {
            name: summary.mean for name, summary in summaries.items()
        } | median_values
        numeric_fills = {
            name: self.fallback if value is None else value
            for name, value in numeric_fills.items()
        }
        return ImputerModel(
            numeric_fills, modes | dict(self.constant), timestamp_medians
        )


@dataclass
class ImputerModel(TransformerStep):
    """Replaces missing values with the fitted fill values.

    `numbers` are doubles, `values` are cast to the column's type, and `instants` are Unix epoch microseconds.
    """

    numbers: dict[str, float | None] = field(default_factory=dict)
    values: dict[str, str | float | None] = field(default_factory=dict)
    instants: dict[str, int] = field(default_factory=dict)

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: sql.filled(name, value) for name, value in self.numbers.items()
        }
        for name, value in self.values.items():
            fill_value = f"CAST({sql.literal(value)} AS {df.schema[name].dataType.simpleString()})"
            fill_exprs[name] = f"coalesce({sql.null_if_nan(df, name)}, {fill_value})"
        for name, micros in self.instants.items():
            fill_exprs[name] = (
                f"coalesce({sql.ident(name)}, {times.from_micros(micros, df.schema[name].dataType)})"
            )
        return sql.with_columns(df, fill_exprs)

    def effects(self) -> dict[str, str]:
        return dict.fromkeys([*self.numbers, *self.values, *self.instants], "fill")
