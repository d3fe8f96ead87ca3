"""Univariate outlier detection and replacement."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabkiln.functions import sql
from tabkiln.operators.base import TransformerStep, EstimatorStep
from tabkiln.primitives.quantiles import QUARTILES, quantiles
from tabkiln.primitives.summaries import summarise

IQR_FACTOR = 1.5


@dataclass
class OutlierBounds:
    """Values strictly outside `low` and `high` are replaced with `replacement`. Unset bounds exclude nothing."""

    low: float | None = None
    high: float | None = None
    replacement: float | None = None

    @classmethod
    def around_quartiles(
        cls,
        q1: float,
        median: float,
        q3: float,
        factor: float = IQR_FACTOR,
        slack: float = 0.0,
    ) -> OutlierBounds:
        margin = factor * (q3 - q1) + slack
        return cls(q1 - margin, q3 + margin, median)

    def excludes(self, value_sql: str) -> str:
        return f"({value_sql} < {sql.literal(self.low)} OR {value_sql} > {sql.literal(self.high)})"


@dataclass
class ZScoreOutlierReplacer(EstimatorStep):
    """Replaces values more than `deviations` population standard deviations from the mean with the mean."""

    columns: Sequence[str]
    deviations: float = 3.0

    def _fit(self, df: DataFrame) -> OutlierReplacerModel:
        bounds = dict.fromkeys(self.columns, OutlierBounds())
        for name, summary in summarise(df, self.columns).items():
            if summary.count:
                margin = self.deviations * summary.std
                bounds[name] = OutlierBounds(
                    summary.mean - margin, summary.mean + margin, summary.mean
                )
        return OutlierReplacerModel(bounds)


@dataclass
class IqrOutlierReplacer(EstimatorStep):
    """Replaces values more than `factor * IQR + slack` below Q1 or above Q3 with the median."""

    columns: Sequence[str]
    factor: float = IQR_FACTOR
    slack: float = 0.0

    def _fit(self, df: DataFrame) -> OutlierReplacerModel:
        return OutlierReplacerModel(
            {
                name: (
                    OutlierBounds()
                    if None in quartiles
                    else OutlierBounds.around_quartiles(
                        *quartiles, self.factor, self.slack
                    )
                )
                for name, quartiles in quantiles(df, self.columns, QUARTILES).items()
            }
        )


@dataclass
class OutlierReplacerModel(TransformerStep):
    """Replaces out-of-bounds values in each column. Columns are cast to double, and missing values stay missing."""

    fences: dict[str, OutlierBounds]

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for name, bounds in self.fences.items():
            value_sql = sql.number(name)
            exprs[name] = (
                f"IF({bounds.excludes(value_sql)}, {sql.literal(bounds.replacement)}, {value_sql})"
            )
        return sql.with_columns(df, exprs)

    def outlier_count(self) -> Column:
        """Count the out-of-bounds values in each row. Must be evaluated on untransformed data."""
        flags = [
            f"IF({bounds.excludes(sql.number(name))}, 1, 0)"
            for name, bounds in self.fences.items()
        ]
        return expr(sql.total(flags))

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.fences, "replace_outliers")
