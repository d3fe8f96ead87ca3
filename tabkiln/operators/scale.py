"""Feature scaling for numeric columns.

MLlib's scalers give slightly different results: they use the sample rather than the population standard deviation,
map a constant column to 0.5, and compute approximate quantiles without interpolation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabkiln.functions import sql
from tabkiln.operators.base import TransformerStep, EstimatorStep, validate_choice
from tabkiln.primitives.quantiles import QUARTILES, quantiles
from tabkiln.primitives.summaries import Summary, summarise

SCALING_METHODS = ("standard", "minmax", "robust")


@dataclass
class Scaler(EstimatorStep):
    """Scales by mean and population standard deviation, by minimum and range, or by median and interquartile range.

    A spread of zero is treated as one. Missing values stay missing, and values outside the training range are not
    clipped.
    """

    columns: Sequence[str]
    method: str = "standard"

    def _fit(self, df: DataFrame) -> ScalerModel:
        return self.fit_summarised(
            df, {} if self.method == "robust" else summarise(df, self.columns)
        )

    def fit_summarised(
        self, df: DataFrame, precomputed_summaries: Mapping[str, Summary]
    ) -> ScalerModel:
        """Fit from precomputed column summaries. Only robust scaling needs to scan `df` instead."""
        validate_choice("scaling method", self.method, SCALING_METHODS)
        summaries = {name: precomputed_summaries.get(name) for name in self.columns}
        if self.method == "robust":
            quartiles = quantiles(df, self.columns, QUARTILES)
            centres = {name: median for name, (_, median, _) in quartiles.items()}
            spreads = {
                name: q3 - q1
                for name, (q1, _, q3) in quartiles.items()
                if q1 is not None
            }
        elif self.method == "minmax":
            centres = {name: summary.low for name, summary in summaries.items()}
            spreads = {
                name: summary.high - summary.low
                for name, summary in summaries.items()
                if summary.count
            }
        else:
            centres = {name: summary.mean for name, summary in summaries.items()}
            spreads = {name: summary.std for name, summary in summaries.items()}
        return ScalerModel(
            self.method, centres, {name: spreads.get(name) or 1.0 for name in centres}
        )


@dataclass
class ScalerModel(TransformerStep):
    """Computes (value - centre) / spread. A column that had no training values becomes null."""

    method: str
    centres: dict[str, float | None]
    spreads: dict[str, float]

    def scaled(self, name: str) -> str:
        return f"({sql.number(name)} - {sql.literal(self.centres[name])}) / {sql.literal(self.spreads[name])}"

    def summary_after(self, name: str, summary: Summary) -> Summary:
        """Derive a column's summary statistics after scaling from its unscaled `summary`."""
        if name not in self.centres or not summary.count:
            return summary
        centre = self.centres[name]
        spread = self.spreads[name]
        mean, low, high = (
            (value - centre) / spread
            for value in (summary.mean, summary.low, summary.high)
        )
        return Summary(
            summary.count, mean, summary.variance / spread / spread, low, high
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return sql.with_columns(df, {name: self.scaled(name) for name in self.centres})

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.centres, f"scale_{self.method}")
