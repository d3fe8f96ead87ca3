"""Partial dependence: a model's mean score as one feature is varied over a grid of values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tabkiln.explain.probe import OneFeatureProbe
from tabkiln.functions import sql
from tabkiln.models.scorers import Scorer
from tabkiln.primitives.quantiles import quantiles
from tabkiln.primitives.summaries import capped_distinct_counts, unpivot_numeric

GRID_POINTS = 100
GRID_RANGE = (0.05, 0.95)


@dataclass
class _GridSweepProbe(OneFeatureProbe):
    """Probe that scores one perturbed copy per feature and grid value. `grids` is keyed by feature index."""

    grids: dict[int, np.ndarray]

    schema = (
        "position int, point_no int, grid_value double, total double, scored bigint"
    )

    def replacements(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (feature_idx, grid[None, :]) for feature_idx, grid in self.grids.items()
        )

    def digest(
        self, passthrough: pa.Array, scores: np.ndarray
    ) -> dict[str, np.ndarray]:
        grid_sizes = list(map(len, self.grids.values()))
        return {
            "position": np.repeat(list(self.grids), grid_sizes).astype(np.int32),
            "point_no": np.concatenate(
                [np.arange(size, dtype=np.int32) for size in grid_sizes]
            ),
            "grid_value": np.concatenate(list(self.grids.values())),
            "total": scores.sum(axis=0),
            "scored": np.full(scores.shape[1], len(scores)),
        }


def _build_feature_grids(
    imputed_df: DataFrame, features: Sequence[str], num_points: int
) -> dict[str, np.ndarray]:
    """Build linear grids from the 5th to 95th percentile, or use distinct values if fewer than `num_points` exist."""
    distinct_counts = capped_distinct_counts(imputed_df, features, num_points - 1)
    discrete_cols = [name for name in features if distinct_counts[name] < num_points]
    bounds = quantiles(
        imputed_df, [name for name in features if name not in discrete_cols], GRID_RANGE
    )
    values = (
        unpivot_numeric(imputed_df, discrete_cols).distinct().collect()
        if discrete_cols
        else []
    )
    grids = {
        name: np.sort([value for idx, value in values if idx == i])
        for i, name in enumerate(discrete_cols)
    }
    return grids | {
        name: np.linspace(low, high, num_points) for name, (low, high) in bounds.items()
    }


def partial_dependence(
    df: DataFrame, model: Scorer, features: Sequence[str], points: int = GRID_POINTS
) -> DataFrame:
    """Compute the `mean_score` over all rows for each feature and `grid_value` in a single scoring pass."""
    grids = _build_feature_grids(model.filled(df), features, points)
    sums = _GridSweepProbe(
        {model.features.index(name): grids[name] for name in features}
    ).run(df, model, lit(0))
    means = sums.groupBy("position", "point_no", "grid_value").agg(
        expr("sum(total) / sum(scored) AS mean_score")
    )
    feature_expr = f"{sql.literal_at(model.features, 'position', 'STRING')} AS feature"
    return means.selectExpr(feature_expr, "point_no", "grid_value", "mean_score")
