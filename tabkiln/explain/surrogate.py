"""Local linear surrogate models based on LIME (Ribeiro, Singh and Guestrin, 2016).

Perturbed samples draw each feature independently from its marginal distribution. Each sample is encoded as binary
indicators of which features fall in the same quartile bin as the explained row, and is weighted according to the
number of matches. The explanation is a ridge regression of the model's score on these indicators.

The samples are independent of the explained row, so they are generated and scored once, for any model type.
Each row then only needs a small weighted regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabkiln.functions import sql
from tabkiln.models.scorers import Scorer
from tabkiln.primitives.batches import chunk_slices, map_vectors, to_matrix
from tabkiln.primitives.quantiles import QUARTILES, quantiles
from tabkiln.primitives.sampling import sample_rows
from tabkiln.runtime import DEFAULT_SEED, run_concurrently

NUM_SAMPLES = 5000
NUM_TOP_FEATURES = 10
KERNEL_WIDTH_FACTOR = 0.75
RIDGE_PENALTY = 1.0

BINS = len(QUARTILES) + 1
CELLS_PER_CHUNK = 2**22


@dataclass
class _Neighbourhood:
    """Per-feature quartiles, perturbed samples and their model scores."""

    quartiles: np.ndarray
    perturbed: np.ndarray
    scores: np.ndarray

    def _bins(self, x: np.ndarray) -> np.ndarray:
        """Return each value's column index in the one-hot encoding of (feature, bin) pairs."""
        return (x[:, :, None] > self.quartiles).sum(axis=2) + BINS * np.arange(
            x.shape[1]
        )

    def _indicators(self, x: np.ndarray) -> np.ndarray:
        indicators = np.zeros((len(x), BINS * x.shape[1]), np.float32)
        np.put_along_axis(indicators, self._bins(x), 1.0, axis=1)
        return indicators

    def surrogate_weights(self, x: np.ndarray) -> np.ndarray:
        samples = np.column_stack([self._indicators(self.perturbed), self.scores])
        weights = np.empty(x.shape)
        for chunk in chunk_slices(
            len(x), CELLS_PER_CHUNK // max(len(samples), x.shape[1] ** 2)
        ):
            weights[chunk] = self._fit(x[chunk], samples)
        return weights

    def _fit(self, x: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Fit a weighted ridge regression with an unpenalised intercept for each row of `x`."""
        dim, bins = x.shape[1], self._bins(x)
        match_counts = (
            self._indicators(x) @ samples[:, :-1].T.astype(np.float32)
        ).astype(np.min_scalar_type(dim))
        proximity = np.exp(-np.arange(dim, -1, -1) / (2 * KERNEL_WIDTH_FACTOR**2 * dim))

        # Row j of a Gram matrix depends only on the samples in the explained row's bin for feature j, so rows in
        # the same bin share one matrix product. The matrix is symmetric, so only the upper triangle is computed.
        gram = np.zeros((len(x), dim, dim))
        xty = np.empty(x.shape)
        for bin_idx in np.unique(bins):
            j = bin_idx // BINS
            rows = np.flatnonzero(bins[:, j] == bin_idx)
            sample_idx = np.flatnonzero(samples[:, bin_idx])
            sums = (
                proximity.take(match_counts[rows].take(sample_idx, axis=1))
                @ samples[sample_idx, BINS * j :]
            )
            gram[rows, j, j:] = gram[rows, j:, j] = np.take_along_axis(
                sums, bins[rows, j:] - BINS * j, axis=1
            )
            xty[rows, j] = sums[:, -1]

        x_sums = gram.diagonal(axis1=1, axis2=2)
        weight_sum, y_sum = np.hsplit(
            proximity.take(match_counts) @ np.c_[np.ones(len(samples)), self.scores], 2
        )
        lhs = (
            gram
            - x_sums[:, :, None] * (x_sums / weight_sum)[:, None, :]
            + RIDGE_PENALTY * np.eye(dim)
        )
        rhs = xty - x_sums * y_sum / weight_sum
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]


def _score_local_matrix(
    spark: SparkSession, model: Scorer, x: np.ndarray
) -> np.ndarray:
    if kernel := model.kernel():
        return kernel.predict(x)
    df = spark.createDataFrame(
        pa.table([np.arange(len(x)), *x.T], ["_draw", *model.features])
    )
    return (
        model.score(df, "_score")
        .select("_draw", "_score")
        .toArrow()
        .sort_by("_draw")["_score"]
        .to_numpy()
    )


def _sample_neighbourhood(
    df: DataFrame, model: Scorer, id_col: str, size: int, seed: int
) -> _Neighbourhood:
    quartiles, sample = run_concurrently(
        lambda: quantiles(model.filled(df), model.features, QUARTILES),
        lambda: sample_rows(
            df.select(sql.col(id_col), model.vector().alias("_x")), size, [id_col], seed
        ).toArrow(),
    )
    dim = len(model.features)
    # Permute each column of the uniform sample separately to make the features independent.
    perturbed = np.random.default_rng(seed).permuted(
        np.resize(to_matrix(sample["_x"], dim), (size, dim)), axis=0
    )
    scores = _score_local_matrix(df.sparkSession, model, perturbed)
    return _Neighbourhood(np.array(list(quartiles.values()), float), perturbed, scores)


def local_surrogates(
    df: DataFrame,
    model: Scorer,
    id_col: str,
    explain_df: DataFrame | None = None,
    top_k: int = NUM_TOP_FEATURES,
    num_samples: int = NUM_SAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the `top_k` features by absolute `weight` for each row of `explain_df`, which defaults to `df`.

    Supports both classifiers and regressors. The bins and perturbed samples are derived from `df`.
    """
    neighbourhood = _sample_neighbourhood(df, model, id_col, num_samples, seed)
    weights = map_vectors(
        model.vector(),
        len(model.features),
        neighbourhood.surrogate_weights,
        "array<double>",
    )
    weights_df = (df if explain_df is None else explain_df).select(
        sql.col(id_col), weights.alias("weights")
    )
    sort_expr = "sort_array(transform(weights, (weight, position) -> struct(-abs(weight), position, weight)))"
    ranked_df = weights_df.selectExpr(
        "*", f"posexplode_outer(slice({sort_expr}, 1, {top_k})) AS (place, term)"
    )
    return ranked_df.selectExpr(
        sql.ident(id_col),
        "place + 1 AS feature_rank",
        f"{sql.literal_at(model.features, 'term.position', 'STRING')} AS feature",
        "term.weight",
    )
