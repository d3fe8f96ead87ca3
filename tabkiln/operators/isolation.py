"""Multivariate anomaly detection with an isolation forest (Liu, Ting and Zhou, 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tabkiln.functions import sql
from tabkiln.functions.numeric import fingerprint, uniform_draw
from tabkiln.models.forest import LEAF, Forest, Tree
from tabkiln.operators.base import TransformerStep, EstimatorStep
from tabkiln.primitives.batches import map_vectors, to_matrix
from tabkiln.primitives.quantiles import medians, quantiles
from tabkiln.runtime import DEFAULT_SEED, cached, run_concurrently, materialize

SCORE_COL = "anomaly_score"
FLAG_COL = "is_anomaly"

TREE_SCHEMA = (
    "tree int, feature array<bigint>, threshold array<double>, left array<bigint>, right array<bigint>, "
    "value array<double>"
)


def average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_rows` rows."""
    if n_rows <= 2:
        return float(n_rows == 2)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def _build_isolation_tree(
    points: np.ndarray, rng: np.random.Generator
) -> dict[str, list]:
    """Split points at random until they are isolated or the depth limit is reached. Leaves store path lengths."""
    max_depth = math.ceil(math.log2(len(points)))
    nodes, queue = [], [(points, 0)]
    for rows, depth in queue:
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            nodes.append(
                (LEAF, 0.0, LEAF, LEAF, depth + average_path_length(len(rows)))
            )
            continue
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        nodes.append((feature, threshold, len(queue), len(queue) + 1, 0.0))
        left_mask = rows[:, feature] <= threshold
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return dict(
        zip(("feature", "threshold", "left", "right", "value"), map(list, zip(*nodes)))
    )


def _feature_array(columns: Sequence[str]) -> Column:
    return expr(sql.array(sql.filled(name, 0.0) for name in columns))


@dataclass
class IsolationForest(EstimatorStep):
    """Fits a model that flags the most anomalous `contamination` fraction of rows. Missing values are treated as 0."""

    columns: Sequence[str]
    contamination: float = 0.1
    trees: int = 100
    rows_per_tree: int = 256
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> IsolationForestModel:
        detector = self._without_threshold(df)
        with cached(df.select(detector.score().alias(SCORE_COL))) as scores_df:
            return self._calibrated(detector, scores_df)

    def fit_and_flag(
        self, df: DataFrame, keep_cols: Sequence[str] | None = None
    ) -> tuple[IsolationForestModel, DataFrame]:
        """Return the fitted detector and the flagged training rows, optionally projected to `keep_cols`.

        The scores are materialized so that each row is scored only once.
        """
        detector = self._without_threshold(df)
        scored_df = materialize(
            df.select(
                *map(sql.col, keep_cols or df.columns),
                detector.score().alias(SCORE_COL),
            )
        )
        detector = self._calibrated(detector, scored_df)
        return detector, scored_df.withColumn(
            FLAG_COL, col(SCORE_COL) > detector.threshold
        )

    def _without_threshold(self, df: DataFrame) -> IsolationForestModel:
        points_df = df.select(_feature_array(self.columns).alias("point")).withColumn(
            "content", expr(fingerprint("point"))
        )
        n_rows = df.count()
        sample_size = min(self.rows_per_tree, n_rows)
        pool_size = min(n_rows, 2 * self.trees * sample_size + 1000)
        forest = self._grow(
            self._pool(points_df, pool_size / max(n_rows, 1)), pool_size, sample_size
        )
        return IsolationForestModel(
            list(self.columns), forest, sample_size, threshold=1.0
        )

    def _calibrated(
        self, detector: IsolationForestModel, scored_df: DataFrame
    ) -> IsolationForestModel:
        (threshold,) = quantiles(scored_df, [SCORE_COL], [1 - self.contamination])[
            SCORE_COL
        ]
        return detector if threshold is None else replace(detector, threshold=threshold)

    def _pool(self, points_df: DataFrame, fraction: float) -> DataFrame:
        """Sample a fraction of the rows by content hash, independently of row order and partitioning.

        Each group of duplicates contributes that fraction of its rows, with stochastic rounding. The copies are
        numbered so that the trees can sample them independently.
        """
        n_copies_sql = f"floor(count * {sql.literal(fraction)} + {uniform_draw(['content'], self.seed, 'pool')}) AS drawn"
        sampled_hashes_df = (
            points_df.groupBy("content")
            .count()
            .selectExpr("content", n_copies_sql)
            .filter("drawn > 0")
        )
        # Safe to broadcast: the number of sampled hashes is roughly the pool size, regardless of the table size.
        grouped = points_df.join(broadcast(sampled_hashes_df), "content").groupBy(
            "content", "drawn"
        )
        return grouped.agg(F.min("point").alias("point")).withColumn(
            "copy", expr("explode(sequence(1L, drawn))")
        )

    def _grow(self, pool_df: DataFrame, pool_size: int, sample_size: int) -> Forest:
        """Subsample each tree's rows from a shared, bounded pool and build the trees on the executors."""
        n_features, seed = len(self.columns), self.seed
        candidates_df = (
            pool_df.selectExpr(
                "point",
                "xxhash64(content, copy) AS key",
                f"explode(sequence(1, {self.trees})) AS tree",
            )
            .selectExpr(
                "tree",
                "point",
                f"{uniform_draw(['key', 'tree'], seed, 'isolation')} AS draw",
            )
            .filter(col("draw") < (1.5 * sample_size + 50) / max(pool_size, 1))
        )

        def build_tree(group: pa.Table) -> pa.Table:
            tree_id = group["tree"][0].as_py()
            points = to_matrix(group.sort_by("draw")["point"][:sample_size], n_features)
            nodes = _build_isolation_tree(
                points, np.random.default_rng([seed, tree_id])
            )
            return pa.table(
                {"tree": group["tree"][:1]}
                | {name: [values] for name, values in nodes.items()}
            )

        tree_rows = sorted(
            candidates_df.groupBy("tree")
            .applyInArrow(build_tree, TREE_SCHEMA)
            .collect()
        )
        return Forest.of([Tree(*row[1:]) for row in tree_rows], averaged=True)


@dataclass
class IsolationForestModel(TransformerStep):
    """Appends `anomaly_score` (in (0, 1], higher is more anomalous) and `is_anomaly` (score above the threshold)."""

    columns: list[str]
    forest: Forest
    rows_per_tree: int
    threshold: float

    def score(self) -> Column:
        path_length = map_vectors(
            _feature_array(self.columns),
            len(self.columns),
            self.forest.predict,
            "double",
        )
        return F.pow(
            2.0, -path_length / (average_path_length(self.rows_per_tree) or 1.0)
        )

    def drop_outliers(self, df: DataFrame) -> DataFrame:
        return df.filter(self.score() <= self.threshold)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SCORE_COL, self.score()).withColumn(
            FLAG_COL, col(SCORE_COL) > self.threshold
        )


@dataclass
class AnomalyReplacer(EstimatorStep):
    """Replaces all `columns` of anomalous rows with the column medians instead of dropping the rows."""

    columns: Sequence[str]
    contamination: float = 0.05
    seed: int = DEFAULT_SEED

    def _forest(self) -> IsolationForest:
        return IsolationForest(self.columns, self.contamination, seed=self.seed)

    def _fit(self, df: DataFrame) -> AnomalyReplacerModel:
        return AnomalyReplacerModel(
            *run_concurrently(
                lambda: self._forest().fit(df), lambda: medians(df, self.columns)
            )
        )

    def fit_and_replace(self, df: DataFrame) -> tuple[AnomalyReplacerModel, DataFrame]:
        """Return the fitted model and the transformed training rows, including the score and flag columns."""
        (detector, flagged_df), column_medians = run_concurrently(
            lambda: self._forest().fit_and_flag(df), lambda: medians(df, self.columns)
        )
        replacer = AnomalyReplacerModel(detector, column_medians)
        return replacer, replacer.neutralise(flagged_df)


@dataclass
class AnomalyReplacerModel(TransformerStep):
    detector: IsolationForestModel
    medians: dict[str, float | None]

    def neutralise(self, flagged_df: DataFrame) -> DataFrame:
        exprs = {
            c: f"IF({FLAG_COL}, {sql.literal(median)}, {sql.number(c)})"
            for c, median in self.medians.items()
        }
        return sql.with_columns(flagged_df, exprs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.neutralise(self.detector.transform(df)).drop(SCORE_COL, FLAG_COL)

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.medians, "replace_anomalies")
