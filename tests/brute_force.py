"""Naive single-machine reference implementations for verifying the library's results."""

import itertools
import math
import re
from datetime import datetime

import numpy as np
import pandas as pd


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def means(df: pd.DataFrame) -> pd.Series:
    df = df.astype(float)
    return df.mean().clip(df.min(), df.max())


def impute_mean(df: pd.DataFrame, train_df: pd.DataFrame | None = None) -> pd.DataFrame:
    return df.astype(float).fillna(
        means(df if train_df is None else train_df).fillna(0)
    )


def standardize(df: pd.DataFrame, train_df: pd.DataFrame | None = None) -> pd.DataFrame:
    train_df = impute_mean(df if train_df is None else train_df)
    return (impute_mean(df, train_df) - means(train_df)) / train_df.std(ddof=0).where(
        train_df.nunique() > 1, 1
    )


def most_frequent_value(values: pd.Series):
    counts = values.value_counts()
    return min(counts.index[counts == counts.max()])


def pca_scores(df: pd.DataFrame, n_components: int) -> np.ndarray:
    centred = (df - df.mean()).to_numpy(float)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:n_components]
    return (
        centred
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def calendar_features(timestamps: pd.Series) -> pd.DataFrame:
    parts = {
        part: getattr(timestamps.dt, part)
        for part in ("year", "month", "day", "dayofweek", "hour", "quarter")
    }
    return pd.DataFrame(parts | {"weekend": parts["dayofweek"] // 5})


def read_time(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}", text, re.ASCII
    ):
        return None
    try:
        return (
            datetime.strptime(text, "%m/%d/%Y")
            if "/" in text
            else datetime.fromisoformat(text)
        )
    except ValueError:
        return None


def logistic_weights(x, y) -> np.ndarray:
    """Return the weights (intercept last) that minimise summed log loss plus half the squared weights (L2 penalty)."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(120):
        p = sigmoid(design @ weights)
        gradient = design.T @ (p - np.asarray(y, float)) + penalty @ weights
        weights -= 0.4 * np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty, gradient
        )
    return weights


def logistic_probabilities(x, y, x_test) -> np.ndarray:
    weights = logistic_weights(x, y)
    return sigmoid(np.asarray(x_test, float) @ weights[:-1] + weights[-1])


def lasso_weights(x, y, penalty: float) -> np.ndarray:
    design = np.column_stack([x, np.ones(len(x))])
    step_size = 4 * len(design) / np.linalg.norm(design, 2) ** 2
    weights = np.zeros(design.shape[1])
    for _ in range(20_000):
        weights -= (
            step_size
            * (design.T @ (sigmoid(design @ weights) - np.asarray(y)))
            / len(design)
        )
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(
            np.abs(weights[:-1]) - step_size * penalty, 0
        )
    return weights[:-1]


def auc(actual: pd.Series, score: pd.Series) -> float:
    n_positives = (actual == 1).sum()
    return (score.rank()[actual == 1].mean() - (n_positives + 1) / 2) / (
        len(actual) - n_positives
    )


def kendall_tau(x: np.ndarray, y: np.ndarray) -> float:
    concordance = untied_x = untied_y = 0
    for i in range(len(x)):
        signs_x = np.sign(x[i] - x[:i])
        signs_y = np.sign(y[i] - y[:i])
        concordance += signs_x @ signs_y
        untied_x += signs_x @ signs_x
        untied_y += signs_y @ signs_y
    return (
        concordance / math.sqrt(untied_x * untied_y)
        if untied_x and untied_y
        else math.nan
    )


def donors_by_distance(df: pd.DataFrame):
    """Yield (row ID, column, sorted donor distances) for each missing value. The input must be sorted by ID."""
    values = df.to_numpy(float)
    for row_id, row in zip(df.index, values):
        if np.isnan(row).any():
            squared_diffs = (values - row) ** 2
            n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
            sum_squares = np.ascontiguousarray(np.nan_to_num(squared_diffs)).sum(axis=1)
            distances = pd.Series(
                np.sqrt(len(row) / np.maximum(n_shared, 1) * sum_squares), df.index
            )
            for col_idx in np.flatnonzero(np.isnan(row)):
                donor_distances = distances[
                    (n_shared > 0) & ~np.isnan(values[:, col_idx])
                ]
                yield row_id, df.columns[col_idx], donor_distances.sort_values(
                    kind="stable"
                )


def isolation_scores(x: np.ndarray, trees: int = 100) -> np.ndarray:
    rng = np.random.default_rng(7)
    sample_size = min(256, len(x))

    def expected_depth(n: int) -> float:
        return (
            2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
            if n > 2
            else max(n - 1, 0)
        )

    def compute_depths(
        sample: np.ndarray, points: np.ndarray, depth: int
    ) -> np.ndarray:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            return np.full(len(points), depth + expected_depth(len(sample)), float)
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        depths = np.empty(len(points))
        for compare in (np.less_equal, np.greater):
            mask = compare(points[:, feature], threshold)
            depths[mask] = compute_depths(
                sample[compare(sample[:, feature], threshold)], points[mask], depth + 1
            )
        return depths

    mean_depth = np.mean(
        [
            compute_depths(rng.choice(x, sample_size, replace=False), x, 0)
            for _ in range(trees)
        ],
        axis=0,
    )
    return 2 ** (-mean_depth / expected_depth(sample_size))


def distances_to(x: np.ndarray, centroids) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(x - centroid, axis=1) for centroid in centroids]
    )


def cluster_means(x: np.ndarray, labels) -> list[np.ndarray]:
    return [x[np.asarray(labels) == label].mean(axis=0) for label in np.unique(labels)]


def best_kmeans_cost(x: np.ndarray, k: int, n_runs: int = 10) -> float:
    rng, costs = np.random.default_rng(7), []
    for _ in range(n_runs):
        centroids = [rng.choice(x)]
        while len(centroids) < k:
            squared_distances = distances_to(x, centroids).min(axis=1) ** 2
            centroids.append(
                rng.choice(x, p=squared_distances / squared_distances.sum())
            )
        for _ in range(50):
            centroids = cluster_means(x, distances_to(x, centroids).argmin(axis=1))
        costs.append((distances_to(x, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def _grow_tree(x, target, rows, max_depth, select_features, gains):
    """Grow a regression tree with exact splits, accumulate per-feature `gains`, and yield each leaf's row indices."""
    best_split = 1e-12, None, None
    for feature in select_features() if max_depth and np.ptp(target[rows]) else []:
        sorted_rows = rows[np.argsort(x[rows, feature])]
        n_left = np.arange(1, len(rows))
        left_sums = (target[sorted_rows] - target[rows].mean()).cumsum()[:-1]
        gain = (
            left_sums**2
            * len(rows)
            / (n_left * (len(rows) - n_left))
            * (np.diff(x[sorted_rows, feature]) > 0)
        )
        if gain.max() > best_split[0]:
            best_split = gain.max(), feature, np.split(sorted_rows, [gain.argmax() + 1])
    gain, feature, children = best_split
    if children is None:
        yield rows
        return
    gains[feature] += gain
    for child_rows in children:
        yield from _grow_tree(
            x, target, child_rows, max_depth - 1, select_features, gains
        )


def forest_importances(x: np.ndarray, y: np.ndarray, trees: int = 60) -> np.ndarray:
    rng = np.random.default_rng(7)
    gains = np.zeros(x.shape[1])
    for _ in range(trees):
        rows = rng.integers(len(x), size=len(x))
        list(
            _grow_tree(
                x,
                y,
                rows,
                30,
                lambda: rng.permutation(len(gains))[: math.isqrt(len(gains))],
                gains,
            )
        )
    return gains / gains.sum()


def boosting_importances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    margin = np.full(len(x), math.log(y.mean() / (1 - y.mean())))
    gains = np.zeros(x.shape[1])
    for _ in range(100):
        p = sigmoid(margin)
        for leaf in _grow_tree(
            x, y - p, np.arange(len(x)), 3, lambda: range(len(gains)), gains
        ):
            margin[leaf] += 0.1 * (y - p)[leaf].sum() / (p * (1 - p))[leaf].sum()
    return gains / gains.sum()


def shapley_values(value_fn, players: list[int]) -> dict[int, np.ndarray]:
    """Compute exact Shapley values by evaluating `value_fn` on every coalition."""
    sizes = range(len(players) + 1)
    values = {
        frozenset(c): value_fn(set(c))
        for size in sizes
        for c in itertools.combinations(players, size)
    }
    return {
        player: sum(
            (values[coalition | {player}] - value)
            / (len(players) * math.comb(len(players) - 1, len(coalition)))
            for coalition, value in values.items()
            if player not in coalition
        )
        for player in players
    }


class StoredModel:
    """A model loaded from the `saved_` tables and evaluated leaf by leaf."""

    def __init__(self, models: pd.DataFrame, trees: pd.DataFrame, name: str):
        self.name = name
        self.header = models.set_index("model_name").loc[name]
        self.trees = list(trees[trees.model_name == name].itertuples())

    def filled(self, df: pd.DataFrame) -> np.ndarray:
        return np.where(df.isna(), self.header.fill_values, df.to_numpy(float))

    def _leaves(self, tree, node=0, path=()):
        """Yield each leaf's output contribution and its path of (feature, threshold, is_left, cover fraction)."""
        if tree.split_feature[node] < 0:
            yield tree.node_value[node] / (
                len(self.trees) if self.name == "random_forest" else 1
            ), path
            return
        for is_left, child in (
            (True, tree.left_child[node]),
            (False, tree.right_child[node]),
        ):
            split = (
                tree.split_feature[node],
                tree.threshold[node],
                is_left,
                tree.cover[child] / tree.cover[node],
            )
            yield from self._leaves(tree, child, (*path, split))

    @staticmethod
    def _reach(path, x: np.ndarray, coalition) -> np.ndarray:
        return math.prod(
            ((x[:, i] <= threshold) == is_left) if i in coalition else frac
            for i, threshold, is_left, frac in path
        )

    def output(self, x: np.ndarray, coalition=range(20)) -> np.ndarray:
        if not self.trees:
            return self.header.intercept + x @ self.header.weights
        leaf_sum = sum(
            value * self._reach(path, x, coalition)
            for t in self.trees
            for value, path in self._leaves(t)
        )
        return leaf_sum + (0 if self.name == "random_forest" else self.header.intercept)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return (
            self.output(x) if self.name == "random_forest" else sigmoid(self.output(x))
        )

    def contributions(self, x: np.ndarray) -> np.ndarray:
        shap_values = np.zeros(x.shape)
        for value, path in (leaf for tree in self.trees for leaf in self._leaves(tree)):
            features = sorted({split[0] for split in path})
            for feature, weight in shapley_values(
                lambda coalition: self._reach(path, x, coalition), features
            ).items():
                shap_values[:, feature] += value * weight
        return shap_values

    def gains(self) -> np.ndarray:
        """Return the impurity decrease per tree and feature."""
        feature_gains = np.zeros((len(self.trees), len(self.header.fill_values)))
        for tree_idx, tree in enumerate(self.trees):
            node_cost = tree.cover * tree.impurity
            for node in np.flatnonzero(tree.split_feature >= 0):
                gain = (
                    node_cost[node]
                    - node_cost[tree.left_child[node]]
                    - node_cost[tree.right_child[node]]
                )
                feature_gains[tree_idx, tree.split_feature[node]] += gain
        return feature_gains
