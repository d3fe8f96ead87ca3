"""Tree ensembles stored as flat arrays, so a task can evaluate all trees on a batch of rows at once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabkiln.primitives.batches import chunk_slices

LEAF = -1

# Row-tree pairs traversed per chunk; small enough for the working arrays to stay in the CPU cache.
TRAVERSALS_PER_CHUNK = 2**15


class Tree(NamedTuple):
    """A decision tree as per-node arrays, root first. Values <= the threshold go left. Leaves have feature -1."""

    feature: Sequence[int]
    threshold: Sequence[float]
    left: Sequence[int]
    right: Sequence[int]
    value: Sequence[float]
    cover: Sequence[float] = ()
    impurity: Sequence[float] = ()


@dataclass
class Forest:
    """A tree ensemble as concatenated node arrays. The prediction is `offset + sum(leaf values) / divisor`.

    Both children of a leaf point to the leaf itself, so every row reaches its leaf in `depth` steps. For `predict`
    and for Shapley values, `value` may also be a matrix with one column per output.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    impurity: np.ndarray
    depth: int
    averaged: bool
    offset: float

    @classmethod
    def of(
        cls, trees: Sequence[Tree], averaged: bool = False, offset: float = 0.0
    ) -> Forest:
        def concat_field(name: str, dtype: type) -> np.ndarray:
            return np.concatenate(
                [getattr(tree, name) for tree in trees] or [[]]
            ).astype(dtype)

        sizes = np.array([len(tree.feature) for tree in trees], np.int64)
        roots = np.cumsum(sizes) - sizes
        feature = concat_field("feature", np.int64)
        is_split = feature != LEAF
        children = np.column_stack(
            [concat_field("left", np.int64), concat_field("right", np.int64)]
        )
        children = np.where(
            is_split[:, None],
            children + np.repeat(roots, sizes)[:, None],
            np.c_[: len(feature)],
        )
        depth, level = 0, roots
        while is_split[level].any():
            depth = depth + 1
            level = children[level[is_split[level]]].ravel()
        threshold, value, cover, impurity = (
            concat_field(f, float) for f in ("threshold", "value", "cover", "impurity")
        )
        return cls(
            roots,
            feature,
            threshold,
            children,
            value,
            cover,
            impurity,
            depth,
            averaged,
            offset,
        )

    @property
    def divisor(self) -> int:
        return max(len(self.roots), 1) if self.averaged else 1

    def bin_edges(self, feature: int) -> np.ndarray:
        """Return a feature's upper bin edges: its sorted distinct split thresholds, followed by infinity."""
        return np.unique(np.append(self.threshold[self.feature == feature], np.inf))

    def cut(self, max_depth: int) -> Forest:
        """Prune a binary classification forest to `max_depth`, merging sibling leaves that predict the same class."""

        def prune_subtree(node: int, remaining_depth: int) -> list[tuple]:
            """Return the pruned subtree's nodes in preorder, with child indices relative to their parent."""
            stats = self.value[node], self.cover[node], self.impurity[node]
            if remaining_depth and self.feature[node] != LEAF:
                left, right = (
                    prune_subtree(child, remaining_depth - 1)
                    for child in self.children[node]
                )
                if (
                    len(left) + len(right) > 2
                    or (self.value[self.children[node]] > 0.5).sum() == 1
                ):
                    return [
                        (
                            self.feature[node],
                            self.threshold[node],
                            1,
                            1 + len(left),
                            *stats,
                        ),
                        *left,
                        *right,
                    ]
            return [(LEAF, 0.0, 0, 0, *stats)]

        def prune_tree(root: int) -> Tree:
            tree = Tree(*map(np.array, zip(*prune_subtree(root, max_depth))))
            node_ids = np.arange(len(tree.feature))
            return tree._replace(left=node_ids + tree.left, right=node_ids + tree.right)

        return Forest.of(list(map(prune_tree, self.roots)), self.averaged, self.offset)

    def _child(self, node: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
        return self.children.take(
            2 * node + (feature_values > self.threshold.take(node))
        )

    def _paths(self, x: np.ndarray) -> list[np.ndarray]:
        """Return the decision paths as one (row, tree) matrix of node indices per level, from roots to leaves."""
        row_offsets = np.c_[: len(x)] * x.shape[1]
        levels = [np.tile(self.roots, (len(x), 1))]
        for _ in range(self.depth):
            levels.append(
                self._child(
                    levels[-1], x.take(row_offsets + self.feature.take(levels[-1]))
                )
            )
        return levels

    def predict(self, x: np.ndarray) -> np.ndarray:
        sums = np.empty((len(x), *self.value.shape[1:]))
        for chunk in chunk_slices(
            len(x), TRAVERSALS_PER_CHUNK // max(len(self.roots), 1)
        ):
            sums[chunk] = self.value[self._paths(x[chunk])[-1]].sum(axis=1)
        return self.offset + sums / self.divisor

    def predict_replaced(
        self, x: np.ndarray, replacements: Iterable[tuple[int, np.ndarray]]
    ) -> np.ndarray:
        """Predict with one feature replaced at a time, returning one column per column of each replacement matrix.

        Each matrix has one row per row of `x`, or a single row that is broadcast to all. A decision path can only
        change below the first node that splits on the feature, so only those subtrees are traversed again.
        """
        paths = np.stack(self._paths(x), axis=2)
        split_features = self.feature.astype(np.int32).take(paths)
        leaf_values = self.value.take(paths[:, :, -1])
        baseline_sums = leaf_values.sum(axis=1)
        outputs = []
        for feature, values in replacements:
            matches = np.flatnonzero(split_features == feature)
            first_matches = matches[np.diff(matches // paths.shape[2], prepend=-1) > 0]
            path_ids = first_matches // paths.shape[2]
            rows = path_ids // max(len(self.roots), 1)
            unaffected_sums = baseline_sums - np.bincount(
                rows, leaf_values.take(path_ids), len(x)
            )
            order = values.argsort(axis=1)
            sums = self._walk_again(
                x,
                feature,
                np.take_along_axis(values, order, 1),
                rows,
                paths.take(first_matches),
            )
            outputs.append(
                unaffected_sums[:, None]
                + np.take_along_axis(sums, order.argsort(axis=1), 1)
            )
        return self.offset + np.hstack(outputs) / self.divisor

    def _walk_again(
        self,
        x: np.ndarray,
        feature: int,
        values: np.ndarray,
        row: np.ndarray,
        node: np.ndarray,
    ) -> np.ndarray:
        """Sum the leaf values reached from the given start nodes, per row and replacement value.

        The values are sorted, so they are tracked as index ranges that divide at each split on the feature. A leaf
        adds its value at the start of its range and subtracts it at the end; a cumulative sum gives the totals.
        """
        num_values = values.shape[1]
        deltas = np.zeros(len(x) * (num_values + 1))
        start, end = np.zeros(len(row), np.int64), np.full(len(row), num_values)
        while len(row):
            split_feature = self.feature.take(node)
            leaf = np.flatnonzero(split_feature == LEAF)
            match = np.flatnonzero(split_feature == feature)
            other = np.flatnonzero((split_feature != LEAF) & (split_feature != feature))
            for bound, sign in ((start, 1), (end, -1)):
                indices = row[leaf] * (num_values + 1) + bound[leaf]
                deltas += np.bincount(
                    indices, sign * self.value[node[leaf]], len(deltas)
                )

            thresholds = self.threshold[node[match]]
            if len(values) == 1:
                mid = np.searchsorted(values[0], thresholds, side="right")
            else:
                mid = (values.T.take(row[match], axis=1) <= thresholds).sum(axis=0)
            mid = np.clip(mid, start[match], end[match])
            next_node = self._child(
                node[other], x.take(row[other] * x.shape[1] + split_feature[other])
            )
            node = np.concatenate(
                [next_node, *self.children.take(node[match], axis=0).T]
            )
            row = np.concatenate([row[other], row[match], row[match]])
            start, end = np.concatenate(
                [start[other], start[match], mid]
            ), np.concatenate([end[other], mid, end[match]])
            non_empty = np.flatnonzero(start < end)
            row, node, start, end = (
                array.take(non_empty) for array in (row, node, start, end)
            )
        return deltas.reshape(len(x), num_values + 1).cumsum(axis=1)[:, :-1]

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's share of impurity decrease, weighting averaged trees equally, boosted trees by gain."""
        splits = np.flatnonzero(self.feature != LEAF)
        node_cost = self.cover * self.impurity
        gains = np.zeros((len(self.roots), num_features))
        tree_ids = np.searchsorted(self.roots, splits, side="right") - 1
        np.add.at(
            gains,
            (tree_ids, self.feature[splits]),
            node_cost[splits] - node_cost[self.children[splits]].sum(axis=1),
        )
        if self.averaged:
            gains = gains[gains.sum(axis=1) > 0]
            gains /= gains.sum(axis=1, keepdims=True)
        return gains.sum(axis=0) / (gains.sum() if gains.sum() > 0 else 1.0)
