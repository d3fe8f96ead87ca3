"""Gradient-boosted trees with log loss for large tables, trained on histograms aggregated across the cluster.

Each level of each tree requires a pass over all rows. MLlib traverses several cached objects per row in each pass, and
caches new ones for every tree. This implementation caches rows in blocks, with one byte per feature, and aggregates a
block at a time. Thresholds, gains and step sizes match `GBTClassifier`, so the model is the same up to rounding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from tabkiln.models.bins import split_thresholds
from tabkiln.models.forest import LEAF, Forest, Tree
from tabkiln.primitives.batches import to_matrix

# Upper bound on leaves * features, which limits the size of the histograms a task returns.
MAX_HISTOGRAMS = 2**12
MAX_DEPTH = 5

# Task size in cells (one-byte bin indices): the minimum that justifies launching a task, and the maximum allowed.
FEWEST_CELLS_PER_TASK = 2**21
MAX_CELLS_PER_TASK = 2**25

# Number of trees between updates of the cached margins. In between, each pass applies the pending trees on the fly.
TREES_PER_UPDATE = 10

# Capped because every margin update extends the blocks' RDD lineage, which is never checkpointed.
MAX_TREES = 500


class Block(NamedTuple):
    """A block of rows: bin indices in feature-major order, labels as -1 or 1, and margins (half the log-odds)."""

    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray | float = 0.0

    def after(self, stages: Sequence[Stage]) -> Block:
        margins = self.margins
        for stage in stages:
            margins = margins + (stage.weight * stage.means()).take(
                stage.nodes(self.bins, stage.depth)
            )
        return self._replace(margins=margins)


class Stage:
    """A regression tree over bin indices. Node 1 is the root, and node n has children 2n and 2n + 1.

    `moments` holds each node's row count, sum of residuals and sum of squared residuals. An unsplit node routes
    all its rows to its left child, so that every row reaches the last level.
    """

    def __init__(self, depth: int, weight: float):
        self.depth, self.weight = depth, weight
        self.feature = np.full(2 ** (depth + 1), LEAF)
        self.last_left_bin = np.zeros(len(self.feature), np.uint8)
        self.moments = np.zeros((3, len(self.feature)))

    def means(self) -> np.ndarray:
        return self.moments[1] / np.maximum(self.moments[0], 1)

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Return the ID of the node that each row reaches at the given level."""
        node_ids = np.ones(bins.shape[1], np.uint8)
        for parent_level in range(level):
            child_ids = node_ids + node_ids
            for node in range(2**parent_level, 2 ** (parent_level + 1)):
                if self.feature[node] != LEAF:
                    child_ids += (node_ids == node) & (
                        bins[self.feature[node]] > self.last_left_bin[node]
                    )
            node_ids = child_ids
        return node_ids.astype(np.intp)

    def split(self, node: int, histograms: np.ndarray) -> None:
        """Split a node to maximize variance reduction, given its moments by feature and bin. Ties go to the first."""
        left = histograms.cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        self.moments[:, node] = self.moments[:, 2 * node] = total[:, 0, 0]
        num_rows = max(self.moments[0, node], 1)
        variance = _variance(self.moments[:, node])
        gains = (
            variance
            - left[0] / num_rows * _variance(left)
            - right[0] / num_rows * _variance(right)
        )
        gains[(left[0] == 0) | (right[0] == 0)] = 0
        feature, bin_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, bin_idx] > 0 and variance >= np.finfo(float).eps:
            self.feature[node], self.last_left_bin[node] = feature, bin_idx
            self.moments[:, 2 * node], self.moments[:, 2 * node + 1] = (
                left[:, feature, bin_idx],
                right[:, feature, bin_idx],
            )

    def tree(self, thresholds: Sequence[np.ndarray]) -> Tree:
        """Convert the stage to a tree over raw feature values that outputs its contribution to the log-odds."""
        values = 2 * self.weight * self.means()
        impurities = self.weight * _variance(self.moments)
        queue, nodes = [1], []
        for node in queue:
            feature = self.feature[node]
            split = (0.0, LEAF, LEAF)
            if feature != LEAF:
                split = (
                    thresholds[feature][self.last_left_bin[node]],
                    len(queue),
                    len(queue) + 1,
                )
                queue += [2 * node, 2 * node + 1]
            nodes.append(
                (feature, *split, values[node], self.moments[0, node], impurities[node])
            )
        return Tree(*zip(*nodes))


def _variance(moments: np.ndarray) -> np.ndarray:
    num_rows = np.maximum(moments[0], 1)
    return (moments[2] - moments[1] ** 2 / num_rows) / num_rows


def supports(trees: int, depth: int, width: int) -> bool:
    """Return whether `boost` supports a model of this size. Other sizes should be fitted with MLlib."""
    return (
        1 <= trees <= MAX_TREES
        and 1 <= depth <= MAX_DEPTH
        and 2**depth * width <= MAX_HISTOGRAMS
    )


def boost(
    train_df: DataFrame,
    rows: int,
    width: int,
    trees: int,
    depth: int,
    step: float,
    seed: int,
) -> Forest:
    """Fit trees that sum to the log-odds of class 1, using all rows. Needs a finite `vector` and a 0 or 1 `label`."""
    thresholds = split_thresholds(train_df.select("vector"), rows, width, seed)
    bin_count = 1 + max(map(len, thresholds))
    num_cells = rows * width
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(num_cells / FEWEST_CELLS_PER_TASK),
        cores * math.ceil(num_cells / MAX_CELLS_PER_TASK / cores),
    )
    blocks = _build_blocks(train_df, thresholds, num_partitions).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    fitted_trees, pending = [], []
    try:
        for tree_idx in range(trees):
            if len(pending) == TREES_PER_UPDATE:
                blocks, pending = _update_margins(blocks, pending), []
            stage = Stage(depth, step if tree_idx else 1.0)
            for level in range(depth):
                histograms = blocks.map(
                    partial(
                        _compute_histograms,
                        pending,
                        stage,
                        level,
                        bin_count,
                        tree_idx == 0,
                    )
                ).reduce(add)
                for offset in range(2**level):
                    stage.split(2**level + offset, histograms[:, :, offset])
            pending.append(stage)
            fitted_trees.append(stage.tree(thresholds))
    finally:
        blocks.unpersist()
    return Forest.of(fitted_trees)


def _build_blocks(
    train_df: DataFrame, thresholds: Sequence[np.ndarray], num_partitions: int
) -> RDD[Block]:
    """Bin the rows into blocks, partitioned evenly and in a deterministic order so that sums are reproducible."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_matrix(batch["vector"], len(thresholds))
            labels = batch["label"].to_numpy()
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("A boosted classifier needs labels of 0 and 1")
            bins = np.array(list(map(np.searchsorted, thresholds, x.T)), np.uint8)
            yield pa.record_batch(
                {
                    "bins": [bins.tobytes()],
                    "signs": [(2 * labels - 1).astype(np.int8).tobytes()],
                }
            )

    def to_keyed_blocks(
        partition_idx: int, encoded_rows: Iterator[Row]
    ) -> Iterator[tuple[tuple[int, int], Block]]:
        for block_idx, row in enumerate(encoded_rows):
            bins = np.frombuffer(row.bins, np.uint8).reshape(len(thresholds), -1)
            yield (partition_idx, block_idx), Block(
                bins, np.frombuffer(row.signs, np.int8)
            )

    blocks = train_df.mapInArrow(
        encode_batches, "bins binary, signs binary"
    ).rdd.mapPartitionsWithIndex(to_keyed_blocks)
    return blocks.repartitionAndSortWithinPartitions(num_partitions, sum).values()


def _update_margins(blocks: RDD[Block], stages: Sequence[Stage]) -> RDD[Block]:
    """Cache new blocks whose margins include the given stages, and unpersist the old ones."""
    updated = blocks.map(lambda block: block.after(stages)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    updated.count()
    blocks.unpersist()
    return updated


def _compute_histograms(
    pending: Sequence[Stage],
    stage: Stage,
    level: int,
    bin_count: int,
    is_first: bool,
    block: Block,
) -> np.ndarray:
    """Compute a block's moments by feature, node at this level, and bin. The first tree fits the labels directly."""
    bins, signs, margins = block.after(pending)
    residuals = (
        1.0 * signs
        if is_first
        else 4.0 * signs / (1 + np.exp(np.minimum(2.0 * signs * margins, 700)))
    )
    weights = (None, residuals, residuals**2)
    node_offsets = (stage.nodes(bins, level) - 2**level) * bin_count
    histograms = np.empty((len(weights), len(bins), 2**level * bin_count))
    for feature, bin_indices in enumerate(bins):
        flat_indices = node_offsets + bin_indices
        for moment, weight in enumerate(weights):
            histograms[moment, feature] = np.bincount(
                flat_indices, weight, histograms.shape[2]
            )
    return histograms.reshape(len(weights), len(bins), 2**level, bin_count)
