"""Binary random forest classifiers for large tables, trained by distributed histogram aggregation.

Each tree level takes one pass over all rows. MLlib runs each row through all trees in turn, so nearly every histogram
update misses the CPU cache, and it stores up to 16 bytes per row and tree. Here the rows are cached in blocks, with one
byte per feature and per tree, and each task processes one tree at a time. Samples, thresholds and gains match
`RandomForestClassifier`, so the resulting trees are identical.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, spark_partition_id

from tabkiln.models.bins import BINS, split_thresholds
from tabkiln.models.draws import FeatureSubsetSampler, bootstrap
from tabkiln.models.forest import LEAF, Forest, Tree
from tabkiln.primitives.batches import to_matrix

MAX_DEPTH = 12

# When a level's histograms exceed this size, MLlib uses several passes and samples features in a different order.
MAX_LEVEL_BYTES = 2**28

# A block's working arrays should fit in the CPU cache. A task holds all its blocks in memory at once.
ROWS_PER_BLOCK = 2**16
BYTES_PER_TASK = 2**26

FRAGMENT_SCHEMA = "block long, start long, cells binary"


class Block(NamedTuple):
    """A block of binned rows. `codes` holds `2 * bin + label` per feature; `draws` holds bootstrap counts per tree."""

    codes: np.ndarray
    draws: np.ndarray


class Frontier(NamedTuple):
    """A tree's existing splits, its open `nodes` on the next level, and each open node's candidate features."""

    feature: np.ndarray
    last_left_bin: np.ndarray
    nodes: np.ndarray
    candidates: np.ndarray

    def histograms(
        self, blocks: Sequence[Block], tree: int, bin_count: int
    ) -> np.ndarray:
        """Count the tree's bootstrap rows in these blocks by open node, candidate feature, bin and label."""
        level_size = len(self.feature)
        num_candidates = self.candidates.shape[1]
        split_features = np.maximum(self.feature, 0)
        last_left_code = 2 * self.last_left_bin + 1
        candidates = np.zeros((num_candidates, level_size), np.intp)
        candidates[:, self.nodes - level_size] = self.candidates.T
        totals = np.zeros((num_candidates, level_size * bin_count * 2))
        for codes, draws in blocks:
            rows = np.flatnonzero(draws[tree] > 0)
            weights = draws[tree].take(rows).astype(float)
            row_offsets = rows * codes.shape[1]
            node = np.ones_like(rows)
            for _ in range(level_size.bit_length() - 1):
                node += node + (
                    codes.take(row_offsets + split_features.take(node))
                    > last_left_code.take(node)
                )
            node -= level_size
            node_offsets = node * (bin_count * 2)
            for total, feature in zip(totals, candidates):
                total += np.bincount(
                    node_offsets + codes.take(row_offsets + feature.take(node)),
                    weights,
                    len(total),
                )
        counts = totals.astype(np.min_scalar_type(int(totals.max())))
        return counts.reshape(num_candidates, level_size, bin_count, 2).swapaxes(0, 1)[
            self.nodes - level_size
        ]


class Splits(NamedTuple):
    """The best split per open node: whether it has positive gain, its candidate and bin, and counts by side and label."""

    useful: np.ndarray
    candidate: np.ndarray
    last_left_bin: np.ndarray
    sides: np.ndarray

    @classmethod
    def best(cls, histograms: np.ndarray) -> Splits:
        """Select the split with the largest Gini impurity decrease for each node, taking the first on ties."""
        left = histograms.cumsum(axis=2, dtype=float).reshape(len(histograms), -1, 2)
        parent = left[:, -1:]
        right, gains = parent - left, _gini(parent)
        for child in left, right:
            gains = np.where(
                _row_counts(child) > 0,
                gains
                - _row_counts(child)
                / np.maximum(_row_counts(parent), 1)
                * _gini(child),
                -1,
            )
        best = np.arange(len(gains)), gains.argmax(axis=1)
        return cls(
            gains[best] > 0,
            *np.divmod(best[1], histograms.shape[2]),
            np.stack([left[best], right[best]], 1),
        )


class TreeBuilder:
    """Builds a tree level by level. Node 1 is the root, node n has children 2n and 2n + 1, and `counts` are by label."""

    def __init__(self, max_depth: int):
        self.feature = np.full(2 ** (max_depth + 1), LEAF)
        self.last_left_bin = np.zeros(len(self.feature), np.uint8)
        self.counts = np.zeros((len(self.feature), 2))
        self.open = np.array([1])

    def frontier(self, level: int, candidates: np.ndarray) -> Frontier:
        return Frontier(
            self.feature[: 2**level],
            self.last_left_bin[: 2**level],
            self.open,
            candidates,
        )

    def split(self, candidates: np.ndarray, splits: Splits) -> None:
        """Split the open nodes with positive gain, in reverse order. Impure children become the next open nodes."""
        selected = np.flatnonzero(splits.useful)[::-1]
        parents = self.open[selected]
        children = (2 * parents[:, None] + [0, 1]).ravel()
        self.feature[parents] = candidates[selected, splits.candidate[selected]]
        self.last_left_bin[parents] = splits.last_left_bin[selected]
        self.counts[self.open], self.counts[children] = splits.sides.sum(
            axis=1
        ), splits.sides[selected].reshape(-1, 2)
        self.open = children[self.counts[children].all(axis=1)]

    def tree(self, thresholds: Sequence[np.ndarray]) -> Tree:
        """Build a `Tree` that predicts the probability of class 1, mapping bin indices back to feature thresholds."""
        parents = np.flatnonzero(self.feature != LEAF)
        nodes = np.append(1, 2 * parents[:, None] + [0, 1])
        feature = self.feature[nodes]
        counts = self.counts[nodes]
        left = np.searchsorted(nodes, 2 * nodes)
        node_thresholds = [
            0.0 if f == LEAF else thresholds[f][b]
            for f, b in zip(feature, self.last_left_bin[nodes])
        ]
        cover = _row_counts(counts)
        return Tree(
            feature,
            node_thresholds,
            left,
            left + 1,
            counts[:, 1] / np.maximum(cover, 1),
            cover,
            _gini(counts),
        )


def _row_counts(counts: np.ndarray) -> np.ndarray:
    return counts[..., 0] + counts[..., 1]


def _gini(counts: np.ndarray) -> np.ndarray:
    total = np.maximum(_row_counts(counts), 1)
    return 1 - (counts[..., 0] / total) ** 2 - (counts[..., 1] / total) ** 2


def _features_per_node(width: int) -> int:
    return math.ceil(math.sqrt(width))


def supports(trees: int, max_depth: int, width: int) -> bool:
    """Return whether `fit_forest` supports a forest of this size. Use MLlib otherwise."""
    if trees < 2 or not 1 <= max_depth <= MAX_DEPTH:
        return False
    # Sampled thresholds can produce one or two more bins than requested.
    return (
        8 * trees * 2**max_depth * _features_per_node(width) * (BINS + 2)
        <= MAX_LEVEL_BYTES
    )


def fit_forest(
    labelled_df: DataFrame, rows: int, width: int, trees: int, max_depth: int, seed: int
) -> Forest:
    """Fit a forest that predicts the probability of class 1, using all `rows` of a finite `vector` and a 0/1 `label`.

    The input's partitioning and row order must be deterministic across reads.
    """
    spark = labelled_df.sparkSession
    thresholds = split_thresholds(labelled_df.select("vector"), rows, width, seed)
    bin_count = 1 + max(map(len, thresholds))
    feature_sampler = FeatureSubsetSampler(
        spark, trees, width, _features_per_node(width), seed
    )
    builders = [TreeBuilder(max_depth) for _ in range(trees)]
    blocks = _build_blocks(labelled_df, rows, thresholds, trees, seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        for level in range(max_depth):
            open_node_counts = {
                tree: len(builder.open)
                for tree, builder in enumerate(builders)
                if len(builder.open)
            }
            if not open_node_counts:
                break
            candidates = feature_sampler.next_level(open_node_counts)
            frontiers = {
                tree: builders[tree].frontier(level, candidates[tree])
                for tree in open_node_counts
            }
            for tree, splits in _find_best_splits(blocks, frontiers, bin_count):
                builders[tree].split(candidates[tree], splits)
    finally:
        blocks.unpersist()
    return Forest.of(
        [builder.tree(thresholds) for builder in builders], averaged=True
    ).cut(max_depth)


def _find_best_splits(
    blocks: RDD[Block], frontiers: dict[int, Frontier], bin_count: int
) -> list[tuple[int, Splits]]:
    """Find the best splits in one pass. Histograms are reduced by tree, and only the splits reach the driver."""
    broadcast_frontiers = blocks.context.broadcast(frontiers)
    try:
        histograms = blocks.mapPartitions(
            partial(_compute_histograms, broadcast_frontiers, bin_count)
        )
        num_partitions = min(len(frontiers), blocks.getNumPartitions())
        return (
            histograms.reduceByKey(partial(np.add, dtype=np.int64), num_partitions)
            .mapValues(Splits.best)
            .collect()
        )
    finally:
        broadcast_frontiers.destroy()


def _compute_histograms(
    frontiers: Broadcast, bin_count: int, partition: Iterable[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    blocks = list(partition)
    for tree, frontier in frontiers.value.items():
        yield tree, frontier.histograms(blocks, tree, bin_count)


def _with_row_number(df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based `number` column without shuffling the rows."""
    sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    offsets = np.cumsum(
        [0, *(sizes.get(partition, 0) for partition in range(max(sizes)))]
    )
    return df.withColumn(
        "number",
        lit(offsets)[spark_partition_id()] + monotonically_increasing_id() % 2**33,
    )


def _build_blocks(
    labelled_df: DataFrame,
    rows: int,
    thresholds: Sequence[np.ndarray],
    trees: int,
    seed: int,
) -> RDD[Block]:
    """Build evenly partitioned blocks of binned rows and bootstrap counts. Both are shuffled as byte fragments."""
    width = len(thresholds)
    parallelism = labelled_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        rows * (width + trees) / BYTES_PER_TASK / parallelism
    )
    block_rows = math.ceil(
        rows / num_partitions / math.ceil(rows / num_partitions / ROWS_PER_BLOCK)
    )

    def pack_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_matrix(batch["vector"], width)
            labels = batch["label"].to_numpy()
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("A two-class forest needs labels of 0 and 1")
            codes = (
                2 * np.array(list(map(np.searchsorted, thresholds, x.T))) + labels
            ).T.astype(np.uint8)
            for block, start, span in _block_slices(
                batch["number"].to_numpy(), block_rows
            ):
                yield _build_fragment(block, start * width, codes[span])

    def pack_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch.column(0).to_numpy()
            for block, start, span in _block_slices(indices, block_rows * trees):
                yield _build_fragment(
                    block,
                    block_rows * width + start,
                    np.bincount(indices[span] - indices[span.start]),
                )

    def assemble_block(fragments: Iterable[tuple[int, bytes]]) -> Block:
        buffer = np.zeros(block_rows * (width + trees), np.uint8)
        for start, payload in fragments:
            buffer[start : start + len(payload)] += np.frombuffer(payload, np.uint8)
        codes, draws = np.split(buffer, [block_rows * width])
        return Block(codes.reshape(-1, width).copy(), draws.reshape(-1, trees).T.copy())

    numbered_df = _with_row_number(labelled_df)
    draws_df = bootstrap(numbered_df.select("number"), trees, seed).mapInArrow(
        pack_draws, FRAGMENT_SCHEMA
    )
    fragments = draws_df.union(numbered_df.mapInArrow(pack_codes, FRAGMENT_SCHEMA)).rdd
    return (
        fragments.map(lambda row: (row.block, (row.start, row.cells)))
        .groupByKey(num_partitions)
        .values()
        .map(assemble_block)
    )


def _block_slices(
    positions: np.ndarray, block_size: int
) -> Iterator[tuple[int, int, slice]]:
    """Group sorted positions by block, yielding (block index, start offset in the block, slice of `positions`)."""
    starts = np.flatnonzero(np.diff(positions // block_size, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(positions)]):
        yield *divmod(int(positions[start]), block_size), slice(start, end)


def _build_fragment(block: int, start: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": [block],
            "start": [start],
            "cells": [cells.astype(np.uint8).tobytes()],
        }
    )
