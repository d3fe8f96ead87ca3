"""Precomputed lookup tables that replace per-row evaluation for forests with few features.

A forest's thresholds divide the feature space into a grid, and rows in the same cell take the same branch at every
split. Three features with 32 bins each give 32,768 cells, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np

from tabkiln.models.forest import Forest

MAX_CELL_VALUES = 2**22

# A task builds the lookup table once there are at most this many cells per row it has processed.
CELLS_PER_ROW = 4


class CellTable:
    """Lookup table for a function that is constant within each cell, built lazily once enough rows have been seen."""

    def __init__(
        self, forest: Forest, width: int, function: Callable[[np.ndarray], np.ndarray]
    ):
        self.function = function
        self.rows_seen = 0
        self.table = None
        self.edges = [forest.bin_edges(feature) for feature in range(width)]
        self.shape = list(map(len, self.edges))

    def serves(self, num_rows: int) -> bool:
        """Add `num_rows` to the rows seen, build the table if within budget, and return whether it is available."""
        self.rows_seen += num_rows
        max_cells = min(
            CELLS_PER_ROW * self.rows_seen, MAX_CELL_VALUES // max(len(self.shape), 1)
        )
        if self.table is None and self.shape and math.prod(self.shape) <= max_cells:
            cell_ids = np.arange(math.prod(self.shape))
            corners = [
                edges[cell_ids // self._stride(i) % len(edges)]
                for i, edges in enumerate(self.edges)
            ]
            self.table = self.function(np.column_stack(corners))
        return self.table is not None

    def _stride(self, feature: int) -> int:
        return math.prod(self.shape[:feature])

    def _offsets(self, feature: int, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges[feature][:-1], values) * self._stride(feature)

    def _cells(self, x: np.ndarray) -> np.ndarray:
        return sum(self._offsets(feature, values) for feature, values in enumerate(x.T))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.table[self._cells(x)] if self.serves(len(x)) else self.function(x)

    def replaced(
        self, x: np.ndarray, replacements: Iterable[tuple[int, np.ndarray]]
    ) -> np.ndarray:
        """Compute `Forest.predict_replaced` by table lookup. Only valid once `serves` has returned True."""
        cell_ids = self._cells(x)
        new_ids = (
            (cell_ids - self._offsets(i, x[:, i]))[:, None] + self._offsets(i, values)
            for i, values in replacements
        )
        return np.hstack([self.table.take(ids) for ids in new_ids])
