"""Scoring of perturbed copies of each row, the common basis of all model-agnostic explanations.

Models with a kernel are scored inside the task that holds the rows, so the copies stay in the CPU cache. Other
Spark models score a DataFrame of the copies with their own `transform`. This preserves row order, so the scores
can be regrouped within each partition without a shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tabkiln.functions import sql
from tabkiln.models.cells import CellTable
from tabkiln.models.scorers import Kernel, Scorer
from tabkiln.primitives.batches import chunk_slices, to_list_array, to_matrix

ROWS_PER_BLOCK = 1024


def rebatch(
    batches: Iterator[pa.RecordBatch], max_rows: int = ROWS_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition into blocks of `max_rows / 2` to `max_rows` rows, unless the partition itself is smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer = [pa.concat_batches([*buffer, batch])]
        while len(buffer[0]) >= 2 * max_rows:
            yield buffer[0][:max_rows]
            buffer = [buffer[0][max_rows:]]
    yield from (
        remainder[chunk]
        for remainder in buffer
        for chunk in chunk_slices(len(remainder), max_rows)
    )


class Probe(ABC):
    """Base class for perturbing a block of rows and aggregating the resulting scores into rows of `schema`."""

    schema: str

    @abstractmethod
    def altered(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield perturbed copies of the whole block. A yielded array may be overwritten on the next iteration."""

    @abstractmethod
    def digest(
        self, passthrough: pa.Array, scores: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute the output columns from a score matrix of shape (input rows, perturbed copies)."""

    def arranged(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Return the block's `carried` and `x` columns in the row order this probe requires."""
        return block

    def scoring(
        self, kernel: Kernel, num_features: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores the perturbed copies of a block. Called once per task."""
        return lambda x: np.array(
            [kernel.predict(perturbed) for perturbed in self.altered(x)]
        ).T

    def run(self, df: DataFrame, model: Scorer, passthrough: Column) -> DataFrame:
        """Perturb and score every row. The `passthrough` values are passed to `digest` along with the scores."""
        input_df = df.select(passthrough.alias("carried"), model.vector().alias("x"))
        kernel = model.kernel()
        num_features = len(model.features)
        if kernel is None:
            return self._run_as_table(input_df, model)

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            score_block = self.scoring(kernel, num_features)
            for block in map(self.arranged, rebatch(batches)):
                yield pa.record_batch(
                    self.digest(
                        block["carried"],
                        score_block(to_matrix(block["x"], num_features)),
                    )
                )

        return input_df.mapInArrow(probe_partition, self.schema)

    def _run_as_table(self, input_df: DataFrame, model: Scorer) -> DataFrame:
        num_features = len(model.features)

        def perturb_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(self.arranged, rebatch(batches)):
                num_rows = len(block)
                nulls = pa.nulls(len(block), block["carried"].type)
                for i, perturbed in enumerate(
                    self.altered(to_matrix(block["x"], num_features))
                ):
                    positions = i * num_rows + np.arange(num_rows)
                    passthrough = nulls if i else block["carried"]
                    columns = [
                        positions,
                        np.full(num_rows, num_rows),
                        passthrough,
                        to_list_array(perturbed.copy()),
                    ]
                    yield pa.record_batch(
                        columns, ["_place", "_block_rows", "_carried", "_x"]
                    )

        def aggregate_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
            block = pa.Table.from_batches(chunks)
            if not np.array_equal(block["_place"], np.arange(len(block))):
                raise ValueError(
                    "A model must score rows without dropping or reordering them"
                )
            num_rows = block["_block_rows"][0].as_py()
            scores = block["_score"].to_numpy().reshape(-1, num_rows).T
            return pa.record_batch(
                self.digest(block["_carried"][:num_rows].combine_chunks(), scores)
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks: list[pa.RecordBatch] = []
            for batch in batches:
                offset = 0
                for block_start in np.flatnonzero(batch["_place"].to_numpy() == 0):
                    if chunks or block_start:
                        yield aggregate_block([*chunks, batch[offset:block_start]])
                    chunks, offset = [], block_start
                chunks.append(batch[offset:])
            if chunks:
                yield aggregate_block(chunks)

        passthrough_type = input_df.schema["carried"].dataType.simpleString()
        perturbed_schema = f"_place bigint, _block_rows bigint, _carried {passthrough_type}, _x array<double>"
        perturbed_df = input_df.mapInArrow(perturb_partition, perturbed_schema)
        features_df = sql.with_columns(
            perturbed_df, {name: f"_x[{i}]" for i, name in enumerate(model.features)}
        )
        scored_df = model.score(features_df, "_score").select(
            "_place", "_block_rows", "_carried", "_score"
        )
        return scored_df.mapInArrow(aggregate_partition, self.schema)


class OneFeatureProbe(Probe):
    """Probe that perturbs one feature at a time, which allows faster scoring of tree models."""

    @abstractmethod
    def replacements(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (feature index, replacement matrix) pairs, one column per copy. A single-row matrix is broadcast."""

    def altered(self, x: np.ndarray) -> Iterator[np.ndarray]:
        for feature_idx, values in self.replacements(x):
            perturbed = np.array(x, order="F")
            for column in values.T:
                perturbed[:, feature_idx] = column
                yield perturbed

    def scoring(
        self, kernel: Kernel, num_features: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        if kernel.forest is None:
            return super().scoring(kernel, num_features)
        cell_table = CellTable(kernel.forest, num_features, kernel.forest.predict)

        def score_block(x: np.ndarray) -> np.ndarray:
            predict = (
                cell_table.replaced
                if cell_table.serves(len(x))
                else kernel.forest.predict_replaced
            )
            return kernel.link(predict(x, self.replacements(x)))

        return score_block
