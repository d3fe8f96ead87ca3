"""Conversions between Spark DataFrames, Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Null elements become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def chunk_slices(num_rows: int, max_size: int) -> Iterator[slice]:
    """Split `num_rows` rows into nearly equal slices of at most `max_size` rows."""
    num_chunks = -(-num_rows // max(max_size, 1))
    return (
        slice(num_rows * i // num_chunks, num_rows * (i + 1) // num_chunks)
        for i in range(num_chunks)
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. The data is held in the JVM, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [[] for _ in schema]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=to_arrow_schema(schema)), schema
    )


def map_vectors(
    vector: Column,
    width: int,
    func: Callable[[np.ndarray], np.ndarray],
    return_type: str,
) -> Column:
    """Apply a matrix function to an array column in batches. `func` returns one scalar or array per input row."""

    @arrow_udf(return_type)
    def apply_to_batch(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors, width))
        return pa.array(result) if result.ndim == 1 else to_list_array(result)

    return apply_to_batch(vector)


def sum_over_batches(
    df: DataFrame,
    vector: Column,
    width: int,
    statistic: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Sum an array-valued statistic over row batches, returning a `total` for each flat array index (`entry`).

    Each task emits a single partial sum, and the partial sums are combined in a regular shuffle on `entry`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            statistic(to_matrix(batch.column(0), width)) for batch in batches
        )
        if isinstance(partial_sum, np.ndarray):
            yield pa.record_batch(
                {
                    "entry": np.arange(partial_sum.size, dtype=np.int32),
                    "total": partial_sum.ravel(),
                }
            )

    partial_sums_df = df.select(vector.alias("vector")).mapInArrow(
        sum_partition, "entry int, total double"
    )
    return partial_sums_df.groupBy("entry").agg(F.sum("total").alias("total"))


def collect_batch_sum(
    df: DataFrame,
    vector: Column,
    width: int,
    statistic: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Collect the result of `sum_over_batches` as a NumPy array with the shape of the statistic."""
    totals = sum_over_batches(df, vector, width, statistic).toArrow()
    result = np.zeros(statistic(np.empty((0, width))).shape)
    result.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    return result
