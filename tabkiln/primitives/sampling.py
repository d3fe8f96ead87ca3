"""Deterministic sampling and row shuffling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tabkiln.functions import sql
from tabkiln.functions.numeric import fingerprint, uniform_draw
from tabkiln.runtime import materialize

# Above this row count, the number and size of partitions grow at the same rate until they reach the size limit.
ROWS_IN_ONE_PARTITION = 1500
MAX_PARTITION_CELLS = 20_000_000

# Duplicate rows are shuffled in chunks of CHUNK_FRACTION of a partition. A full chunk is expected to contribute
# SAMPLES_PER_CHUNK rows to a sample, so every larger group almost certainly contributes at least a quarter as many.
CHUNK_FRACTION = 1 / 16
SAMPLES_PER_CHUNK = 100


def sample_rows(
    df: DataFrame, size: int, key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Sample `size` rows uniformly (or all, if there are fewer), based only on the seed and the unique `key_cols`.

    The rows with the smallest random values are selected. A loose threshold filter is applied first, so the final
    top-k merges about twice `size` rows in total rather than `size` rows from every partition.
    """
    threshold = (2 * size + 100) / max(df.count(), 1)
    random_value = expr(uniform_draw(key_cols, seed, "sample"))
    return df.filter(random_value < threshold).orderBy(random_value).limit(size)


def shuffle_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    rows: int,
    width: int,
    seed: int,
    work_per_row: int,
) -> DataFrame:
    """Shuffle `df` into a random order based only on the seed and the unique `key_cols`. `rows` is its row count."""
    random_value = expr(uniform_draw(key_cols, seed, "deal"))
    num_partitions = min(
        _num_partitions(rows, width, work_per_row),
        math.ceil(max(rows, 1) / ROWS_IN_ONE_PARTITION),
    )
    return df.repartition(num_partitions, random_value).sortWithinPartitions(
        random_value
    )


def shuffle_rows(
    df: DataFrame, columns: Sequence[str], seed: int, work_per_row: int = 1
) -> DataFrame:
    """Materialize numeric columns as doubles, in a random order independent of the input's order and partitioning.

    Seeded algorithms depend on each row's partition and position, so this makes them reproducible. A single shuffle
    partitions the rows by content hash, and duplicates are numbered within their partition. Large groups of
    duplicates are counted first and split into chunks to avoid skew. A larger `work_per_row` spreads a small table
    over more partitions.
    """
    num_rows = df.count()
    num_partitions = _num_partitions(num_rows, len(columns), work_per_row)
    chunk_size = math.ceil(CHUNK_FRACTION * max(num_rows, 1) / num_partitions)
    hashed_df = _with_content_hash(df, columns, seed)
    chunks_df = hashed_df.selectExpr("*", "0L AS first", "1L AS copies")
    if num_partitions > 1 and (
        hot_hashes := _frequent_content_hashes(df, columns, seed, chunk_size)
    ):
        hot_counts_df = (
            hashed_df.filter(col("content").isin(hot_hashes))
            .groupBy("row", "content")
            .count()
        )
        hot_chunks_df = hot_counts_df.selectExpr(
            "*", f"explode(sequence(0L, count - 1, {chunk_size}L)) AS first"
        )
        hot_chunks_df = hot_chunks_df.selectExpr(
            "row", "content", "first", f"least({chunk_size}L, count - first) AS copies"
        )
        chunks_df = chunks_df.filter(~col("content").isin(hot_hashes)).union(
            hot_chunks_df
        )

    chunk_window = (
        Window.partitionBy("piece")
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    shuffled_df = (
        chunks_df.withColumn("piece", xxhash64("content", "first"))
        .repartition(num_partitions, "piece")
        .withColumn("last", col("first") + F.sum("copies").over(chunk_window))
        .selectExpr(
            "row", "content", "explode(sequence(last - copies + 1, last)) AS copy"
        )
        .selectExpr("row", "xxhash64(content, copy) AS place")
        .sortWithinPartitions("place", "row")
        .select("row")
    )
    return materialize(shuffled_df).selectExpr(
        *(f"row[{i}] AS {sql.ident(name)}" for i, name in enumerate(columns))
    )


def _with_content_hash(df: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    arrays_df = df.selectExpr(f"{sql.array(map(sql.number, columns))} AS row")
    return arrays_df.withColumn(
        "content", expr(f"xxhash64({sql.literal(seed)}, {fingerprint('row')})")
    )


def _frequent_content_hashes(
    df: DataFrame, columns: Sequence[str], seed: int, chunk_size: int
) -> list[int]:
    """Find content hashes shared by more than `chunk_size` rows. False positives do not affect row placement."""
    fraction = min(SAMPLES_PER_CHUNK / chunk_size, 1.0)
    counts_df = (
        _with_content_hash(df.sample(fraction, seed=0), columns, seed)
        .groupBy("content")
        .count()
    )
    return [
        row.content
        for row in counts_df.filter(
            col("count") > max(fraction * chunk_size / 4, 1)
        ).collect()
    ]


def _num_partitions(rows: int, width: int, work_per_row: int) -> int:
    """Derive the partition count from the data alone, so that results do not depend on cluster size."""
    exponent = round(math.log2(max(rows * work_per_row / ROWS_IN_ONE_PARTITION, 1)) / 2)
    return max(2**exponent, rows * width // MAX_PARTITION_CELLS)
