"""Tests for repartitioning to bound partition size before a table is widened."""

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tabkiln import runtime
from tabkiln.sources.files import write_table


def partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_partition_size_stays_bounded_as_row_count_grows(spark):
    for row_count in (2000, 4000):
        sizes = partition_sizes(
            runtime.repartition_for_width(
                spark.range(0, row_count, 1, 1), runtime.CELLS_PER_TASK // 100
            )
        )
        assert sum(sizes) == row_count and max(sizes) <= 100


def test_small_and_empty_tables_are_not_shuffled(spark):
    for df in (spark.range(100), spark.range(0)):
        assert runtime.repartition_for_width(df, 500) is df
