"""Running totals over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, spark_partition_id
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from tabkiln.functions import sql
from tabkiln.runtime import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Append per-group `{name}_running` (including the current row) and `{name}_total` for each value column.

    Ties in `order_by` are broken arbitrarily. A single shuffle range-partitions the rows, and each partition is then
    sorted and summed locally. Only the first and last group of a partition can span other partitions, and their
    sums from those partitions are added as offsets.
    """
    quoted_cols = list(map(sql.ident, group_cols))
    group_hash = expr(
        f"xxhash64({', '.join(['0', *quoted_cols, *(f'{name} IS NULL' for name in quoted_cols)])})"
    )
    partitioned_df = df.repartitionByRange(
        *quoted_cols, *order_by
    ).sortWithinPartitions(*quoted_cols, *order_by)
    # Range boundaries are sampled, so materialize to keep them stable across the separate reads for offsets and rows.
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), "_group": group_hash}
        )
    )
    boundary_totals = _boundary_group_totals(partitioned_df, value_cols)
    is_integral_by_col = {
        name: isinstance(df.schema[name].dataType, IntegralType) for name in value_cols
    }

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        table = pa.Table.from_batches(buffered_batches)
        partition_id = table["_range"][0].as_py()
        groups = table["_group"].to_numpy()
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        lengths = np.diff(starts, append=len(groups))
        for name, is_integral in is_integral_by_col.items():
            values = (
                table[name]
                .fill_null(0)
                .to_numpy()
                .astype(np.int64 if is_integral else float)
            )
            cumulative_sums = values.cumsum()
            totals = np.add.reduceat(values, starts)
            offsets = values[starts] - cumulative_sums[starts]
            for group_idx in {0, len(starts) - 1}:
                if group_sums := boundary_totals.get(
                    (partition_id, groups[starts[group_idx]], name)
                ):
                    offsets[group_idx], totals[group_idx] = (
                        offsets[group_idx] + group_sums[0],
                        group_sums[1],
                    )
            table = table.append_column(
                f"{name}_running", [cumulative_sums + offsets.repeat(lengths)]
            )
            table = table.append_column(f"{name}_total", [totals.repeat(lengths)])
        yield from table.drop_columns(["_range", "_group"]).to_batches()

    new_fields = [
        StructField(
            f"{name}_{suffix}", LongType() if is_integral_by_col[name] else DoubleType()
        )
        for name in value_cols
        for suffix in ("running", "total")
    ]
    return partitioned_df.mapInArrow(
        sum_partition, StructType([*df.schema, *new_fields])
    )


def _boundary_group_totals(
    partitioned_df: DataFrame, value_cols: Sequence[str]
) -> dict[tuple[int, int, str], tuple[float, float]]:
    """Map (partition ID, group hash, column) to (sum over preceding partitions, group total).

    Only groups that span multiple partitions are included, and each partition has at most two of them.
    """
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_sums_df = partitioned_df.groupBy("_range", "_group").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    sums = (
        array(F.sum(name).over(preceding_window), F.sum(name).over(group_window)).alias(
            name
        )
        for name in value_cols
    )
    totals_df = partial_sums_df.select(
        "_range", "_group", count("*").over(group_window).alias("_ranges"), *sums
    )
    return {
        (row["_range"], row["_group"], name): tuple(value or 0 for value in row[name])
        for row in totals_df.filter("_ranges > 1").collect()
        for name in value_cols
    }
