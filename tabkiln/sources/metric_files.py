"""Read and write metrics as small JSON files, one per evaluation, for manual inspection and dashboards."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabkiln.functions import sql
from tabkiln.primitives.batches import local_table
from tabkiln.sources import filesystem, ranges

METRICS_NAME_COLUMN = "metrics_name"


def write_metrics(metrics_df: DataFrame, metrics_dir: str) -> None:
    """Write each `metrics_name` group to `{name}.json` as a JSON array, omitting that column. Assumes small groups."""
    target_dir = filesystem.qualify_path(metrics_df.sparkSession, metrics_dir)

    def write_group(group: pa.Table) -> pa.Table:
        name = group[METRICS_NAME_COLUMN][0].as_py()
        records = sorted(group["record"].to_pylist())
        if not name or "/" in name or name[0] in "._":
            raise ValueError(f"{name!r} cannot name a metrics file")
        arrow_fs, fs_path = ranges.resolve_arrow_path(target_dir)
        arrow_fs.create_dir(fs_path)
        with arrow_fs.open_output_stream(f"{fs_path}/{name}.json") as file:
            file.write(("[\n" + ",\n".join(records) + "\n]\n").encode())
        return group.select([METRICS_NAME_COLUMN])[:1]

    record = to_json(
        struct(*map(sql.col, metrics_df.drop(METRICS_NAME_COLUMN).columns)),
        {"ignoreNullFields": "false"},
    )
    records_df = sql.nan_to_null(metrics_df).select(
        METRICS_NAME_COLUMN, record.alias("record")
    )
    records_df.groupBy(METRICS_NAME_COLUMN).applyInArrow(
        write_group, f"{METRICS_NAME_COLUMN} string"
    ).count()


def read_metrics(
    spark: SparkSession, metrics_dir: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory's .json files, adding each file's stem as `metrics_name`. Returns no rows if there are none."""
    if not filesystem.exists(spark, f"{metrics_dir}/[^._]*.json"):
        return local_table(
            spark,
            [],
            StructType(
                [StructField(METRICS_NAME_COLUMN, StringType()), *(schema or [])]
            ),
        )
    records_df = spark.read.options(
        multiLine=True, pathGlobFilter="*.json", mode="FAILFAST"
    ).json(metrics_dir, schema)
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return records_df.select(
        regexp_replace(file_name, r"\.json\z", "").alias(METRICS_NAME_COLUMN), "*"
    )
