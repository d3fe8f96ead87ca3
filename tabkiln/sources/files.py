"""Read and write CSV, JSON and Parquet tables. Data round-trips unchanged, except that NaN becomes null."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tabkiln.functions import sql
from tabkiln.runtime import map_concurrently
from tabkiln.sources import csv, filesystem

FORMATS = ("csv", "json", "parquet")

# Spark's text formats truncate timestamps to milliseconds by default.
MICROSECOND_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

WRITE_OPTIONS = {
    "csv": csv.DIALECT | MICROSECOND_FORMATS | {"header": True, "lineSep": "\n"},
    "json": MICROSECOND_FORMATS | {"ignoreNullFields": False},
    "parquet": {},
}


def format_named(name: str) -> str:
    if name.lower() not in FORMATS:
        raise ValueError(
            f"Unsupported file format {name!r}; choose one of {', '.join(FORMATS)}"
        )
    return name.lower()


def get_extension(path: str) -> str:
    """Return the last extension of a path in lowercase, or '' if it has none."""
    _, dot, extension = PurePosixPath(path).name.rpartition(".")
    return extension.lower() if dot else ""


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a file or a directory of files. The format defaults to the path's extension (case-insensitive)."""
    file_format = format_named(file_format or get_extension(path))
    filesystem.require(spark, path)
    if file_format == "csv":
        return csv.read_csv(spark, path, schema)
    if file_format == "json":
        return read_json(spark, path, schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines, or multiline JSON files that each contain one record or an array of records."""
    multiline_probe = (
        spark.read.text(path)
        .filter("trim(value) != ''")
        .selectExpr("try_parse_json(value) IS NULL")
        .first()
    )
    return spark.read.options(
        multiLine=bool(multiline_probe and multiline_probe[0]), mode="FAILFAST"
    ).json(path, schema)


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "errorifexists"
) -> None:
    """Write a table to a directory, creating it if needed. `mode` is Spark's save mode."""
    file_format = format_named(file_format)
    sql.nan_to_null(df).write.format(file_format).options(
        **WRITE_OPTIONS[file_format]
    ).mode(mode).save(path)


def store_table(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "errorifexists"
) -> DataFrame:
    """Write a table and return a DataFrame that reads it back."""
    write_table(df, path, file_format, mode)
    return read_table(df.sparkSession, path, file_format, df.schema)


def store_tables(
    tables: Mapping[str, DataFrame], output_dir: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write each table to `{output_dir}/{name}` and return DataFrames that read them back."""
    stored_dfs = map_concurrently(
        lambda name: store_table(tables[name], f"{output_dir}/{name}", file_format),
        tables,
    )
    return dict(zip(tables, stored_dfs))


def build_and_store(
    builders: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> dict[str, DataFrame]:
    """Build and write tables. Like `store_tables`, but Spark jobs triggered by the builders also run concurrently."""
    stored_dfs = map_concurrently(
        lambda name: store_table(builders[name](), f"{output_dir}/{name}"), builders
    )
    return dict(zip(builders, stored_dfs))


def export_table(
    df: DataFrame, output_dir: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Export a table to one subdirectory per format, archiving any export it replaces under `_earlier`.

    Returns the union of the exports with a `file_format` column. CSV cannot distinguish empty strings from nulls.
    """

    def export_format(file_format: str) -> DataFrame:
        filesystem.archive_existing_version(df.sparkSession, output_dir, file_format)
        stored_df = store_table(df, f"{output_dir}/{file_format}", file_format)
        return stored_df.select(lit(file_format).alias("file_format"), "*")

    return reduce(
        DataFrame.union,
        map_concurrently(export_format, dict.fromkeys(map(format_named, formats))),
    )
