"""Read files on executors in fixed-size byte ranges (splits), for cases that Spark's built-in readers do not support.

The built-in readers skip files whose names start with _ or a dot, fail the job on one corrupt file, and cannot split
files with multiline records. Files are opened through Arrow, which supports mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import codecs
import io
import math
import re
import shutil
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, greatest, lit, sequence, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tabkiln.primitives.batches import local_table
from tabkiln.runtime import materialize
from tabkiln.sources import filesystem

RANGE_BYTES = 16 * 2**20
RANGES_PER_TASK = 8
BUFFER_BYTES = 2**20
BATCH_BYTES = 2**23
ROW_BYTES = 256

URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(//[^/]*)?(.*)", re.DOTALL)
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)$"


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    scheme, authority, uri_path = (
        match.groups("")
        if (match := URI_PATTERN.fullmatch(path))
        else ("file", "", path)
    )
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{authority}{quote(uri_path)}"
    )


def open_at(path: str, offset: int = 0) -> BinaryIO:
    """Open a buffered stream at `offset`. Compressed files are never split and are decompressed on read."""
    arrow_fs, fs_path = resolve_arrow_path(path)
    stream = (
        arrow_fs.open_input_file(fs_path)
        if offset
        else arrow_fs.open_input_stream(fs_path)
    )
    if offset:
        stream.seek(offset)
    return io.BufferedReader(stream, BUFFER_BYTES)


def read_lines_from(path: str, start: int) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, line) for lines starting at or after `start`. Keeps CR, LF and CRLF endings and strips the BOM."""
    # Latin-1 maps bytes to characters one to one, and only text streams support universal newlines.
    with io.TextIOWrapper(
        open_at(path, max(start - 1, 0)), "latin-1", newline=""
    ) as stream:
        if start:
            start += len(stream.readline()) - 1
        for text in stream:
            line = text.encode("latin-1")
            yield start, line if start else line.removeprefix(codecs.BOM_UTF8)
            start += len(line)


def list_table_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `size` of the files that Spark would read as one table."""
    filesystem.require(spark, path)
    return (
        spark.read.format("binaryFile").load(path).selectExpr("path", "length AS size")
    )


def list_all_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a checkpointed `path` and `size` listing that includes hidden files. Lists subdirectories in parallel."""
    filesystem.require(spark, path)

    def make_lister(recursive: bool) -> Callable[..., Iterator[tuple]]:
        def list_entry(path: str, size: int | None) -> Iterator[tuple]:
            arrow_fs, fs_path = resolve_arrow_path(path)
            if (
                size is not None
                or (size := arrow_fs.get_file_info(fs_path).size) is not None
            ):
                yield path, size
                return
            for entry in arrow_fs.get_file_info(
                fs.FileSelector(fs_path, recursive=recursive)
            ):
                if entry.is_file or (
                    entry.type == fs.FileType.Directory and not recursive
                ):
                    yield path + entry.path.removeprefix(fs_path), entry.size

        return list_entry

    schema = "path string, size bigint"
    roots_df = local_table(
        spark, [(root, None) for root in filesystem.glob_paths(spark, path)], schema
    )
    entries_df = flat_map(roots_df, make_lister(recursive=False), schema).repartition(
        "path"
    )
    return materialize(flat_map(entries_df, make_lister(recursive=True), schema))


def split_into_ranges(files_df: DataFrame) -> DataFrame:
    """Return one row per split, with its `start` and `end` byte offsets. The last split of each file is open-ended."""
    splits_by_size = greatest(ceil(col("size") / RANGE_BYTES), lit(1))
    num_splits = when(col("path").rlike(COMPRESSED_SUFFIX_PATTERN), 1).otherwise(
        splits_by_size
    )
    splits_df = files_df.withColumn("count", num_splits).withColumn(
        "number", explode(sequence(lit(1), "count"))
    )
    return splits_df.selectExpr(
        "path",
        f"(number - 1) * {RANGE_BYTES}L AS start",
        f"IF(number = count, {2**63 - 1}L, number * {RANGE_BYTES}L) AS end",
        "number = count AS is_last",
    )


def plan_tasks(files_df: DataFrame) -> tuple[int, bool]:
    """Return the number of tasks to use for the files and whether any file is larger than one split."""
    num_files, total_bytes, max_file_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    num_splits = num_files + total_bytes // RANGE_BYTES
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        max(
            min(num_splits, parallelism),
            math.ceil(total_bytes / RANGE_BYTES / RANGES_PER_TASK),
            1,
        ),
        max_file_bytes > RANGE_BYTES,
    )


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over a small DataFrame of work items, passing each row's columns as keyword arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for kwargs in batch.to_pylist()
            for row in func(**kwargs)
        ):
            rows.append(row)
            buffered_bytes += ROW_BYTES + (
                len(row[-1]) if isinstance(row[-1], bytes) else 0
            )
            if buffered_bytes >= BATCH_BYTES:
                yield to_record_batch(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    return df.mapInArrow(map_partition, schema)


def copy_files(files_df: DataFrame, output_dir: str) -> None:
    """Copy files byte for byte on the executors, preserving their paths relative to their common parent directory."""
    min_path, max_path = files_df.agg(F.min("path"), F.max("path")).first()
    if min_path is None:
        return
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(min_path, max_path)) if a != b), len(min_path)
    )
    parent_len = min_path.rindex("/", 0, prefix_len)
    target_dir = filesystem.qualify_path(files_df.sparkSession, output_dir)

    def copy_file(path: str) -> Iterable[tuple]:
        (src_fs, src_path), (dst_fs, dst_path) = resolve_arrow_path(
            path
        ), resolve_arrow_path(target_dir + path[parent_len:])
        dst_fs.create_dir(dst_path.rpartition("/")[0])
        with src_fs.open_input_file(src_path) as src, dst_fs.open_output_stream(
            dst_path, None
        ) as dst:
            shutil.copyfileobj(src, dst, BUFFER_BYTES)
        return [(path,)]

    flat_map(
        files_df.select("path").repartition(plan_tasks(files_df)[0]),
        copy_file,
        "path string",
    ).count()
