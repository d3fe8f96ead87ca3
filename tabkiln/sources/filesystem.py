"""Path utilities backed by the same Hadoop FileSystem that Spark uses for each path."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tabkiln.runtime import new_checkpoint_path


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` JVM objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a path or glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jvm_path) or []]


def exists(spark: SparkSession, pattern: str) -> bool:
    fs, jvm_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(jvm_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def require(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def require_empty_folder(spark: SparkSession, output_dir: str) -> None:
    """Fail fast if the output directory is not empty, rather than at the final write of a long job."""
    if exists(spark, f"{output_dir}/*"):
        raise FileExistsError(f"The output folder is not empty: {output_dir}")


def archive_existing_version(spark: SparkSession, parent_dir: str, name: str) -> None:
    """Move `name`, if it exists, to `_earlier/{name}-{time}` within `parent_dir`. Archives are kept indefinitely."""
    fs, current_path = hadoop_path(spark, f"{parent_dir}/{name}")
    if fs.exists(current_path):
        _, archive_path = hadoop_path(
            spark, f"{parent_dir}/_earlier/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        if not (
            fs.mkdirs(archive_path.getParent())
            and fs.rename(current_path, archive_path)
        ):
            raise OSError(f"Could not keep the earlier version of {parent_dir}/{name}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path under the checkpoint directory and delete it on exit."""
    temp_dir = new_checkpoint_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, jvm_path = hadoop_path(spark, temp_dir)
        fs.delete(jvm_path, True)
