"""Utilities for Spark sessions, checkpointing, caching, partitioning and concurrent job submission."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SEED = 42
MAX_CONCURRENT_JOBS = 12

# 64 MiB of doubles.
CELLS_PER_TASK = 2**23

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName("tabkiln").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabkiln-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that downstream reads are consistent even if executors are lost."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. A DataFrame that is already cached stays cached on exit."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions. Use before CPU-heavy work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repartition_for_width(df: DataFrame, width: int) -> DataFrame:
    """Repartition narrow rows to limit per-task memory once each row is expanded to `width` numeric values.

    Spark sizes partitions by input bytes, which does not account for derived columns. The DataFrame is returned
    unchanged if its partitions are already small enough.
    """
    row_count, max_partition_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not row_count or max_partition_rows * width <= CELLS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(row_count * width / CELLS_PER_TASK), parallelism)
    )


def map_concurrently(
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `func` to each item in a thread pool so that its Spark jobs run concurrently. Preserves input order."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(min(len(items), max_workers)) as pool:
        futures = [pool.submit(with_session(func), item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(lambda action: action(), actions)
