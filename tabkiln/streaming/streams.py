"""Helpers for reading file streams, deduplicating redelivered rows and appending to tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabkiln.functions import sql
from tabkiln.primitives.batches import local_table
from tabkiln.runtime import SESSION_DEFAULTS, STATE_STORE_PROVIDER_KEY
from tabkiln.sources import filesystem

# Caps the micro-batch size, so a failure while processing a backlog loses at most one batch of work.
BYTES_PER_BATCH = 64 * 2**30


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern using an explicit schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


@dataclass(frozen=True)
class Destination:
    """Table and checkpoint locations for a streaming job. Restarting with the same paths resumes the job.

    Without a trigger `interval` such as '1 minute', the job processes all available data and stops.
    """

    table: str
    checkpoint: str
    interval: str | None = None

    @classmethod
    def under(cls, base_dir: str, interval: str | None = None) -> Destination:
        return cls(f"{base_dir}/table", f"{base_dir}/checkpoint", interval)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        # Deduplication keeps every key in state, which Spark's default state store would hold on the heap.
        if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None:
            spark.conf.set(
                STATE_STORE_PROVIDER_KEY, SESSION_DEFAULTS[STATE_STORE_PROVIDER_KEY]
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the `schema` columns of an append-only table. The result is empty until the first rows are written."""
        empty_df = local_table(spark, [], schema)
        if not filesystem.exists(spark, self.table):
            return empty_df
        return sql.select(
            spark.read.schema(schema).parquet(self.table), empty_df.columns
        )


def deduplicate_stream(stream: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row received for each key.

    There is no watermark, so duplicates are dropped however late they arrive, at the cost of unbounded state.
    Spark's streaming deduplication has no map-side stage, so each Arrow batch is deduplicated first;
    otherwise a burst of redeliveries of one key would all be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = (
                batch[key_col]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key_col]
    )


def append_to_table(stream: DataFrame, destination: Destination) -> StreamingQuery:
    """Append to a Parquet table. The file sink's metadata log makes each batch visible exactly once."""
    writer = stream.writeStream.format("parquet").option("path", destination.table)
    return destination.start(stream.sparkSession, writer)
