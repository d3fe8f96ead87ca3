"""Streaming upserts into a table with one row per key. Write cost scales with batch size rather than table size."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabkiln.primitives.batches import local_table
from tabkiln.sources import filesystem
from tabkiln.streaming.streams import Destination

COMMIT_MARKER = "_COMMITTED"
MAX_SEGMENTS = 8


class Segment(NamedTuple):
    """A Parquet directory holding the aggregated rows for batch IDs `first` through `last`."""

    first: int
    last: int
    path: str


@dataclass
class Upsert:
    """An upsert sink: `summarise` aggregates a micro-batch to one row per key, and `combine` merges those aggregates.

    Each batch appends its own rows as a segment, and `read` merges the segments. When there are more than
    `max_segments`, the latest ones of similar size are compacted, which keeps write amplification logarithmic.
    A segment becomes visible once committed, and replaying a committed batch is idempotent.

    A run deletes the superseded segments that it wrote itself, one compaction later so that readers can finish.
    Those left by earlier runs are listed by `superseded`, for an external retention process to clean up.
    """

    stream: DataFrame
    destination: Destination
    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    max_segments: int = MAX_SEGMENTS
    _written: list[str] = field(default_factory=list, init=False)

    def start(self) -> StreamingQuery:
        return self.destination.start(
            self.stream.sparkSession, self.stream.writeStream.foreachBatch(self.merge)
        )

    def read(self) -> DataFrame:
        """Return the current table snapshot, which is empty until the first rows are committed."""
        return self._combined(self._current())

    def superseded(self) -> list[str]:
        """Return the paths of segments that compaction has replaced."""
        return [
            segment.path for segment in set(self._committed()) - set(self._current())
        ]

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        segments = self._current()
        if segments and segments[-1].last >= batch_id:
            # Upstream stateful operators only commit their state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        segments.append(self._write(self.summarise(batch_df), batch_id, batch_id))
        if len(segments) > self.max_segments:
            self._delete_own_except(segments)
            segments_to_compact = self._similar_in_size(segments)
            self._write(
                self._combined(segments_to_compact),
                segments_to_compact[0].first,
                batch_id,
            )

    def _committed(self) -> list[Segment]:
        markers = filesystem.glob_paths(
            self.stream.sparkSession, f"{self.destination.table}/*/{COMMIT_MARKER}"
        )
        paths = (marker.rpartition("/")[0] for marker in markers)
        return [
            Segment(*map(int, path.rpartition("/")[2].split("-")[:2]), path)
            for path in paths
        ]

    def _current(self) -> list[Segment]:
        """Return the segments that compaction has not replaced, oldest first."""
        active_segments: list[Segment] = []
        for segment in sorted(self._committed(), key=lambda s: (s.first, -s.last)):
            if not active_segments or segment.first > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def _combined(self, segments: list[Segment]) -> DataFrame:
        spark = self.stream.sparkSession
        empty_df = self.summarise(local_table(spark, [], self.stream.schema))
        if not segments:
            return empty_df
        segments_df = spark.read.schema(empty_df.schema).parquet(
            *(segment.path for segment in segments)
        )
        return segments_df if len(segments) == 1 else self.combine(segments_df)

    def _write(self, df: DataFrame, first_id: int, last_id: int) -> Segment:
        path = filesystem.qualify_path(
            df.sparkSession,
            f"{self.destination.table}/{first_id}-{last_id}-{uuid.uuid4().hex}",
        )
        df.write.parquet(path)
        filesystem.touch(df.sparkSession, f"{path}/{COMMIT_MARKER}")
        self._written.append(path)
        return Segment(first_id, last_id, path)

    def _similar_in_size(self, segments: list[Segment]) -> list[Segment]:
        """Select the last two segments, adding earlier ones while each is at most twice the total size selected."""
        sizes = [
            filesystem.size(self.stream.sparkSession, segment.path)
            for segment in segments
        ]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return segments[start:]

    def _delete_own_except(self, active_segments: list[Segment]) -> None:
        for path in set(self._written) - {segment.path for segment in active_segments}:
            fs, hadoop_path = filesystem.hadoop_path(self.stream.sparkSession, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)
