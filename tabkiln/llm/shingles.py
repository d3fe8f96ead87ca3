"""Extract word shingles from texts and build a sparse matrix of the shingles they share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tabkiln.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_bytes,
    expand_group_indices,
    group_sums,
    counts_to_offsets,
    run_offsets,
    mix64,
    spaced_words,
)
from tabkiln.llm.frames import limit_batch_bytes, text_chunks
from tabkiln.runtime import materialize

BUCKET_SHINGLES = 2**20
SHUFFLE_BLOCK_TEXT_BYTES = 2**22
SHUFFLE_BLOCK_SCHEMA = "bucket bigint, shingles binary, keys binary, firsts binary"

# Sampling detects shingles common enough to fill a quarter of a bucket each. This affects performance, not results.
COMMON_MIN_HITS = 25
MAX_COMMON = 2**20
COMMON_DOC_FREQUENCY = 2**31 - 1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in text order, and the count per text.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `width` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    words = spaced_words(texts, fold_ascii_case=True)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    rolling_hashes = padded[: len(padded) - width]
    for step in range(1, width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64 + padded[step : step + len(rolling_hashes)]
        )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, position = expand_group_indices(counts)
    shingles = mix64(
        rolling_hashes[words.offsets[text_idx] + width * text_idx + position]
    )
    bounds = counts_to_offsets(counts).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        shingles[start:stop].sort()
    distinct_idx = run_offsets(text_idx, shingles)[:-1]
    return shingles[distinct_idx].view(np.int64), np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


@dataclass(frozen=True)
class ShingleMatrix:
    """A sparse text-by-shingle matrix, restricted to entries that can contribute to an overlap between texts.

    `texts` has one row per distinct text: its `key`, shingle set `size`, number of `copies` and lowest id (`first`).
    `cells` has the schema (key, column, holders, weight), where `holders` is the document frequency. Shingles unique to
    one text are omitted, and shingles that occur in exactly the same texts are merged into one column, with `weight`
    as their count. A shared passage therefore takes one cell per text, and the overlap of two texts is the total weight
    of their shared columns.
    """

    texts: DataFrame
    cells: DataFrame

    @classmethod
    def take(
        cls, df: DataFrame, width: int, shingles_per_bucket: int = BUCKET_SHINGLES
    ) -> ShingleMatrix:
        """Build the matrix from (id, key, text) rows, where `key` is a hash of the text.

        Shingles are packed into binary blocks and shuffled into buckets of about `shingles_per_bucket`. Very common
        shingles would skew the buckets, so they bypass this shuffle and each gets its own column.
        """
        limit_batch_bytes(df.sparkSession)
        common_broadcast = df.sparkSession.sparkContext.broadcast(
            _find_common_shingles(df, width, shingles_per_bucket)
        )

        def compute_text_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(batches):
                shingles, sizes = shingle_sets(batch["text"], width)
                is_common = _isin_sorted(shingles, common_broadcast.value)
                offsets = counts_to_offsets(
                    group_sums(is_common, counts_to_offsets(sizes))
                ).astype(np.int32)
                common_lists = pa.ListArray.from_arrays(offsets, shingles[is_common])
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "key": batch["key"],
                        "size": sizes,
                        "common": common_lists,
                    }
                )

        text_stats = df.mapInArrow(
            compute_text_stats,
            "id bigint, key bigint, size bigint, common array<bigint>",
        )
        duplicate_aggs = count("*").alias("copies"), F.min("id").alias("first")
        texts = materialize(
            text_stats.groupBy("key", "size", "common").agg(*duplicate_aggs)
        )
        num_shingles = (
            texts.selectExpr("sum(copies * (size - size(common)))").first()[0] or 0
        )
        num_buckets = max(
            num_shingles // shingles_per_bucket,
            2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(
                _deduplicate_partition(batches), SHUFFLE_BLOCK_TEXT_BYTES
            ):
                yield _build_shuffle_blocks(
                    batch, width, num_buckets, common_broadcast.value
                )

        shuffle_blocks = df.select("key", "text").mapInArrow(
            pack_partition, SHUFFLE_BLOCK_SCHEMA
        )
        shared_cells = shuffle_blocks.groupBy("bucket").applyInArrow(
            _shared_cells, "key bigint, column bigint, holders bigint, weight bigint"
        )
        common_cells = texts.selectExpr(
            "key",
            "explode(common) AS column",
            f"{COMMON_DOC_FREQUENCY}L AS holders",
            "1L AS weight",
        )
        cells = (
            shared_cells.union(common_cells)
            .groupBy("key", "column", "holders")
            .agg(F.sum("weight").alias("weight"))
        )
        return cls(texts.drop("common"), cells)


def _find_common_shingles(
    df: DataFrame, width: int, shingles_per_bucket: int
) -> np.ndarray:
    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"shingle": shingle_sets(batch["text"], width)[0]})
            for batch in text_chunks(batches)
        )

    sample = df.select("text").sample(
        min(4 * COMMON_MIN_HITS / shingles_per_bucket, 1.0), seed=0
    )
    shingle_counts = (
        sample.mapInArrow(extract_shingles, "shingle bigint").groupBy("shingle").count()
    )
    frequent = (
        shingle_counts.filter(col("count") >= COMMON_MIN_HITS)
        .orderBy(desc("count"))
        .limit(MAX_COMMON)
    )
    return np.sort(frequent.toArrow()["shingle"].to_numpy())


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _deduplicate_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by `key` across all batches of a partition."""
    seen_keys: set[int] = set()
    for batch in batches:
        new_rows = {
            key: idx
            for idx, key in enumerate(batch["key"].to_numpy().tolist())
            if key not in seen_keys
        }
        seen_keys.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _build_shuffle_blocks(
    batch: pa.RecordBatch, width: int, num_buckets: int, common_shingles: np.ndarray
) -> pa.RecordBatch:
    """Pack a batch into one row per bucket: `shingles`, their text `keys` and a bitmap of each text's first shingle."""
    slice_results = [
        shingle_sets(batch["text"][row_slice], width)
        for row_slice in slice_by_bytes(batch["text"])
    ]
    shingles, sizes = map(np.concatenate, zip(*slice_results))
    should_shuffle = ~_isin_sorted(shingles, common_shingles)
    shingles = shingles[should_shuffle]
    keys = np.repeat(batch["key"].to_numpy(), sizes)[should_shuffle]
    bucket = (shingles.view(np.uint64) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    shingles = shingles[order]
    keys = keys[order]

    offsets = run_offsets(bucket)
    run_starts = run_offsets(bucket, keys)[:-1]
    key_offsets = np.searchsorted(run_starts, offsets)
    bitmap_offsets = counts_to_offsets(-(-np.diff(offsets) // 8))
    is_text_start = np.zeros(8 * bitmap_offsets[-1], bool)
    is_text_start[
        run_starts
        + np.repeat((8 * bitmap_offsets - offsets)[:-1], np.diff(key_offsets))
    ] = True
    packed = map(
        _pack_binary_array,
        (shingles, keys[run_starts], np.packbits(is_text_start)),
        (offsets, key_offsets, bitmap_offsets),
    )
    return pa.record_batch(
        [bucket[offsets[:-1]].astype(np.int64), *packed],
        ["bucket", "shingles", "keys", "firsts"],
    )


def _pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((values.itemsize * offsets).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_shuffle_blocks(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack shuffle blocks into parallel arrays of shingles and their text keys."""
    shingles, keys, bitmap = (
        b"".join(parcels[name].to_pylist()) for name in ("shingles", "keys", "firsts")
    )
    sizes = pc.binary_length(parcels["shingles"]).to_numpy() // 8
    is_padding = np.repeat(
        np.tile([False, True], len(sizes)), np.column_stack([sizes, -sizes % 8]).ravel()
    )
    is_text_start = np.unpackbits(np.frombuffer(bitmap, np.uint8))[~is_padding]
    return (
        np.frombuffer(shingles, np.int64),
        np.frombuffer(keys, np.int64)[np.cumsum(is_text_start, dtype=np.int32) - 1],
    )


def _shared_cells(parcels: pa.Table) -> pa.Table:
    """Compute one bucket's matrix cells. A column id is a hash of its text keys, so it is consistent across buckets."""
    shingles, keys = _unpack_shuffle_blocks(parcels)
    order = np.argsort(shingles)
    occurrences = np.diff(run_offsets(shingles[order]))
    repeated_idx = order[np.repeat(occurrences > 1, occurrences)]
    repeated_idx = repeated_idx[
        np.lexsort((keys[repeated_idx], shingles[repeated_idx]))
    ]
    distinct_idx = repeated_idx[
        run_offsets(shingles[repeated_idx], keys[repeated_idx])[:-1]
    ]

    keys = keys[distinct_idx]
    offsets = run_offsets(shingles[distinct_idx])
    counts = np.diff(offsets)
    column_ids = np.repeat(
        group_sums(mix64(keys.view(np.uint64)), offsets).view(np.int64), counts
    )
    doc_frequencies = np.repeat(counts, counts)
    cells = pa.table(
        {"key": keys, "column": column_ids, "holders": doc_frequencies}
    ).filter(doc_frequencies > 1)
    merged = cells.group_by(cells.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return merged.rename_columns([*cells.column_names, "weight"])
