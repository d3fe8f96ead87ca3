"""Shared helpers for the two compression classifiers: zstandard dictionaries and their labelled training sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkiln.functions import sql
from tabkiln.llm.frames import attach, sample_per_label, text_expr
from tabkiln.runtime import materialize

# Hold out every third sampled document from the dictionaries so that calibration uses unseen text.
IS_CALIBRATION_ROW = "rank % 3 = 0"


def make_size_difference_fn(
    dictionaries: Sequence[bytes], params: zstandard.ZstdCompressionParameters
) -> Callable[[Sequence[bytes]], np.ndarray]:
    """Return a function computing the bytes saved per chunk by using the second dictionary instead of the first."""

    def make_compressor(content: bytes) -> Callable[[bytes], bytes]:
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress

    first, second = map(make_compressor, dictionaries)

    def compute_size_differences(chunks: Sequence[bytes]) -> np.ndarray:
        return np.subtract(
            *(
                np.fromiter(map(len, map(compress, chunks)), np.int64)
                for compress in (first, second)
            )
        )

    return compute_size_differences


def labelled_sample(
    docs: DataFrame,
    labels_df: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample and materialise up to `size` (label, rank, population, text) rows for each of the labels 0 and 1.

    Labels are sampled before the join with the documents. Rows with any other label, a null label or a null id are
    ignored. A duplicate id contributes a single text.
    """
    label = sql.number(label_col)
    doc_id = sql.ident(id_col)
    valid_df = labels_df.filter(f"{label} IN (0, 1) AND {doc_id} IS NOT NULL")
    sampled = sample_per_label(
        valid_df.selectExpr(f"CAST({label} AS INT) AS label", f"{doc_id} AS item"),
        size,
        seed,
    )
    texts_df = docs.selectExpr(f"{doc_id} AS item", f"{text_expr(text_col)} AS text")
    joined_df = attach(
        texts_df, sampled.withColumnRenamed("item", "key"), "item", "inner"
    )
    return materialize(
        joined_df.groupBy("label", "rank", "population").agg(
            F.min("text").alias("text")
        )
    )


def calibration_examples(
    sample_df: DataFrame, score: Column
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return the held-out rows' raw scores and labels, plus sample weights that restore the class distribution."""
    rows = (
        sample_df.filter(IS_CALIBRATION_ROW)
        .select("label", "rank", "population", score.alias("evidence"))
        .toArrow()
    )
    rows = rows.sort_by([("label", "ascending"), ("rank", "ascending")])
    labels = rows["label"].to_numpy()
    return (
        rows["evidence"],
        labels,
        rows["population"].to_numpy() / np.bincount(labels)[labels],
    )
