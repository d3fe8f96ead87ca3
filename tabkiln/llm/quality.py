"""Score text quality by comparing compressed sizes under dictionaries trained on high- and low-quality text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tabkiln.llm.arrays import group_sums, counts_to_offsets
from tabkiln.llm.calibration import Calibration
from tabkiln.llm.compression import (
    IS_CALIBRATION_ROW,
    calibration_examples,
    labelled_sample,
    make_size_difference_fn,
)
from tabkiln.llm.frames import map_texts, text_chunks
from tabkiln.runtime import DEFAULT_SEED

# Compress in chunks, because a long text would mostly back-reference itself rather than the dictionary.
TEXT_CHUNK_BYTES = 256
COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class QualityClassifier:
    """Trains one zstandard dictionary on text labelled 0 and one on text labelled 1.

    Training uses a uniform sample of `sample_size` documents per label. Two thirds train the dictionaries, each
    contributing up to `pieces_per_document` evenly spaced chunks. The remaining third is held out for calibration.
    A label with no text gets an empty dictionary, and if there is no labelled text at all, every score is 0.5.
    """

    sample_size: int = 3000
    pieces_per_document: int = 8
    dictionary_bytes: int = 2**16
    seed: int = DEFAULT_SEED
    id_col: str = "doc_id"
    text_col: str = "text"
    label_col: str = "quality"

    def fit(self, documents: DataFrame, labels: DataFrame) -> QualityModel:
        columns = self.id_col, self.text_col, self.label_col
        sample = labelled_sample(
            documents, labels, *columns, self.sample_size, self.seed
        )
        chunks = sample.filter(f"NOT {IS_CALIBRATION_ROW}").mapInArrow(
            self._spread_pieces, "label int, piece binary"
        )
        trained = dict(
            chunks.groupBy("label")
            .applyInArrow(self._trainer(), "label int, content binary")
            .collect()
        )
        dictionaries = bytes(trained.get(0, b"")), bytes(trained.get(1, b""))

        def make_feature_fn() -> Callable[[pa.Array], pa.Array]:
            compute_savings = _make_savings_fn(dictionaries)
            return lambda texts: pa.array(compute_savings(texts))

        savings, true_labels, weights = calibration_examples(
            sample, map_texts("text", make_feature_fn, "double")
        )
        return QualityModel(
            dictionaries,
            ScoreCurve.fit(savings.to_numpy(), true_labels, weights),
            self.text_col,
        )

    def _spread_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            chunked_texts = map(
                _split_into_chunks, batch["text"].cast(pa.large_binary()).to_pylist()
            )
            sampled = [
                chunks[:: max(-(-len(chunks) // self.pieces_per_document), 1)]
                for chunks in chunked_texts
            ]
            labels = np.repeat(batch["label"].to_numpy(), list(map(len, sampled)))
            yield pa.record_batch(
                {
                    "label": labels,
                    "piece": pa.array(sampled, pa.list_(pa.binary())).flatten(),
                }
            )

    def _trainer(self) -> Callable[[pa.Table], pa.Table]:
        dict_size = self.dictionary_bytes

        def train(rows: pa.Table) -> pa.Table:
            chunks = sorted(set(rows["piece"].to_pylist()))
            try:
                content = zstandard.train_dictionary(
                    dict_size,
                    chunks,
                    k=32,
                    d=6,
                    level=COMPRESSION_LEVEL,
                    split_point=1.0,
                ).as_bytes()
            except zstandard.ZstdError:
                # Not enough training data, so fall back to using the raw text as the dictionary.
                content = b"".join(chunks)[-dict_size:]
            return pa.table({"label": rows["label"][:1], "content": [content]})

        return train


@dataclass(frozen=True)
class ScoreCurve:
    """Maps compression savings to probabilities.

    Savings far from `centre` are squashed with arctan so that outliers cannot flatten the curve.
    """

    centre: float
    scale: float
    calibration: Calibration

    @classmethod
    def fit(
        cls, savings: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> ScoreCurve:
        """Fit a curve centred on each percentile of `savings` and return the one with the lowest loss."""
        percentiles = np.percentile(savings if len(savings) else [0.0], range(101))
        scale = (percentiles[75] - percentiles[25]) / 6 or 1.0
        curves = (
            cls(
                centre,
                scale,
                Calibration.fit(
                    _squash_savings(savings, centre, scale), labels, weights
                ),
            )
            for centre in np.unique(percentiles)
        )
        return min(curves, key=lambda curve: curve.calibration.loss)

    def scores(self, savings: np.ndarray) -> np.ndarray:
        return self.calibration.probabilities(
            _squash_savings(savings, self.centre, self.scale)
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted low- and high-quality dictionaries, and the curve that maps compressed size difference to a score."""

    dictionaries: tuple[bytes, bytes]
    curve: ScoreCurve
    text_col: str

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add `quality_score`, the probability of label 1 given the high-quality dictionary's savings per input byte.

        Texts are never truncated, and null is treated as an empty text with zero savings. Scores depend only on the
        text, so duplicate rows get the same score and no shuffle is needed. Other columns pass through; empty input
        gives empty output.
        """

        def make_score_fn() -> Callable[[pa.Array], pa.Array]:
            compute_savings = _make_savings_fn(self.dictionaries)
            return lambda texts: pa.array(self.curve.scores(compute_savings(texts)))

        return documents.withColumn(
            "quality_score", map_texts(self.text_col, make_score_fn, "double")
        )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + TEXT_CHUNK_BYTES]
        for start in range(0, len(text), TEXT_CHUNK_BYTES)
    ]


def _make_savings_fn(
    dictionaries: tuple[bytes, bytes],
) -> Callable[[pa.Array], np.ndarray]:
    compression_params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, write_dict_id=False
    )
    size_difference_fn = make_size_difference_fn(dictionaries, compression_params)

    def compute_savings(texts: pa.Array) -> np.ndarray:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        sizes = np.array(list(map(len, encoded)))
        bytes_saved = size_difference_fn(
            [chunk for text in encoded for chunk in _split_into_chunks(text)]
        )
        return group_sums(
            bytes_saved, counts_to_offsets(-(-sizes // TEXT_CHUNK_BYTES))
        ) / np.maximum(sizes, 1)

    return compute_savings


def _squash_savings(savings: np.ndarray, centre: float, scale: float) -> np.ndarray:
    return np.arctan((savings - centre) / scale)[:, None]
