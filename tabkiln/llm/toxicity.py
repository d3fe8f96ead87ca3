"""Toxicity classification by comparing how well two zstandard dictionaries compress short windows of text.

Toxic text consists mostly of non-toxic words, so dictionaries built from per-class frequency alone would differ more
by noise than by toxicity. The two are therefore trained contrastively. The toxic dictionary holds the word stems that
are far more frequent in toxic documents. The non-toxic dictionary holds the words from non-toxic documents that those
stems would otherwise help compress, and the toxic dictionary repeats them at the same offset. A non-toxic window then
compresses to the same size with both.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, lower, regexp_extract_all

from tabkiln.functions import sql
from tabkiln.llm.arrays import (
    expand_group_indices,
    group_sums,
    counts_to_offsets,
    plain_words,
)
from tabkiln.llm.calibration import Calibration
from tabkiln.llm.compression import (
    IS_CALIBRATION_ROW,
    calibration_examples,
    labelled_sample,
    make_size_difference_fn,
)
from tabkiln.llm.frames import map_texts, with_fields
from tabkiln.primitives.batches import to_list_array, to_matrix
from tabkiln.runtime import DEFAULT_SEED, materialize

# Each word is prefixed with a marker long enough that matching even a short stem saves bytes. The padding
# keeps zstandard from storing a short window uncompressed, and from skipping matches near its end.
WORD_MARK = b"\x01\x02\x03"
PADDING = bytes(24)
SEPARATOR = b"\x07"
MATCH_SEARCH = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 8,
    "target_length": 16,
}
TABLE_SIZES = {"window_log": 20, "hash_log": 14, "chain_log": 16}

# Candidate thresholds for flagging a window, in bytes saved. Calibration selects one.
THRESHOLDS = (1, 2, 3, 4)

# A text is scored by its worst passage of this many windows, so surrounding text cannot dilute a toxic passage.
PASSAGE_WINDOWS = 64

STEM_LENGTHS = (3, 24)
MIN_RATE_RATIO = 20
MIN_LOG_LIKELIHOOD_RATIO = 10


@dataclass(frozen=True)
class ToxicityClassifier:
    """Trains compression dictionaries for non-toxic text (label 0) and toxic text (label 1).

    Training uses a uniform sample of `sample_size` documents per label, and considers the `max_stems` most
    discriminative stems and the `max_ordinary_words` most frequent non-toxic words. Dictionaries trained on two thirds
    of the sample are evaluated on the held-out third to select the window threshold and calibrate the score. The final
    dictionaries are trained on the full sample. If either label has no examples, no window is flagged. With no examples
    at all, every score is 0.5.
    """

    sample_size: int = 6000
    window_words: int = 4
    max_stems: int = 4000
    max_ordinary_words: int = 100_000
    seed: int = DEFAULT_SEED
    id_col: str = "doc_id"
    text_col: str = "text"
    label_col: str = "toxic"

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        columns = self.id_col, self.text_col, self.label_col
        sample_df = labelled_sample(
            documents, labels, *columns, self.sample_size, self.seed
        )
        counts_df = materialize(_word_counts(sample_df))
        train_dictionaries = self._dictionaries(counts_df.filter("NOT calibrating"))

        def make_feature_fn() -> Callable[[pa.Array], pa.Array]:
            savings_fn = _make_window_savings_fn(train_dictionaries, self.window_words)

            def compute_threshold_features(texts: pa.Array) -> pa.Array:
                savings, window_counts = savings_fn(texts)
                return to_list_array(
                    np.hstack(
                        [
                            _worst_passage_features(savings >= t, window_counts)
                            for t in THRESHOLDS
                        ]
                    )
                )

            return compute_threshold_features

        features, targets, weights = calibration_examples(
            sample_df, map_texts("text", make_feature_fn, "array<double>")
        )
        features_by_threshold = np.hsplit(
            to_matrix(features, 2 * len(THRESHOLDS)), len(THRESHOLDS)
        )
        calibrations = [
            Calibration.fit(x, targets, weights) for x in features_by_threshold
        ]
        threshold, calibration = min(
            zip(THRESHOLDS, calibrations), key=lambda candidate: candidate[1].loss
        )
        return ToxicityModel(
            self._dictionaries(counts_df),
            threshold,
            calibration,
            self.window_words,
            self.text_col,
        )

    def _dictionaries(self, counts_df: DataFrame) -> tuple[bytes, bytes]:
        """Build both dictionaries, adding non-toxic words by frequency until none compresses better with the stems."""
        stems = self._toxic_stems(counts_df)
        non_toxic_df = (
            counts_df.filter("ordinary > 0")
            .groupBy("word")
            .agg(F.sum("ordinary").alias("uses"))
        )
        top_words = (
            non_toxic_df.orderBy(desc("uses"), "word")
            .limit(self.max_ordinary_words)
            .toArrow()["word"]
        )
        false_positives = [
            word
            for word in map(str.encode, top_words.to_pylist())
            if not word.startswith(stems)
        ]
        shared_words: list[bytes] = []
        while True:
            toxic_only = _encode_dictionary_entries(stems)
            shared = _encode_dictionary_entries(shared_words) + 8 * SEPARATOR
            dictionaries = len(toxic_only) * SEPARATOR + shared, toxic_only + shared
            savings = _make_savings_fn(dictionaries)(
                [WORD_MARK + word + PADDING for word in false_positives]
            )
            false_positives = [
                word for word, saving in zip(false_positives, savings) if saving > 0
            ]
            if not false_positives:
                return dictionaries
            batch_size = 16 + len(shared_words) // 2
            shared_words, false_positives = (
                shared_words + false_positives[:batch_size],
                false_positives[batch_size:],
            )

    def _toxic_stems(self, counts_df: DataFrame) -> tuple[bytes, ...]:
        """Return a prefix-free set of word stems that are strongly and significantly overrepresented in toxic texts."""
        toxic_total, non_toxic_total = counts_df.selectExpr(
            "sum(toxic)", "sum(ordinary)"
        ).first()
        if not toxic_total or not non_toxic_total:
            return ()
        lengths_expr = f"explode(sequence({STEM_LENGTHS[0]}, greatest(length(word), {STEM_LENGTHS[0]}))) AS length"
        stems = counts_df.selectExpr("*", lengths_expr).groupBy(
            expr("left(word, length) AS stem")
        )
        stems = stems.agg(
            F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
        )
        log_likelihood_ratio = " + ".join(
            f"coalesce({name} * ln({name} / (toxic + ordinary) / {sql.literal(total / (toxic_total + non_toxic_total))}), 0D)"
            for name, total in (("toxic", toxic_total), ("ordinary", non_toxic_total))
        )
        candidates_df = stems.filter(
            f"toxic / {toxic_total} >= {MIN_RATE_RATIO} * ordinary / {non_toxic_total}"
        )
        candidates_df = candidates_df.filter(
            f"{log_likelihood_ratio} >= {MIN_LOG_LIKELIHOOD_RATIO}"
        )
        selected: list[str] = []
        for row in (
            candidates_df.orderBy(expr(log_likelihood_ratio).desc(), desc("stem"))
            .limit(self.max_stems)
            .collect()
        ):
            if not any(
                row.stem.startswith(stem) or stem.startswith(row.stem)
                for stem in selected
            ):
                selected.append(row.stem)
        return tuple(map(str.encode, selected))


@dataclass(frozen=True)
class ToxicityModel:
    """Flags a window if the toxic dictionary saves at least `threshold` bytes over the non-toxic one."""

    dictionaries: tuple[bytes, bytes]
    threshold: int
    calibration: Calibration
    window_words: int
    text_col: str

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the `toxic_windows` count and `toxicity_score`, the probability of label 1 given the worst passage.

        Windows cover the whole text regardless of length, ignoring case and punctuation. Null texts and texts without
        words have no windows. The score depends only on the text, so duplicate rows get the same score and no shuffle
        is needed. Other columns pass through, and empty input gives empty output.
        """

        def make_score_fn() -> Callable[[pa.Array], pa.Array]:
            savings_fn = _make_window_savings_fn(self.dictionaries, self.window_words)

            def score_texts(texts: pa.Array) -> pa.Array:
                savings, window_counts = savings_fn(texts)
                flagged_counts = group_sums(
                    savings >= self.threshold, counts_to_offsets(window_counts)
                )
                scores = self.calibration.probabilities(
                    _worst_passage_features(savings >= self.threshold, window_counts)
                )
                return pa.StructArray.from_arrays(
                    [flagged_counts, scores], ["toxic_windows", "toxicity_score"]
                )

            return score_texts

        return_type = "struct<toxic_windows: bigint, toxicity_score: double>"
        return with_fields(
            documents, map_texts(self.text_col, make_score_fn, return_type)
        )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    """Return the `toxic` and `ordinary` document frequencies, grouped by `word` and the `calibrating` flag.

    Texts are deduplicated by the MinHash of their word trigrams, so that rare words in a heavily duplicated text are
    not overrepresented.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0).alias("words")
    min_hash = expr(
        "array_min(transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))))"
    )
    row_number = F.row_number().over(
        Window.partitionBy("label", min_hash).orderBy("rank")
    )
    deduped_df = (
        sample_df.select("label", "rank", words)
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    words_df = deduped_df.selectExpr(
        "label",
        f"{IS_CALIBRATION_ROW} AS calibrating",
        "explode(array_distinct(words)) AS word",
    )
    by_word = words_df.groupBy(
        expr(f"left(concat(word, ' '), {STEM_LENGTHS[1]}) AS word"), "calibrating"
    )
    return by_word.agg(
        expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS ordinary")
    )


def _encode_dictionary_entries(words: Sequence[bytes]) -> bytes:
    return b"".join(WORD_MARK + word + SEPARATOR for word in words)


def _make_savings_fn(
    dictionaries: tuple[bytes, bytes],
) -> Callable[[Sequence[bytes]], np.ndarray]:
    return make_size_difference_fn(
        dictionaries, zstandard.ZstdCompressionParameters(**MATCH_SEARCH, **TABLE_SIZES)
    )


def _make_window_savings_fn(
    dictionaries: tuple[bytes, bytes], window_words: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps texts to a flat array of bytes saved per window and a window count per text."""
    savings_fn = _make_savings_fn(dictionaries)
    parts = WORD_MARK, b" " + WORD_MARK, b" " + PADDING, b""
    prefix, delimiter, suffix, empty = (
        pa.scalar(part, pa.large_binary()) for part in parts
    )

    def compute_window_savings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = plain_words(texts)
        window_counts = -(-words.counts // window_words)
        text_idx, window_idx = expand_group_indices(window_counts)
        window_offsets = np.append(
            words.offsets[text_idx] + window_idx * window_words, len(words.starts)
        )
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(window_offsets, words.spellings()), delimiter
        )
        encoded = pc.binary_join_element_wise(prefix, joined, suffix, empty)
        return savings_fn(encoded.to_numpy(zero_copy_only=False)), window_counts

    return compute_window_savings


def _worst_passage_features(
    is_flagged: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Return log1p(count) and sqrt(percentage) of the flagged windows in each text's worst passage."""
    text_idx, window_idx = expand_group_indices(window_counts)
    cumsum = counts_to_offsets(is_flagged)
    ends = np.flatnonzero(is_flagged)
    max_flagged = np.zeros(len(window_counts))
    np.maximum.at(
        max_flagged,
        text_idx[ends],
        cumsum[ends + 1]
        - cumsum[ends - np.minimum(window_idx[ends], PASSAGE_WINDOWS - 1)],
    )
    return np.column_stack(
        [
            np.log1p(max_flagged),
            np.sqrt(100 * max_flagged / np.clip(window_counts, 1, PASSAGE_WINDOWS)),
        ]
    )
